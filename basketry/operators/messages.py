"""Basket messages: encoding baskets for the topic, decoding and routing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.messages import bad_message_reason, encode_basket, first_element


def encode_messages(docs: DataFrame) -> DataFrame:
    """(doc_id, value): each stored basket as the one-element JSON message of the topic."""
    return docs.select("doc_id", encode_basket("transaction_id", "product_codes").alias("value"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Transaction id and product list of each message; nulls where the message cannot be read."""
    first = first_element("value")
    return messages.select(
        *keep,
        first.getField("TransactionID").alias("transaction_id"),
        first.getField("ProductCode").alias("product_codes"),
    )


def basket_rows(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset", "ts")) -> DataFrame:
    """Messages that decode to a basket (a non-null product list), as typed rows."""
    return decode_messages(messages, keep).where(F.col("product_codes").isNotNull())


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the reason: unparsable, empty or no_items."""
    return (
        messages.select("msg_offset", "ts", "value", bad_message_reason("value").alias("reason"))
        .where(F.col("reason").isNotNull())
    )
