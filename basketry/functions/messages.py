"""JSON encoding and decoding of basket messages.

A message value is a JSON array holding one basket document with keys
``TransactionID`` and ``ProductCode``.  Only the first element counts; a bare
object is read as that element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry import schemas


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_value(value: str | Column) -> Column:
    """The parsed array, or null when the text is not a JSON array or object."""
    return F.from_json(_col(value), schemas.MESSAGE_VALUE, {"mode": "PERMISSIVE"})


def first_element(value: str | Column) -> Column:
    """The first basket of the message, or null for bad JSON and empty arrays."""
    return F.get(parse_value(value), 0)


def encode_basket(transaction_id: str | Column, product_codes: str | Column) -> Column:
    """``[{"TransactionID":T,"ProductCode":[...]}]`` without white space.

    Null elements are written as null; a null list leaves the key out.
    """
    doc = F.struct(_col(transaction_id).alias("TransactionID"), _col(product_codes).alias("ProductCode"))
    return F.to_json(F.array(doc))


def bad_message_reason(value: str | Column) -> Column:
    """Why a message does not decode to a basket: 'unparsable', 'empty', 'no_items' or null."""
    parsed = parse_value(value)
    first = F.get(parsed, 0)
    return (
        F.when(parsed.isNull(), F.lit("unparsable"))
        .when(F.size(parsed) == 0, F.lit("empty"))
        .when(first.isNull() | first.getField("ProductCode").isNull(), F.lit("no_items"))
    )


def receipt(value: str | Column) -> Column:
    """The receipt of a message: the first element of a JSON array, or a bare object; null if there is none.

    Elements are read one by one, so an odd one after the receipt does no harm, but text after the
    end of the JSON makes the message invalid.
    """
    text = _col(value)
    whole = _single_json(text)
    first = F.when(F.ltrim(text).startswith("{"), F.get(whole, 0)).otherwise(F.get(F.from_json(F.get(whole, 0), "array<string>"), 0))
    return F.from_json(first, schemas.MESSAGE_ELEMENT)


def _single_json(text: Column) -> Column:
    """The text in an array of its own if it is one JSON value, else null."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(F.size(parsed) == 1, parsed)


def bad_receipt_reason(value: str | Column) -> Column:
    """Why a message holds no receipt: 'unparsable', 'no_transaction', 'no_items', or null if it does."""
    found = receipt(value)
    return (
        F.when(_single_json(_col(value)).isNull(), F.lit("unparsable"))
        .when(found.getField("TransactionID").isNull(), F.lit("no_transaction"))
        .when(found.getField("ProductCode").isNull(), F.lit("no_items"))
    )
