"""Publishing basket messages to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(encoded: DataFrame, location: str = "", fmt: str = "parquet", options: dict | None = None) -> None:
    """Send (value, ...) rows as messages without a key, in one bulk write.

    ``fmt="kafka"`` writes to the topic named in ``options`` (``topic``,
    ``kafka.bootstrap.servers``); any file format appends the messages, with
    offsets unique within the write and a publish time, to the folder
    ``location`` that the stream reader consumes.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        encoded.select(F.lit(None).cast("string").alias("key"), "value").write.format("kafka").options(**opts).save()
        return
    extra = [c for c in encoded.columns if c != "value"]
    rows = encoded.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(0).alias("kafka_partition"),
        F.lit(None).cast("string").alias("msg_key"),
        "value",
        F.current_timestamp().alias("ts"),
        *extra,
    )
    rows.write.format(fmt).mode("append").options(**opts).save(location)

