"""Reading the basket topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob matching only it."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_message_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame with the declared message schema.

    ``fmt="kafka"`` subscribes with the given ``options`` (bootstrap servers,
    topic) and maps Kafka's columns to the message schema; any file format
    reads a folder (or one file) of messages.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("kafka_partition"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("ts"),
        )
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schemas.MESSAGES).format(fmt).options(**opts).load(stream_path(spark, location))


def read_table_stream(spark: SparkSession, location: str, schema, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Any table (for example late sales lines) read as a stream of appended files."""
    return spark.readStream.schema(schema).format(fmt).options(**(options or {})).load(stream_path(spark, location))
