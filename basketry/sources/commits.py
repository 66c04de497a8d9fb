"""Parts of a stored table that count only once they are committed.

A part is written to a folder of its own; then a small record names that folder.  Readers see
the parts that have a record, so a job that stops while it writes leaves nothing half done, and a
job that runs again skips what is committed.  A part may replace earlier ones, which merges many
small parts or publishes a new version.  One job at a time may write to a store.  Folders that a
stopped job left behind are ignored, never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

RECORD = "part string, folder string, replaces array<string>"


def _write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write the record under another name first, so that it appears whole or not at all."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}.draft")
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = system.create(draft, False)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    if not system.rename(draft, target):
        raise RuntimeError(f"cannot commit {path}")


def _records(spark: SparkSession, root: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/commits")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema(RECORD).option("pathGlobFilter", "*.json").json(f"{root}/commits").collect()


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every committed part that no other part replaces, in the order of part names."""
    records = _records(spark, root)
    replaced = {part for r in records for part in r.replaces}
    return {r.part: r.folder for r in sorted(records) if r.part not in replaced}


def commit(spark: SparkSession, root: str, part: str, write: Callable[[str], None], replaces: Iterable[str] = ()) -> bool:
    """Let ``write`` fill a new folder and commit it as ``part``; false if that part was committed before."""
    if any(r.part == part for r in _records(spark, root)):
        return False
    folder = f"{root}/parts/{part}-{uuid.uuid4().hex[:12]}"
    write(folder)
    _write_record(spark, f"{root}/commits/{part}.json", {"part": part, "folder": folder, "replaces": list(replaces)})
    return True


def read_committed(spark: SparkSession, root: str, schema: str, inside: str = "") -> DataFrame:
    """Rows of all committed parts, or of the folder ``inside`` each of them."""
    folders = [f"{folder}/{inside}".rstrip("/") for folder in committed(spark, root).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_parts(spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], width: int = 16) -> None:
    """Merge parts named ``<level>-<number>`` whenever ``width`` of one level have gathered, into one of the next.

    A row is so written again once for each level, of which there are as many as the number of
    parts has digits to the base ``width``.
    """
    level = 0
    while True:
        ready = {part: folder for part, folder in committed(spark, root).items() if part.startswith(f"{level}-")}
        if len(ready) < width:
            return
        rows = merge(spark.read.schema(schema).parquet(*ready.values()))
        last = max(ready).split("-", 1)[1]
        commit(spark, root, f"{level + 1}-{last}", lambda folder: rows.write.parquet(folder), replaces=ready)
        level += 1
