"""Ids of stored documents."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_doc_id(rows: DataFrame, *key: str) -> DataFrame:
    """Give rows without a ``doc_id`` one of 24 hex digits: the write time in seconds, then a hash.

    All rows of one call share the time, so ids sort by it.  The hash covers the run and the row's
    ``key``, which must tell the rows apart, so a task that runs again writes the same ids.
    """
    if "doc_id" in rows.columns:
        return rows
    digest = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(uuid.uuid4().hex), *key)), 16, "0"))
    return rows.select(F.concat(F.lit(f"{int(time.time()):08x}"), digest).alias("doc_id"), "*")
