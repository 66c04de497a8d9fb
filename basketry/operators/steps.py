"""Cutting a long job into steps that leave nothing behind on the executors' disks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketry.session import checkpoint_root

#: Makes Spark delete a query's shuffle files when the query ends, not when its plan is garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(build: Callable[[], DataFrame]) -> DataFrame:
    """Write the step that ``build`` returns to the checkpoint folder, so that later steps read it from there.

    The shuffle files of the step are deleted as soon as it is written.
    """
    step = build()
    spark = step.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        # A frame keeps the settings that it was made under, so the step is made anew under this one.
        return step.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
