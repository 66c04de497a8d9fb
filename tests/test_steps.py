"""Steps that are cut off leave no shuffle files behind."""

import time

from basketry.operators.steps import cut


def shuffle_files(spark):
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    names = set()
    while found.hasNext():
        names.add(found.next().getName())
    return {name for name in names if name.startswith("shuffle_")}


def test_cut_deletes_the_shuffle_files_of_its_step(spark):
    before = shuffle_files(spark)
    step = cut(lambda: spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(map(tuple, step.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]
