"""The submitted applications, run in-process on a small store."""

import os
import tempfile

from basketry import cli, schemas


def test_library_job_appends_rules_each_run(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    docs = spark.createDataFrame(
        [(f"d{i}", i, b) for i, b in enumerate([[2, 1, 3, 4, 5], [2, 1, 4, 5], [2, 1, 3], [2, 3, 5], [2, 1, 4]], 1)],
        schemas.BASKET_DOCS,
    )
    docs.write.parquet(os.path.join(folder, "baskets"))
    args = ["library-job", "--baskets", os.path.join(folder, "baskets"), "--rule-store", os.path.join(folder, "rules"),
            "--predictions", os.path.join(folder, "predictions"), "--min-support", "0.5", "--min-confidence", "0.1"]
    cli.main(args)
    first = spark.read.parquet(os.path.join(folder, "rules")).count()
    cli.main(args)
    assert first == 13
    assert spark.read.parquet(os.path.join(folder, "predictions")).count() == 5
    assert spark.read.parquet(os.path.join(folder, "rules")).count() == 2 * first


def test_publish_then_read_topic(spark):
    from basketry.operators.messages import basket_rows
    from basketry.streaming.source import read_message_stream

    folder = tempfile.mkdtemp(prefix="cli-topic-")
    docs = spark.createDataFrame([("a", 1, [1, 2]), ("b", 2, None), ("c", 3, [3])], schemas.BASKET_DOCS)
    docs.write.parquet(os.path.join(folder, "baskets"))
    cli.main(["publish", "--baskets", os.path.join(folder, "baskets"), "--topic", os.path.join(folder, "topic"), "--n", "10"])
    stream = read_message_stream(spark, os.path.join(folder, "topic"))
    q = (basket_rows(stream).writeStream.format("memory").queryName("published_baskets")
         .option("checkpointLocation", os.path.join(folder, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.transaction_id, r.product_codes) for r in spark.table("published_baskets").collect())
    assert got == [(1, [1, 2]), (3, [3])]
