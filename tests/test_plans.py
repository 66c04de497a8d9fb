"""Physical plans of the batch jobs: no cartesian products, no row-at-a-time Python, pruned scans."""

import contextlib
import io
import re

import pytest

from basketry.operators.baskets import upsert_lines
from basketry.plans import catalog, items, library, pair_job, store, streams, tree_job
from basketry.sources import tables
from tests.helpers import data_dir

JOBS = {
    "item_support": items.item_support,
    "order_baskets": items.order_baskets,
    "keep_frequent_items": items.keep_frequent_items,
    "pair_counts": pair_job.pair_counts,
    "pair_lift_table": pair_job.pair_lift_table,
    "prefix_tree": tree_job.prefix_tree,
    "expand_patterns": tree_job.expand_patterns,
    "find_products": catalog.find_products,
    "top_items_per_brand": catalog.top_items_per_brand,
    "sales_item_counts": catalog.sales_item_counts,
    "upsert_lines": lambda spark, d: upsert_lines(tables.basket_docs(spark, d), tables.late_lines(spark, d)),
    "recommend_from_stored_rules": library.recommend_from_stored_rules,
    "stream_late_rows": streams.stream_late_rows,
    "decode_messages": store.decode_messages,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for schema in re.findall(r"ReadSchema: struct<([^\n]*)>", plan):
        # no scan reads every column of the wide sales lines for these jobs
        assert schema.count(":") <= 5


def test_decoding_reads_only_the_message_value(spark):
    plan = plan_text(store.decode_messages(spark, data_dir("sf0.001")))
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) == ["struct<msg_offset:bigint,value:string>"]


def test_item_support_reads_only_the_lists(spark):
    plan = plan_text(items.item_support(spark, data_dir("sf0.001")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))
    assert schemas <= {"struct<product_codes:array<bigint>>", "struct<>"}


def test_repeated_lines_are_shuffled_once_and_never_copied(spark):
    plan = catalog.repeated_item_lines(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Expand " not in plan
