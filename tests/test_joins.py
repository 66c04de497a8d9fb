"""The size-checked lookup join gives plain join results on both of its paths."""

import pytest

from basketry.operators.joins import lookup_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_join_paths(spark, how, limit):
    # a hot key: item 1 on most rows of the large side
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(300)], "doc long, item long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (5, "c"), (9, "d")], "item long, name string")
    got = lookup_join(big, small, ["item"], how=how, salt_by=["doc"], max_broadcast_rows=limit, salt_buckets=4)
    want = big.join(small, ["item"], how)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
