"""Search, linking and components against brute force on small made-up rows."""

import math
import random

from pyspark.sql import functions as F

from basketry.llm.embeddings import link_embeddings
from basketry.llm.topk import nearest
from basketry.operators.components import connected_components


def vectors() -> list:
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(24)], i % 3) for i in range(150)]
    rows += [(200 + i, [x + rng.gauss(0, 0.1) for x in rows[i % 4][1]], rows[i % 4][2]) for i in range(40)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 24, 0)]
    return rows + [(305, [float("nan")] * 24, 0), (306, [None] * 24, 0), (307, [], 0), (350, [math.inf] + [0.0] * 23, 0), (400, rows[7][1], 2)]


def usable(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def frame(spark):
    return spark.createDataFrame([(*r, "x") for r in vectors()], "vec_id long, embedding array<double>, label int, bucket string").repartition(3)


def test_nearest_equals_all_scores(spark):
    rows = {i: [math.floor(256 * x) for x in v] for i, v, _ in vectors() if usable(v) and v}
    want = set()
    for q in (i for i in rows if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], rows[i])), i) for i in rows if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in nearest(frame(spark), F.col("vec_id") % 50 == 0).collect()} == want
    assert nearest(frame(spark).limit(0), F.lit(True)).count() == 0


def test_links_equal_all_pairs(spark):
    rows = {i: (v, label) for i, v, label in vectors() if usable(v) and any(v) and label is not None}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))
    links = {i: {j for j in rows if j != i and rows[i][1] == rows[j][1] and cosine(rows[i][0], rows[j][0]) >= 0.93} for i in rows}
    group = {i: i for i, _, _ in vectors()}
    for _ in rows:
        for i in rows:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(frame(spark)).collect()}
    assert got == {i: (len(links.get(i, ())), g, g == i) for i, g in group.items()}
    assert link_embeddings(frame(spark).limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 70: 70}
