"""Baskets sorted into a few typical shopping missions by the brands they hold."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arrays import item_set
from basketry.operators.joins import lookup_join
from basketry.operators.steps import cut

#: Starts that are tried until no segment is empty.
STARTS = 5


def brand_profiles(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ``doc_id`` the brands of its distinct products with weights of Euclidean length 1; none without a brand."""
    codes = baskets.select("doc_id", F.explode(item_set("product_codes")).alias("product_code"))
    branded = lookup_join(codes, catalog.where("brand is not null").select("product_code", "brand"), ["product_code"], salt_by=["doc_id"])
    counts = branded.groupBy("doc_id", "brand").agg(F.count("*").alias("n"))
    held = counts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("brand", "n"))).alias("held"))
    length = F.sqrt(F.aggregate("held", F.lit(0.0), lambda total, x: total + x["n"] * x["n"]))
    return held.select("doc_id", "held", F.transform("held", lambda x: F.struct(x["brand"].alias("brand"), (x["n"] / length).alias("weight"))).alias("profile"))


def _clusters(profiles: DataFrame, k: int) -> DataFrame:
    """``doc_id``, ``profile`` and the number of a cluster."""
    words = profiles.withColumn("words", F.flatten(F.transform("held", lambda x: F.array_repeat(x["brand"], x["n"].cast("int")))))
    counted = CountVectorizer(inputCol="words", outputCol="counts").fit(words).transform(words)
    rows = Normalizer(inputCol="counts", outputCol="features").transform(counted)
    wanted = profiles.select("profile").distinct().limit(k).count()
    for seed in range(STARTS):
        model = KMeans(k=max(wanted, 2), seed=seed, maxIter=100, tol=1e-6, initSteps=5).fit(rows)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            break
    return model.transform(rows).select("doc_id", "profile", F.col("prediction").alias("cluster"))


def shopping_missions(baskets: DataFrame, catalog: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Each basket's segment and distance from its centre, and the mean weight of each brand in each segment.

    Segments are numbered from 1 by falling size.  Baskets without a branded product have null for both.
    """
    profiles = cut(lambda: brand_profiles(baskets, catalog))
    kept = baskets.select("doc_id", "transaction_id")
    if profiles.isEmpty():
        nothing = kept.select("*", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
        return nothing, kept.sparkSession.createDataFrame([], "segment int, size bigint, brand string, weight double")
    clusters = cut(lambda: _clusters(profiles, k))
    by_size = F.row_number().over(Window.orderBy(F.desc("size"), "cluster"))  # over k rows
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size")).withColumn("segment", by_size)
    entries = clusters.join(F.broadcast(sizes), "cluster").select("doc_id", "segment", "size", F.inline("profile"))
    centres = cut(lambda: entries.groupBy("segment", "size", "brand").agg((F.sum("weight") / F.col("size")).alias("mean")))
    lengths = centres.groupBy("segment").agg(F.sum(F.col("mean") ** 2).alias("square"))
    product = lookup_join(entries.drop("size"), centres.drop("size"), ["segment", "brand"], salt_by=["doc_id"])
    product = product.groupBy("doc_id", "segment").agg(F.sum(F.col("weight") * F.col("mean")).alias("product"))
    # Profiles have length 1, so the squared distance is 1 + |centre|^2 - 2 * their inner product.
    distance = F.sqrt(F.greatest(1 + F.col("square") - 2 * F.col("product"), F.lit(0.0)))
    found = product.join(F.broadcast(lengths), "segment").select("doc_id", "segment", distance.alias("distance"))
    return kept.join(found, "doc_id", "left"), centres.select("segment", "size", "brand", F.col("mean").alias("weight"))
