"""From raw documents to training tokens in five stages.

Each stage takes all documents that its predecessor kept.  ``run`` writes the result of each
stage as Parquet and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import encode_documents
from basketry.llm.jobs import vocabulary_path
from basketry.llm.language import UNKNOWN, fit_language_model, language
from basketry.llm.minhash import near_duplicates
from basketry.llm.mixing import mix_sources
from basketry.llm.personal import remove_personal
from basketry.session import scratch_path
from basketry.sources.tables import read_table

#: A document below this mean probability has no main language.
MIN_LANGUAGE_SCORE = 0.4
#: Documents that share this percentage of their word shingles are near-duplicates in training data.
SHARED_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without letters or a main language go."""
    model = fit_language_model(docs)
    if not model.languages:  # nothing is labelled, so nothing can be rejected
        return docs
    found = docs.select(F.struct("*").alias("doc"), language(F.col("text"), model).alias("found"))
    kept = found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*((F.col("found.lang_pred") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id all stay, copies too, since nothing tells which of them to drop.
    """
    ids = near_duplicates(docs, SHARED_PERCENT).groupBy(F.col("doc_id").alias("gone_id")).agg(F.max("kept").alias("kept"))
    return docs.join(ids.where("not kept"), docs["doc_id"] == F.col("gone_id"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it; lengths follow the new text."""
    return remove_personal(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and deal them out in random order."""
    return mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document; ``exact`` says that its tokens decode to its text."""
    encoded = encode_documents(docs, vocabulary_path())
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "tokens", exact.alias("exact"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source weights", weigh_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: one row of tokens per training document."""
    docs, base = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
