"""The corpus operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bpe import token_digests
from basketry.llm.embeddings import link_embeddings
from basketry.llm.infill import infill_digests
from basketry.llm.language import document_languages
from basketry.llm.minhash import near_duplicates
from basketry.llm.mixing import mix_sources
from basketry.llm.personal import personal_report
from basketry.llm.phrases import collocations
from basketry.llm.quality import quality_report
from basketry.llm.repeats import repeat_digests
from basketry.llm.suffixes import copied_byte_digests
from basketry.llm.topk import nearest
from basketry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated or dropped so that small sources weigh more than by size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeated_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stay when sequences of 20 words found earlier are removed."""
    return repeat_digests(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document and the words that give it away."""
    return personal_report(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return document_languages(read_table(spark, data_dir, "documents"))


def copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that stay when 50-byte strings of earlier documents are removed."""
    return copied_byte_digests(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their word shingles with another one."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of each document's tokens and of the text that they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it stays once its host's common lines are gone."""
    return quality_report(read_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return collocations(read_table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training, with a check that each can be restored."""
    return infill_digests(read_table(spark, data_dir, "documents"))
