"""From raw documents to packed training sequences.

Four stages, each on what the one before kept.  A stage takes the session, the
documents and the folder of tables, and returns a table that is written as
Parquet and read again for the next stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import language, packing, quality, simhash
from hirelake.llm.jobs import BYTE_VOCABULARY, table, tokenizer_file
from hirelake.llm.storage import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    model = quality.train(docs, table(spark, sf_dir, "labels"), metadata=("n_chars",))
    return quality.keep_good_texts(docs, model)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus.  Texts without letters go."""
    return language.keep_known_languages(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("language id", drop_unknown_languages),
    ("simhash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
