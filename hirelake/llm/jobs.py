"""The corpus operators applied to stored tables.

Each job has the signature ``job(spark, table_folder) -> DataFrame`` and reads
``documents``, ``labels``, ``pages``, ``benchmark`` or ``embeddings`` from the folder.  Tokenizer
files come from the folder in the environment variable ``TOKENIZER_DIR``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    decontamination, language, neighbours, packing, pages, pieces, products, quality, recurrent, sharding, simhash,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id's digits leaves ``fold``; false for a null id."""
    crc = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together."""
    return sharding.shard_by_size(table(spark, root, "documents"), 8)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold in four is held out of training."""
    documents = table(spark, root, "documents")
    held = in_fold(4, 2)
    models = language.train(documents.where(~held))
    found = language.predict_language(documents, models)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; one fold in three is held out of training."""
    documents = table(spark, root, "documents")
    held = in_fold(3, 1)
    model = quality.train(documents.where(~held), table(spark, root, "labels"), metadata=("n_chars",))
    found = quality.score_quality(documents, model)
    return found.select("doc_id", held.alias("held_out"), "score", "predicted")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document."""
    return pieces.encode_pieces(table(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings by cosine of one embedding in fifty."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest integer inner products of one embedding in a hundred."""
    return products.largest_products(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, root, "pages"))


def score_document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log likelihood of every document; one fold in seven is held out of training."""
    documents = table(spark, root, "documents")
    held = in_fold(7, 2)
    learned = documents.where(~held)
    counts = recurrent.stored(recurrent.count_words(learned), "word_counts")
    model = recurrent.train(learned, counts)
    return recurrent.score_texts(documents.select("doc_id", held.alias("held_out"), "text"), model, counts)


def pack_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark's items."""
    return decontamination.contaminated_words(table(spark, root, "documents"), table(spark, root, "benchmark"))
