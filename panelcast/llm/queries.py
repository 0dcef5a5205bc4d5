"""The text operators applied to whole tables with production parameters.

Each function takes a session and a folder of parquet tables and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, hamming_search, language, length_buckets, line_templates, near_duplicates, neighbour_graph, ngram_model, piece_bpe, quality, vector_codes
from panelcast.session import materialize
from panelcast.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone, so that it is the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text, learned from labels outside a held-out fold."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(4) != 2)
    model = quality.train(labels.select("doc_id", F.col("quality").alias("label")), documents)
    scores = quality.score_documents(documents, model)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of each document, with digests of the ids and of the bytes that they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file)
    decoded = byte_bpe.decode(tokens, rank_file)
    return decoded.select("doc_id", byte_bpe.n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents outside a held-out fold."""
    documents = read_table(spark, folder, "documents")
    model = language.train(documents.where(fold(3) != 1))
    found = language.identify(documents, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def packed_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """The training batches that the tokens of all documents are packed into."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file)
    return length_buckets.pack(tokens.select("doc_id", byte_bpe.n_tokens().alias("n_tokens")))


def nearest_code_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest binary codes of every fiftieth embedding."""
    rows = hamming_search.codes(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = materialize(rows, "codes")
    return hamming_search.nearest_codes(rows, rows.where("id % 50 = 0"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return neighbour_graph.nearest_vectors(read_table(spark, folder, "embeddings"), lambda id: id % 20 == 0)


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under an n-gram model of those outside a held-out fold."""
    documents = read_table(spark, folder, "documents")
    scores = ngram_model.score_documents(documents, ngram_model.train(documents.where(fold(7) != 2)))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])


def piece_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Pieces of each document, with digests of their ids and of the text that they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    tokens = piece_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return piece_bpe.decode(tokens, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each embedding, with its error and that of all embeddings of its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codebooks = vector_codes.train(vectors)
    coded = materialize(vector_codes.encode(vectors, codebooks).drop("embedding"), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    )
