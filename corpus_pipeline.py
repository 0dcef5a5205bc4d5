"""From raw documents to packed training batches, in five stages.

Each stage takes (spark, docs, folder), where `docs` has the columns of the
documents table and `folder` holds the tables, and works on all that the stage
before kept. All but the last return documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, language, length_buckets, line_templates, near_duplicates, quality
from panelcast.llm.queries import RANKS
from panelcast.llm.texts import pieces
from panelcast.session import work_folder
from panelcast.sources.tables import read_table

#: The least chance of being good text, and the least share of a text in one language.
GOOD, ONE_LANGUAGE = 0.7, 0.5
#: Documents are near-duplicates if they share this percentage of their five-word shingles.
SHARED = 80


def _where(docs: DataFrame, keep: Callable[[pd.Series], np.ndarray]) -> DataFrame:
    """The rows whose text `keep` accepts, with all columns as they are."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pandas().to_frame("text")
            kept = [keep(part["text"]) for part in pieces([texts], "text")]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, takes for bad text."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(labels, docs)
    return _where(docs, lambda texts: quality.score(model, texts) >= GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that no single language makes up half of."""
    model = language.train(docs)

    def keep(texts: pd.Series) -> np.ndarray:
        found = language.predict(model, texts)
        return ((found["lang_pred"] != "und") & (found["score"] >= ONE_LANGUAGE)).to_numpy()

    return _where(docs, keep)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing is left."""
    left = line_templates.drop_recurring_lines(docs).where("text is null or trim(text) <> ''")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs, percent=SHARED).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the tokens of all documents to training batches with little padding."""
    tokens = byte_bpe.encode(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return length_buckets.pack(tokens.select("doc_id", byte_bpe.n_tokens().alias("n_tokens")))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("lines", drop_recurring_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
