"""Turn a table of documents into packed training sequences.

Abusive documents go, one document of each group of near copies stays, passages
that occurred before are cut, personal data is redacted, and what is left is
packed. Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all
but the last return the columns of ``documents``. The stages pass null and empty
texts on and accept further columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import jobs, near_duplicates, packing, personal_data, repeated_text, toxicity
from ridelens.storage import materialize


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without those in ``ids``, which are stored first so that Spark knows their size."""
    return docs.join(materialize(ids.select("doc_id"), name), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_abusive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity score rejects; it learns from the folder's labels."""
    scores = toxicity.toxicity_scores(docs, jobs.table(spark, tables_dir, "labels"))
    return _without(docs, scores.where(F.col("score") >= toxicity.REJECT), "abusive")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all documents without words."""
    worded = docs.where(F.col("text").rlike(rf"[^\s\p{{Z}}{re.escape(near_duplicates.MARKS)}]"))
    classes = near_duplicates.near_duplicate_classes(worded)
    return _without(docs, classes.where("doc_id <> class_id"), "copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier place of the same one, holds."""
    return _counted(repeated_text.without_repeats(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return _counted(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every document and their places in training sequences."""
    return packing.pack(docs, jobs.vocabulary(jobs.WORD_VOCABULARY), jobs.CLOSING_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_abusive),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
