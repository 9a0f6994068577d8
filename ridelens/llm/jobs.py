"""Runnable jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import byte_pairs, language_id, largest_products, nearest_vectors, packing, repeated_text, token_files, toxicity, web_archives
from ridelens.llm import near_duplicates as near_duplicate
from ridelens.llm import personal_data as personal_data_spans
from ridelens.llm import vector_codes as codes
from ridelens.storage import materialize, run_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
CLOSING_ID = 2
STORED_END_ID = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def vocabulary(name: str, folder: str | None = None) -> byte_pairs.PairVocabulary:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.PairVocabulary.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY), CLOSING_ID, SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: its token count and digests of the ids and of the decoded text."""
    vocab = vocabulary(BYTE_VOCABULARY)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode(byte_pairs.encode(docs, vocab), vocab)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate.near_duplicate_classes(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage, with the text left without it and the removed spans."""
    return repeated_text.shortened_documents(table(spark, tables_dir, "documents"))


def fold(column: str, folds: int) -> Column:
    """The part of the documents that an id falls in, to hold labelled ones out."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is abusive; a quarter of the labels is held out."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    scores = toxicity.toxicity_scores(table(spark, tables_dir, "documents"), labels)
    rejected = (F.col("score") >= toxicity.REJECT).cast("int")
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", rejected.alias("predicted"))


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document; a third of the known languages is held out."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.predict_language(docs, docs.where(fold("doc_id", 3) != 1))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def _spans_of_kind(kind: int) -> Column:
    """How many base spans are of one kind. A further parameter of the lambda would get the span's place."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data_spans.personal_spans(table(spark, tables_dir, "documents"))
    kinds = list(personal_data_spans.PATTERNS)
    counts = [_spans_of_kind(i).alias(f"n_{k}") for i, k in enumerate(kinds)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data_spans.span_text(F.col("base")), 256).alias("base_sha256"),
        personal_data_spans.span_text(every).alias("spans"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives and read every record back."""
    folder = run_location(spark, "archives")
    index = web_archives.write_archives(table(spark, tables_dir, "pages"), folder, date="2025-01-01T00:00:00Z")
    found = web_archives.read_records(index, folder)
    return found.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors.nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, 10)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest whole-number products of every fiftieth vector."""
    return largest_products.largest_products(table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, 5)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents into compressed files and read every document back."""
    folder = run_location(spark, "tokens")
    index = token_files.write_tokens(table(spark, tables_dir, "documents"), folder, vocabulary(WORD_VOCABULARY), STORED_END_ID)
    return token_files.read_tokens(index, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every vector, with the error it makes, alone and over all vectors of its label."""
    found, books = codes.vector_codes(table(spark, tables_dir, "embeddings"))
    found = materialize(found, "vector-codes")
    totals = materialize(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = found.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
