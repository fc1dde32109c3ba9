"""Queries over a folder of tables, each applying one operation to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.llm import (contamination, near_copies, packing, quality, repeated_lines, secret_scan,
                       similar_sets, token_store, toxicity)
from topup.llm.staging import staged
from topup.llm.tokens import WORD_TOKENIZER
from topup.plans.tables import table
from topup.session import new_run_folder


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a token store and read them back: per
    document its place, number of ids and their checksum."""
    path = f"{new_run_folder(spark, 'token-ids')}/store"
    token_store.write_token_ids(table(spark, folder, "documents"), path, WORD_TOKENIZER, end_id=2)
    return token_store.read_token_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in the whole text of every document, scanning each text once."""
    docs = table(spark, folder, "documents")
    ledger = staged(secret_scan.scan_unseen(docs), "secret-ledger")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)")
              .alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return (secret_scan.find_secrets(docs, ledger).select("doc_id", *counts, F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
        .alias("spans"))
        .withColumn("base_sha256", F.sha2("spans", 256))
        .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by text statistics and a decision list learned from the labels."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "rule")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which of its items."""
    found = contamination.find_contamination(table(spark, folder, "documents"),
                                             table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines and passages that an earlier one has, and what was cut where."""
    return repeated_lines.remove_repeated_lines(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same runs of four words."""
    return similar_sets.similar_groups(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each is kept."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
