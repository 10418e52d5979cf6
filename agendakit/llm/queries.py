"""The corpus operators applied to the tables of a folder, each over all of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit.llm.direct_codes import read_documents, write_token_files
from agendakit.llm.host_rules import judge_documents
from agendakit.llm.interpolation import score_texts
from agendakit.llm.merge_dropout import encode_with_dropout
from agendakit.llm.near_vectors import link_vectors
from agendakit.llm.packing import pack_examples
from agendakit.llm.personal_data import KINDS, find_personal_data
from agendakit.llm.sharding import assign_shards, rendezvous_shard
from agendakit.llm.similar_texts import link_similar_texts
from agendakit.llm.toxic_spans import tag_toxic_spans

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and where; a fifth of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = tag_toxic_spans(docs, _table(spark, tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def host_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the text rules and come from a host that mostly does."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_rate")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 2,048 tokens."""
    pieces = pack_examples(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the token files, with a checksum of what was read."""
    files = write_token_files(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_documents(files)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, its place there, and its shard if one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors of a label nearly coincide, and one to keep of each linked set."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    written = F.array_join(F.transform("personal", lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    return found.select("doc_id", *counts, F.col("pattern_sha256").alias("base_sha256"), written.alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share most of their five-word shingles, directly or through others."""
    return link_similar_texts(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a word model learned from nine tenths of them."""
    return score_texts(_table(spark, tables_dir, "documents"))


def varied_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of each document, cut with a tenth of the merges skipped."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = encode_with_dropout(docs, _vocabulary("piece_bpe_32k.model"), dropout=0.1, seed=1)
    return cut.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("token_ids").alias("ids_crc32"), "restored")
