"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``, and drops or changes some; the last gives the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit.llm.host_rules import judge_documents
from agendakit.llm.packing import pack_examples
from agendakit.llm.personal_data import find_personal_data
from agendakit.llm.similar_texts import link_similar_texts
from agendakit.llm.store import saved
from agendakit.llm.toxic_spans import tag_toxic_spans


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text isn't found toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return tag_toxic_spans(docs, labels).where("predicted = 0").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the text rules and come from a host that mostly does."""
    return judge_documents(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar texts.

    Rows that repeat an id are kept or dropped together; rows without an id are kept.
    """
    copies = link_similar_texts(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows."""
    masked = find_personal_data(docs, masked=True)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of at most 2,048 tokens."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
