"""From landed documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  The
stages are written as Parquet and read again in between, so a failed run can go
on from the last finished stage.  All but the last return the columns of
``documents``; the last returns pieces of training sequences with their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import documents, put_back, set_aside, stage
from aircast.llm.mixing import mix_documents
from aircast.llm.packing import pack_documents
from aircast.llm.personal_data import redact_documents
from aircast.llm.shingle_join import one_per_group
from aircast.llm.tokens import tokenizer_path
from aircast.llm.toxicity import drop_toxic
from aircast.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity scorer, learned from ``labels``, rejects."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word n-grams agree to 80 %."""
    return one_per_group(docs, width=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace emails, numbers, addresses and logins in the texts by their kind."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; repeated rows are its copies."""
    mixed = mix_documents(set_aside(docs, "doc_id", "text", "source")).where("copies > 0")
    return put_back(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 4096 tokens."""
    return pack_documents(docs, tokenizer_path(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = documents(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
