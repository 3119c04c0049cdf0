"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table,
and returns those that go on, with the same columns; the last returns where
each piece of text goes in the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.decontaminate import find_contamination
from ordersmith.llm.language_model import classify_quality
from ordersmith.llm.packing import pack_documents
from ordersmith.llm.rows import drop_rows, keep_one
from ordersmith.llm.secrets import redact
from ordersmith.llm.simhash import near_duplicates
from ordersmith.llm.tokens import tokenizer_path
from ordersmith.session import materialize, run_dir, scratch
from ordersmith.sources.tables import read_table

#: What identifies a row of documents from stage to stage.
KEY = ("doc_id", "text")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text."""
    verdicts = classify_quality(docs, read_table(spark, folder, "labels"))
    return drop_rows(docs, materialize(verdicts.where("not kept").select("key"), "rejected"), *KEY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    found = materialize(near_duplicates(docs).select("doc_id", "key", "group"), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"]
    kept = materialize(found.groupBy("group").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1"), "groups")
    copies = found.join(kept, "group").where("key <> kept")
    docs = drop_rows(docs, materialize(copies.select("key"), "near-duplicates"), *KEY)
    # A row that was delivered several times is its own copy.
    repeated = found.groupBy("key").count().where("count > 1")
    return keep_one(docs, repeated, *KEY)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents free of benchmark passages."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return drop_rows(docs, found.where("contaminated").select("key"), *KEY)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = docs.withColumn("text", redact(docs["text"]))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of text in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each one's result being
    stored and read again by the next. What a stage stored on its way is deleted
    when its result is there."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = f"{run_dir(spark, f'corpus-{name}')}/data"
        with scratch(spark):
            stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
