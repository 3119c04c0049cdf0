"""Corpus jobs over a folder of tables.

Each takes a session and the folder, applies one operator to its whole table
and returns one row per document or page. Where an operator returns texts or
lists, the job adds their digests, which are easier to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import (
    decontaminate,
    host_quality,
    infill,
    language_model,
    languages,
    packing,
    pages,
    records,
    repeats,
    secrets,
    shards,
    simhash,
)
from ordersmith.llm.tokens import tokenizer_path
from ordersmith.sources.tables import read_table

#: Training shards of the corpus.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document."""
    return shards.place_rows(documents(spark, folder), "doc_id", SHARDS, fallback="text")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it and its host pass."""
    return host_quality.judge_documents(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts by known form."""
    found = secrets.find_secrets(documents(spark, folder))
    spans = F.col("found")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in secrets.FORMS],
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
        secrets.span_list(spans).alias("spans"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    found = decontaminate.find_contamination(
        documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token records and read every one of them back."""
    return records.token_records(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text."""
    found = language_model.classify_quality(documents(spark, folder), read_table(spark, folder, "labels"))
    return found.drop("key")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when repeated passages are removed."""
    return repeats.remove_repeats(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_pages(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with
    digests of the new text and of the one restored from it."""
    made = infill.fill_in_middle(documents(spark, folder))
    output = F.col("output")
    return made.select(
        *[c for c in made.columns if c != "output"],
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restore(output, F.col("form")), 256).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of the documents, chosen by
    their id, is held out: the model doesn't learn from it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, folder)
    found = languages.identify_languages(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
