"""The corpus pipeline on rows made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm.jobs import read_table


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    # An invented credential.
    secret = "token = " + "0a1b" * 10
    texts = spark.read.parquet(f"{folder}/documents.parquet").where("n_chars between 900 and 4000 and lang = 'en'")
    item = read_table(spark, folder, "benchmark").orderBy("item_id").first().text
    clean = [r.text for r in texts.orderBy("doc_id").limit(30).collect()]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "en", "s", 1), rows[1], (101, item, "en", "s", len(item)), (102, f"{clean[2][:800]} {secret}", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    distinct = corpus_pipeline.keep_distinct(spark, docs, folder)
    ids = [r.doc_id for r in distinct.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 1 in ids and 100 not in ids
    unseen = corpus_pipeline.keep_unseen(spark, docs, folder)
    assert unseen.where("doc_id = 101").isEmpty() and unseen.columns == docs.columns
    masked = corpus_pipeline.mask_secrets(spark, docs, folder).where("doc_id = 102").first()
    assert "0a1b" not in masked.text and masked.n_chars == len(masked.text)


def test_run_packs_the_documents_it_keeps(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    docs = read_table(spark, folder, "documents").count()
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs < kept < docs
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
