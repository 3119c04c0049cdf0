from ordersmith.llm.columns import row_key
from ordersmith.llm.rows import drop_rows, keep_one, split_by_keys


def test_filter_misses_no_key_and_stays_selective_for_many_keys(spark):
    rows = spark.range(3_000_000, 3_200_000).selectExpr("id", "'x' at")
    keys = spark.range(3_100_000).selectExpr("cast(id as int) k").unionAll(spark.sql("select cast(null as int)"))
    hits, others = split_by_keys(rows, rows["id"], keys, "k")
    assert hits.where("id < 3100000").count() == 100_000
    assert hits.where("id >= 3100000").count() < 10_000
    assert hits.count() + others.count() == 200_000 and others.columns == rows.columns


def test_rows_without_a_value_are_no_hits(spark):
    rows = spark.createDataFrame([(None,), (1,)], "id long")
    hits, others = split_by_keys(rows, rows["id"], rows, "id")
    assert [r.id for r in hits.collect()] == [1] and [r.id for r in others.collect()] == [None]


def test_drop_and_keep_one_take_repeated_and_null_rows(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 1), (2, None, 2), (None, "b", 3), (3, "c", 4)], "doc_id long, text string, key int")
    named = docs.where("doc_id = 1 or text is null")
    keys = named.select(row_key(named, "doc_id", "text").alias("key"))
    assert {r.key for r in drop_rows(docs, keys, "doc_id", "text").collect()} == {3, 4}
    assert len(keep_one(docs, keys, "doc_id", "text").collect()) == 4
    assert drop_rows(docs, keys.limit(0), "doc_id", "text").count() == 5
    assert drop_rows(docs.limit(0), keys, "doc_id", "text").isEmpty()
