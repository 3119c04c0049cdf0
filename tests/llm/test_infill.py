"""Fill-in-the-middle texts against a plain version, on texts made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ordersmith.llm.infill import fill_in_middle, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_like_the_plain_version(spark):
    random.seed(5)
    alphabet = ["a", "bc", " ", "  ", "\n", "\t", "é", "日", "😀", "\x1f", "\x08", "\x0e", "!", "\x85", " ", "<", "P>", "\0"]
    texts = [None, "", " ", "a", "  \n ", "x<M>y", "<S", "é" * 9, "a b " * 40_000, "😀 " * 7, "12345678", "1234567 "]
    texts += ["".join(random.choices(alphabet, k=random.randrange(60))) for _ in range(600)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id here", 1, "x"), (3, "a", 1, "x"), (3, "a", 1, "x")]
    # Columns named like results must not get in the way.
    df = spark.createDataFrame(rows, "doc_id long, text string, n int, form string").repartition(3)
    made = fill_in_middle(df)
    got = made.withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    by_id = dict((i, t) for i, t, *_ in rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, by_id[r.doc_id]), r
        assert r.back == (by_id[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
