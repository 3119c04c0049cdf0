"""Benchmark passages inside training documents.

An item is looked for in windows of 13 consecutive words; an item with fewer
words is one window. A document is contaminated when enough of its words lie
inside occurrences of such windows.

The search is a prefix-filtered set join. A document can only hold a window if
it holds the window's rarest word, so that word alone is joined. Length and
position then rule out windows that would stick out of the text, and what is
left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import bind, bit_filter, whole_text
from ordersmith.session import materialize

WINDOW = 13
#: A document is contaminated from one word in so many on.
ONE_IN = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and c != 32)


def item_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    spaced = F.translate(whole_text(text), _UPPER + _OTHERS, _UPPER.lower() + " " * len(_OTHERS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, words) for each distinct window; items without words have none."""
    words = items.select(items[item_id].cast("string").alias("item_id"), item_words(items[text]).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW - 1), F.lit(1)))
    return (
        words.where(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("words"))
        .distinct()
    )


def rarest_words(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """``windows`` with the word to join on and its place in the window: the
    word with the fewest occurrences in ``tokens`` (column ``word``)."""
    counts = tokens.groupBy("word").count()
    placed = windows.select("item_id", "words", F.posexplode("words").alias("place", "word"))
    best = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place")).alias("best")
    return (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "words")
        .agg(best)
        .select("item_id", "words", F.col("best.word").alias("word"), F.col("best.place").alias("place"))
    )


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the (start, end) spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda state, s: F.struct(
            F.greatest(state["to"], s["end"]).alias("to"),
            (state["n"] + F.greatest(s["end"] - F.greatest(s["start"], state["to"]), F.lit(0))).alias("n"),
        ),
    )["n"]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, key, n_words, n_hit (words inside an
    occurrence of a window), items (ids found, as sorted strings) and
    ``contaminated``. ``key`` hashes the document's id and text.

    A null text has no words and is clean. Repeated document rows are judged
    one by one; items with equal ids count as one. An empty table of items
    leaves every document clean. Other columns are ignored.

    Texts are read once. A document can only hold a window if it has as many
    words in a row that occur in some item; only the words of such documents
    are stored and joined. The test for that is a filter of fixed size, so
    nothing is broadcast that grows with the documents or the items.
    """
    windows = materialize(item_windows(items, item_id, item_text), "benchmark-windows")
    shortest = windows.agg(F.min(F.size("words"))).first()[0] or WINDOW
    known = bit_filter(windows.select(F.explode("words").alias("word")).distinct(), "word")

    def search(words: Column) -> Column:
        marks = F.array_join(F.transform(words, lambda w: F.when(known(w), "1").otherwise("0")), "")
        return bind(
            marks,
            lambda m: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.when(m.contains("1" * shortest), F.struct(words.alias("words"), m.alias("marks"))).alias("open"),
            ),
        )

    stored = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            docs[doc_id].alias("doc_id"),
            F.xxhash64(docs[doc_id], docs[text]).alias("key"),
            bind(item_words(docs[text]), search).alias("found"),
        ).select("row", "doc_id", "key", "found.*"),
        "benchmark-candidates",
    )
    candidates = stored.where(F.col("open").isNotNull()).select("row", "open.*")
    tokens = candidates.select(F.explode("words").alias("word"))
    anchors = materialize(rarest_words(windows, tokens), "benchmark-anchors")
    is_anchor = bit_filter(anchors.select("word").distinct(), "word")

    places = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda i: is_anchor(F.get("words", i))
    )
    # Each place carries the words a window around it could cover.
    around = F.transform(
        places,
        lambda i: F.struct(
            i.alias("at"),
            F.get("words", i).alias("word"),
            F.least(i, F.lit(WINDOW - 1)).alias("before"),
            F.slice("words", F.greatest(i - (WINDOW - 2), F.lit(1)), 2 * WINDOW - 1).alias("near"),
        ),
    )
    near = candidates.select("row", F.explode(around).alias("x")).select("row", "x.*")
    w = F.col("window")
    first = F.col("before") - F.col("place")
    hits = (
        near.join(anchors.withColumnRenamed("words", "window"), "word")
        .where((first >= 0) & (first + F.size(w) <= F.size("near")))
        .where(F.slice("near", F.greatest(first, F.lit(0)) + 1, F.size(w)) == w)
        .select(
            "row",
            "item_id",
            F.struct((F.col("at") - F.col("place")).alias("start"), (F.col("at") - F.col("place") + F.size(w)).alias("end")).alias("span"),
        )
    )
    by_row = hits.groupBy("row").agg(
        covered_words(F.collect_set("span")).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        stored.select("row", "doc_id", "key", "n_words")
        .join(by_row, "row", "left")
        .select(
            "doc_id",
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
            ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )
