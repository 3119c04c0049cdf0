"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is judged by a few counts over its whole text. The failures are
then added up by host. A host with few documents says little about itself, so
its failure rates are shrunk towards the rate usual among hosts (a beta prior
fitted to all hosts); a host whose shrunk rate is too high takes its remaining
documents down with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import bind, count_characters, spaced_words, whole_text
from ordersmith.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
MAX_DUPLICATE_LINES_PCT = 30
MAX_SYMBOLS_PCT = 10
MAX_HOST_FAILURE = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five that occurs at least twice in the text.

    Windows are sorted with their positions; equal neighbours are repeats.
    A window then covers the words up to the next repeated one, five at most.
    """
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
            lambda i: F.struct(F.xxhash64(F.slice(words, i, WINDOW)).alias("h"), i.alias("i")),
        ),
    ).otherwise(F.expr("array()"))

    def repeats(ordered: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))

        found = F.filter(ordered, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(
                starts,
                lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)),
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    return bind(F.array_sort(windows), lambda o: bind(repeats(o), covered))


def text_counts(text: Column) -> Column:
    """Counts over the whole text, as one struct: words, code points in words,
    symbols, lines equal to an earlier line, words in repeated windows. Null
    counts as the empty text."""
    text = whole_text(text)
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit("\t\n\x0b\x0c\r "))) > 0
    )
    return bind(
        spaced_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            bind(lines, F.size).cast("long").alias("n_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def failures() -> dict[str, Column]:
    """The rules, each true where a document's counts break it."""
    n = F.col("n_words")
    return {
        "short": n < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * n,
        "same_lines": 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PCT * F.col("n_lines"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOLS_PCT * F.col("word_chars"),
    }


def host_rates(judged: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """(host, n_docs, one shrunk failure rate per rule).

    The prior of a rule is the beta distribution whose mean and variance match
    the failure rates of all hosts. With fewer than two hosts, or hosts that
    all agree, the prior weighs as much as one average host.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules]
    )
    moments = hosts.agg(
        F.avg("n_docs").alias("size"),
        *[F.avg(F.col(r) / F.col("n_docs")).alias(f"{r}_mean") for r in rules],
        *[F.var_samp(F.col(r) / F.col("n_docs")).alias(f"{r}_var") for r in rules],
    ).first()
    rates = []
    for r in rules:
        mean, var = moments[f"{r}_mean"] or 0.0, moments[f"{r}_var"] or 0.0
        weight = mean * (1 - mean) / var - 1 if var > 0 else moments["size"] or 1.0
        weight = max(weight, 1.0)
        rates.append(((F.col(r) + mean * weight) / (F.col("n_docs") + weight)).alias(r))
    return hosts.select(host, "n_docs", *rates)


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its id, host, counts, ``base_failed`` (too short
    or too repetitive), ``host_failed`` and ``kept``.

    A document is kept when its own text passes the two base rules and its
    host isn't rejected. Documents without a host are judged by their text
    alone. Repeated rows are judged, and counted for their host, one by one.
    The counts are stored once (a few numbers per document) and reread for the
    host totals, so texts are read a single time and never shuffled. Other
    columns are ignored; an empty table gives an empty result.
    """
    counted = docs.select(
        docs[doc_id].alias("doc_id"), docs[host].alias("host"), text_counts(docs[text]).alias("c")
    ).select("doc_id", "host", "c.*")
    rules = failures()
    judged = materialize(counted.select("*", *[c.alias(r) for r, c in rules.items()]), "document-rules")
    rates = host_rates(judged, "host", list(rules))
    rejected = rates.where(F.greatest(*[F.col(r) for r in rules]) > MAX_HOST_FAILURE).select(
        "host", F.lit(True).alias("host_failed")
    )
    base_failed = F.col("short") | F.col("repetitive")
    host_failed = F.coalesce(F.col("host_failed"), F.lit(False))
    return judged.join(rejected, "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~host_failed).alias("kept"),
        host_failed.alias("host_failed"),
        "host",
    )
