"""Quality by perplexity under a language model of trusted text.

The model is an interpolated, modified Kneser-Ney model over characters: each
character is predicted from the three before it. Its counts come from every
trusted document. Junk (shouting, tables, symbol noise) reads unlike trusted
text and gets a high perplexity. A document is rejected when its perplexity
lies beyond what nearly all trusted documents of its language have.

Counts and probabilities are Spark tables, joined order by order and stored in
shards sorted by n-gram. Tasks that score documents look up only n-grams they
meet, shard by shard, so neither the model nor a text has to fit in one piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.rows import split_by_keys
from ordersmith.session import materialize, run_dir, text_batches

ORDER = 4
#: Bits of a character's code in an n-gram; rarer planes share the codes below.
BITS = 16
#: The share of trusted documents, by language, that a threshold lets pass,
#: and the room left above it, in nats per character.
TRUSTED_SHARE = 0.995
MARGIN = 0.1
#: Characters of average text added to each document, so that short ones
#: aren't judged by a few unusual words.
PRIOR_CHARS = 60
#: N-grams per stored shard, and shards that a task keeps in memory.
SHARD_ROWS = 1_000_000
KEPT_SHARDS = 6

_START, _END = 2, 3
_CHUNK = 500_000
_MEMO_BITS = 20


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that predict each character of each text and its end, and
    how many each text has. White space counts as a space, digits as 0."""
    codes, sizes = [], []
    pad = np.full(ORDER - 1, _START, np.uint32)
    for text in texts:
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        codes += [pad, points, np.array([_END], np.uint32)]
        sizes.append(len(points) + 1)
    flat = np.concatenate(codes)
    flat = np.where((flat >= 48) & (flat <= 57), 48, np.where((flat >= 9) & (flat <= 13), 32, flat))
    flat = (flat & 0xFFFF).astype(np.uint64)
    grams = flat.copy()
    for back in range(1, ORDER):
        grams[back:] |= flat[:-back] << np.uint64(BITS * back)
    # Positions of the padding predict nothing.
    ends = np.cumsum(np.array(sizes) + ORDER - 1)
    starts = ends - np.array(sizes)
    keep = np.ones(len(grams), bool)
    for k in range(1, ORDER):
        keep[starts - k] = False
    return grams[keep], np.array(sizes)


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def table() -> pd.DataFrame:
        return pd.DataFrame({"gram": grams.view(np.int64), "n": counts})

    for batch in batches:
        for texts in _chunks(batch["text"]):
            new, n = np.unique(text_grams(texts)[0], return_counts=True)
            grams, at = np.unique(np.concatenate((grams, new)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), len(grams)).astype(np.int64)
            if len(grams) > SHARD_ROWS:
                yield table()
                grams, counts = grams[:0], counts[:0]
    yield table()


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))


def train(trusted: DataFrame, text: str = "text", without: DataFrame | None = None) -> str:
    """Train on all rows of ``trusted`` and return the model's shared folder.
    Rows of ``trusted`` that are listed in ``without`` too don't count.

    The folder has one table per order: n-gram, log probability of its last
    character, and the log weight with which it passes unseen continuations on
    to the shorter context.
    """
    spark = trusted.sparkSession
    folder = run_dir(spark, "language-model")
    counted = trusted.select(trusted[text].alias("text")).mapInPandas(_count, "gram long, n long")
    if without is not None:
        others = without.select(without[text].alias("text")).mapInPandas(_count, "gram long, n long")
        counted = counted.union(others.select("gram", -F.col("n")))
    counted = counted.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 0")
    with text_batches(spark):
        counts = {ORDER: materialize(counted, "gram-counts")}
    for order in range(ORDER - 1, 0, -1):
        # How many different characters come before the shorter n-gram.
        counts[order] = counts[order + 1].select(_suffix(order).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    # Order 0 has one row: what single characters leave to those never seen.
    even = F.lit(-BITS * math.log(2)).alias("logp")
    unseen = _contexts(counts[1]).select(F.col("context").alias("gram"), even, F.log("rest").alias("pass_on"))
    unseen.coalesce(1).write.parquet(f"{folder}/order=0")
    lower: DataFrame | None = None
    for order in range(1, ORDER + 1):
        table = _probabilities(counts[order], order, lower)
        if order < ORDER:
            longer = _contexts(counts[order + 1]).select(F.col("context").alias("gram"), F.log("rest").alias("pass_on"))
            table = table.join(longer, "gram", "left")
        else:
            table = table.withColumn("pass_on", F.lit(None).cast("double"))
        path = f"{folder}/order={order}"
        shards = max(1, -(-counts[order].count() // SHARD_ROWS))
        table.select("gram", "logp", F.coalesce("pass_on", F.lit(0.0)).alias("pass_on")).repartitionByRange(
            shards, "gram"
        ).sortWithinPartitions("gram").write.parquet(path)
        lower = spark.read.parquet(path)
    return folder


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken from counts of 1, 2 and 3 or more, after how many n-grams
    occur once, twice, three and four times."""
    seen = {r["n"]: r["k"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("k")).collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1)]


def _discount(d: list[float]) -> Column:
    n = F.col("n")
    return F.when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])


def _contexts(counts: DataFrame) -> DataFrame:
    """(context, total, rest): what follows each context, and the share that
    the discounts set aside for the shorter context."""
    taken = _discount(_discounts(counts))
    return (
        counts.groupBy(F.shiftrightunsigned("gram", BITS).alias("context"))
        .agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
        .select("context", "total", (F.col("taken") / F.col("total")).alias("rest"))
    )


def _probabilities(counts: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """(gram, logp) of every n-gram seen, mixed with the next shorter order;
    single characters are mixed with an even spread over all codes."""
    own = (F.col("n") - _discount(_discounts(counts))) / F.col("total")
    joined = counts.withColumn("context", F.shiftrightunsigned("gram", BITS)).join(_contexts(counts), "context")
    if lower is None:
        return joined.select("gram", F.log(own + F.col("rest") / (1 << BITS)).alias("logp"))
    shorter = lower.select(F.col("gram").alias("suffix"), F.exp("logp").alias("shorter"))
    return (
        joined.withColumn("suffix", _suffix(order - 1))
        .join(shorter, "suffix")
        .select("gram", F.log(own + F.col("rest") * F.col("shorter")).alias("logp"))
    )


@lru_cache(KEPT_SHARDS)
def _shard(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    store, local = fs.FileSystem.from_uri(path)
    table = pq.read_table(local, filesystem=store, partitioning=None)
    return (
        table["gram"].to_numpy().view(np.uint64),
        table["logp"].to_numpy().astype(np.float32),
        table["pass_on"].to_numpy().astype(np.float32),
    )


class Scorer:
    """Log probabilities of n-grams under the model in ``folder``.

    ``shards`` lists the files of each order. Results are remembered in a table
    of fixed size, where a new n-gram takes the place of an older one.
    """

    def __init__(self, shards: dict[int, list[str]]) -> None:
        self.shards = shards
        self.keys = np.zeros(1 << _MEMO_BITS, np.uint64)
        self.values = np.zeros(1 << _MEMO_BITS, np.float32)

    def _find(self, order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """logp (NaN if unseen) and pass_on (0 if unseen)."""
        logp, pass_on = np.full(len(grams), np.nan, np.float32), np.zeros(len(grams), np.float32)
        for path in self.shards[order]:
            keys, p, rest = _shard(path)
            if len(keys):
                # Shards are sorted as signed numbers.
                at = np.minimum(np.searchsorted(keys.view(np.int64), grams.view(np.int64)), len(keys) - 1)
                hit = keys[at] == grams
                logp[hit], pass_on[hit] = p[at[hit]], rest[at[hit]]
        return logp, pass_on

    def _compute(self, grams: np.ndarray) -> np.ndarray:
        total = np.full(len(grams), -BITS * math.log(2), np.float32)
        for order in range(1, ORDER + 1):
            part = grams & np.uint64((1 << BITS * order) - 1)
            logp, _ = self._find(order, part)
            _, pass_on = self._find(order - 1, part >> np.uint64(BITS))
            total = np.where(np.isnan(logp), total + pass_on, logp)
        return total

    def score(self, grams: np.ndarray) -> np.ndarray:
        slot = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        out, miss = self.values[slot], np.flatnonzero(self.keys[slot] != grams)
        if len(miss):
            new, first, at = np.unique(grams[miss], return_index=True, return_inverse=True)
            found = self._compute(new)
            out[miss] = found[at]
            self.keys[slot[miss[first]]], self.values[slot[miss[first]]] = new, found
        return out


@lru_cache(1)
def _scorer(shards: tuple[tuple[int, tuple[str, ...]], ...]) -> Scorer:
    return Scorer({order: list(files) for order, files in shards})


def shard_files(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """The model's files by order."""
    return {n: sorted(spark.read.parquet(f"{folder}/order={n}").inputFiles()) for n in range(ORDER + 1)}


def score_texts(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` (doc_id as text, key, lang, text) with ``n_chars`` and ``nats``,
    the text's negative log probability, in place of the text."""
    shards = tuple((order, tuple(files)) for order, files in shard_files(rows.sparkSession, folder).items())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(shards)
        for batch in batches:
            nats, sizes = [], []
            for texts in _chunks(batch.pop("text")):
                grams, n = text_grams(texts)
                nats.append(-np.add.reduceat(scorer.score(grams).astype(np.float64), np.cumsum(n) - n))
                sizes.append(n)
            if nats:
                yield batch.assign(n_chars=np.concatenate(sizes), nats=np.concatenate(nats))

    return rows.mapInPandas(score, "doc_id string, key long, lang string, n_chars long, nats double")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """(doc_id, key, lang, n_chars, perplexity, threshold, kept) for every row.

    Documents that ``labels`` gives quality 1 are the trusted text, all of it.
    ``perplexity`` is per character, with a little average text added. Each
    language has its own threshold, documents without a language among
    themselves; a language without trusted documents uses that of all. Texts
    that are null or empty are average and stay, and without any trusted text
    every document stays. ``key`` hashes id and text; repeated rows get equal
    results. Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(
        docs[doc_id].alias("doc_id"),
        F.xxhash64(docs[doc_id], docs[text]).alias("key"),
        docs[lang].cast("string").alias("lang"),
        docs[text].alias("text"),
    )
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    # A filter finds the trusted texts where they lie. It lets some others pass;
    # only those are shuffled, to take their counts off again.
    passed, _ = split_by_keys(rows, rows["doc_id"], good, "doc_id")
    wrong = materialize(passed.select("doc_id").distinct().join(good, "doc_id", "left_anti"), "not-trusted")
    others, _ = split_by_keys(passed, passed["doc_id"], wrong, "doc_id")
    folder = train(passed, without=others.join(wrong, "doc_id", "left_semi"))
    scored = score_texts(rows.withColumn("doc_id", F.col("doc_id").cast("string")), folder)
    with text_batches(docs.sparkSession):
        scored = materialize(scored.withColumn("doc_id", F.col("doc_id").cast(kind)), "perplexity")

    trusted = scored.join(good, "doc_id", "left_semi")
    mean = trusted.agg(F.sum("nats") / F.sum("n_chars")).first()[0] or 0.0
    level = (F.col("nats") + PRIOR_CHARS * mean) / (F.col("n_chars") + PRIOR_CHARS)
    limit = F.percentile_approx(level, TRUSTED_SHARE, 100_000) + MARGIN
    overall = trusted.agg(limit).first()[0]
    limits = trusted.groupBy("lang").agg(limit.alias("limit")).withColumnRenamed("lang", "of")
    threshold = F.coalesce("limit", F.lit(overall).cast("double"))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "key",
        "lang",
        "n_chars",
        F.exp(level).alias("perplexity"),
        F.exp(threshold).alias("threshold"),
        F.coalesce(level <= threshold, F.lit(True)).alias("kept"),
    )
