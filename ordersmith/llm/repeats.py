"""Passages that occur more than once, removed from every document.

A byte is removed if it lies in a string of 200 bytes that also starts
somewhere else, in the same or another document. The strings are compared by
refining buckets, as in bucket-pointer suffix sorting: strings that begin with
the same few bytes share a bucket identifier, and longer identifiers come from
pairing a position's identifier with that of a later position, the result
being paired again.

Not every suffix is sorted. Each window of 200 bytes is represented by the
32-byte string inside it with the least identifier, its anchor. Equal windows
have equal anchors, so buckets start from anchors, about one for 85 bytes, and
most hold a single one and are done. In the others, runs of windows with the
same anchor are told apart by the identifier of all the text they cover, and
only where that differs are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import bit_filter
from ordersmith.session import materialize

WINDOW = 200
ANCHOR = 32
#: Windows handled at a time; positions fit into the low bits of an identifier.
_SLAB_BITS = 16
_SLAB = (1 << _SLAB_BITS) - WINDOW
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUNS = "key long, start long, windows int, bucket long, run long"
SPANS = "key long, start long, end long, bucket long, needed boolean"


def _pair(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """One identifier for each identifier and the one at a later position."""
    out = (later ^ later >> np.uint64(29)) * _K2
    out += ids * _K1
    out ^= out >> np.uint64(32)
    return out


def identifiers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the 32-byte and the 200-byte strings that start at each
    position. Equal strings have equal identifiers."""
    ids = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    size, anchors = 8, None
    while size < 128:
        ids = _pair(ids[:-size], ids[size:])
        size *= 2
        if size == ANCHOR:
            anchors = ids
    rest = WINDOW - size
    return anchors, _pair(ids[:-rest], ids[rest:])


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def slab_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: (first window, windows, bucket,
    run), ``bucket`` identifying the anchor and ``run`` all text covered."""
    anchors, windows = identifiers(data)
    low = np.uint64((1 << _SLAB_BITS) - 1)
    ranked = anchors & ~low | np.arange(len(anchors), dtype=np.uint64)
    at = (_least_in_window(ranked, WINDOW - ANCHOR + 1) & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    counts = np.diff(np.append(starts, len(at)))
    cover = _pair(windows[starts], windows[starts + counts - 1] + counts.astype(np.uint64))
    return starts, counts, anchors[at[starts]], cover


def _slabs(data: bytes) -> Iterator[tuple[int, bytes]]:
    for at in range(0, len(data) - WINDOW + 1, _SLAB):
        yield at, data[at : at + _SLAB + WINDOW - 1]


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts, held = [], 0
        for key, data in zip(batch["key"], batch["data"], strict=True):
            for at, slab in _slabs(data):
                starts, counts, bucket, run = slab_runs(slab)
                parts.append((np.full(len(starts), key), starts + at, counts, bucket.view(np.int64), run.view(np.int64)))
                held += len(starts)
                if held > 500_000:
                    yield _table(parts)
                    parts, held = [], 0
        if parts:
            yield _table(parts)


def _table(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    names = ["key", "start", "windows", "bucket", "run"]
    return pd.DataFrame({n: np.concatenate(x) for n, x in zip(names, zip(*parts, strict=True), strict=True)})


def _with_neighbours(batches: Iterator[pd.DataFrame], *names: str) -> Iterator[tuple[pd.DataFrame, ...]]:
    """Sorted rows again, with two tables that tell for each of the columns
    ``names`` whether a row agrees, up to that column, with the row before and
    the row after it. Groups may be of any size: one row is held at a time."""
    held, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat((held, batch), ignore_index=True)
        agree = np.ones(len(rows) - 1, bool)
        after = {}
        for name in names:
            values = rows[name].to_numpy()
            agree = agree & (values[1:] == values[:-1])
            after[name] = agree
        first = before if before is not None else dict.fromkeys(names, False)
        earlier = {n: np.concatenate(([first[n]], x)) for n, x in after.items()}
        yield rows.iloc[:-1], pd.DataFrame({n: x[:-1] for n, x in earlier.items()}), pd.DataFrame(after)
        held, before = rows.iloc[-1:], {n: bool(x[-1]) for n, x in earlier.items()}
    if held is not None:
        yield held, pd.DataFrame(before, index=[0]), pd.DataFrame(dict.fromkeys(names, False), index=[0])


def _refine_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by bucket and run: every run that occurs twice or more
    (a repeated span, ``bucket`` null), and one of each kind of run in buckets
    that hold several kinds (``bucket`` set), ``needed`` if it occurs once."""
    in_first = True
    for rows, before, after in _with_neighbours(batches, "bucket", "run"):
        if not len(rows):
            continue
        old_bucket, old_run = before["bucket"].to_numpy(), before["run"].to_numpy()
        repeated = old_run | after["run"].to_numpy()
        yield _spans(rows[repeated], None, None)
        # Whether a row is of the first kind in its bucket.
        at = np.arange(len(rows))
        began = np.maximum.accumulate(np.where(~old_bucket, at, -1))
        changed = np.maximum.accumulate(np.where(old_bucket & ~old_run, at, -1))
        of_first = np.where((began < 0) & (changed < 0), in_first, began > changed)
        in_first = bool(of_first[-1])
        # The last row of the first kind, and the first row of every other.
        pick = np.where(of_first, after["bucket"] & ~after["run"], ~old_run)
        yield _spans(rows[pick], ~repeated[pick], rows["bucket"].to_numpy()[pick])


def _shared_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The needed ones among windows that have an equal; sorted by window."""
    for rows, before, after in _with_neighbours(batches, "window"):
        shared = (before["window"].to_numpy() | after["window"].to_numpy()) & rows["needed"].to_numpy()
        yield rows.loc[shared, ["key", "start"]]


def _spans(rows: pd.DataFrame, needed: np.ndarray | None, bucket: np.ndarray | None) -> pd.DataFrame:
    start = rows["start"].to_numpy()
    none = pd.array([None] * len(rows), dtype="Int64")
    return pd.DataFrame(
        {
            "key": rows["key"].to_numpy(),
            "start": start,
            "end": start + rows["windows"].to_numpy() + (WINDOW - 1),
            "bucket": none if bucket is None else pd.array(bucket, dtype="Int64"),
            "needed": np.zeros(len(rows), bool) if needed is None else needed,
        }
    )


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, start, window, needed) for each window of the given spans."""
    for batch in batches:
        parts = []
        for row in batch.itertuples():
            _, windows = identifiers(row.data)
            # The anchor's identifier makes windows with different anchors differ twice.
            windows = _pair(windows, np.full(len(windows), row.bucket).view(np.uint64))
            n = len(windows)
            parts.append((np.full(n, row.key), row.start + np.arange(n), windows.view(np.int64), np.full(n, row.needed)))
        if parts:
            names = ["key", "start", "window", "needed"]
            yield pd.DataFrame({n: np.concatenate(x) for n, x in zip(names, zip(*parts, strict=True), strict=True)})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, data, spans in zip(batch["doc_id"], batch["data"], batch["spans"], strict=True):
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            if spans is not None:
                starts, ends = np.divmod(np.sort(spans), 1 << 31)
                ends = np.maximum.accumulate(ends)
                edge = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
                for start, end in zip(starts[edge].tolist(), ends[np.append(edge[1:] - 1, len(ends) - 1)].tolist(), strict=True):
                    kept.update(data[at:start])
                    at, removed, runs = end, removed + end - start, runs + 1
            kept.update(data[at:])
            rows.append((key, len(data), removed, runs, kept.hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(key, start, end) byte spans made of repeated windows, from ``rows`` with
    a key and the text's bytes as ``data``. Spans may touch or overlap."""
    runs = rows.where(F.octet_length("data") >= WINDOW).mapInPandas(_find_runs, RUNS)
    sorted_runs = runs.repartition("bucket").sortWithinPartitions("bucket", "run")
    found = materialize(sorted_runs.mapInPandas(_refine_runs, SPANS), "repeated-runs")
    whole = found.where("bucket is null").select("key", "start", "end")
    open_runs = found.where("bucket is not null")
    is_open = bit_filter(open_runs.select("key").distinct(), "key")
    # Only the stretch of text that a run covers goes on, and only once per run.
    texts = rows.where(is_open(F.col("key"))).dropDuplicates(["key"])
    stretch = F.substring("data", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int"))
    windows = (
        texts.join(open_runs, "key")
        .select("key", "start", "bucket", "needed", stretch.alias("data"))
        .mapInPandas(_single_windows, "key long, start long, window long, needed boolean")
    )
    single = (
        windows.repartition("window")
        .sortWithinPartitions("window")
        .mapInPandas(_shared_windows, "key long, start long")
        .select("key", "start", (F.col("start") + WINDOW).alias("end"))
    )
    return whole.union(single)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row.

    Texts are taken as UTF-8; null is empty. Texts shorter than 200 bytes keep
    all they have. All copies of a passage go, the first one too, and repeated
    rows are copies of each other. Other columns are ignored. Texts are
    shuffled only if a repeated passage was found in them.
    """
    data = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], docs[text]).alias("key"), data.alias("data"))
    spans = (
        repeated_spans(rows.select("key", "data"))
        .groupBy("key")
        .agg(F.collect_set(F.col("start") * (1 << 31) + F.col("end")).alias("spans"))
    )
    spans = materialize(spans, "repeated-spans")
    is_cut = bit_filter(spans.select("key"), "key")
    kind = rows.schema["doc_id"].dataType.simpleString()
    cut = (
        rows.where(is_cut(F.col("key")))
        .join(spans, "key", "left")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "data", "spans")
        .mapInPandas(_cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
    nothing = F.lit(0).cast("long")
    whole = rows.where(~is_cut(F.col("key"))).select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        nothing.alias("n_removed"),
        nothing.alias("n_spans"),
        F.sha2("data", 256).alias("kept_sha256"),
    )
    return whole.union(cut)
