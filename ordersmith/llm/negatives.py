"""Hard negatives for training embeddings.

For an anchor and one of its positives (near rows with its label), a hard
negative is a row with another label that scores almost as high as the positive.

Every anchor is scored against every row, exactly, with the Four Russians'
trick: an anchor's components are taken in groups of eight, and a table holds
the sum of each of the 256 subsets of a group. A row's components are packed the
other way round, bit by bit: one byte holds one bit of eight components. So each
byte looks up one subset sum, and the sums, shifted by their bit's place, add up
to the inner product.

Anchors are stored as a table that every task reads block by block. Rows with an
anchor's label are scored to find positives and only the others to find
negatives, so each pair is scored about once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import materialize

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest scaled component, so that scores of up to 1024 components fit 64 bits.
LARGEST = 1 << 26

#: Rows and anchors scored at once (32 MB of scores).
_ROWS, _ANCHORS = 1 << 16, 64

_FOUND = "anchor_key long, anchor_id long, place int, positive_id long, positive_score long, key long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """(key, vec_id, label, vector) with components as whole numbers, without
    the rows that can't be scored. ``key`` tells rows with equal ids apart."""
    raw = vectors[embedding]
    scaled = F.transform(raw, lambda x: F.floor(x.cast("double") * SCALE))
    bad = F.exists(raw, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * SCALE >= LARGEST))
    named = vectors[vec_id].isNotNull() & vectors[label].isNotNull()
    return vectors.where(named & raw.isNotNull() & ~bad).select(
        F.xxhash64(vectors[vec_id], vectors[label], raw).alias("key"),
        vectors[vec_id].cast("long").alias("vec_id"),
        vectors[label].cast("long").alias("label"),
        scaled.cast("array<int>").alias("vector"),
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of equal width, a multiple of eight; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): the sum of every subset of each anchor's groups
    of eight components."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 256, len(anchors)), anchors.dtype)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + groups[:, j, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(bits, groups, rows): one bit of eight components per byte. The last
    plane holds the signs."""
    bits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    planes = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes))


def score(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """(rows, anchors): exact inner products, from looked-up sums alone."""
    bits, groups, rows = planes.shape
    total = np.zeros((rows, sums.shape[2]), sums.dtype)
    part, found = np.empty_like(total), np.empty_like(total)
    for b in range(bits):
        part[:] = 0
        for g in range(min(groups, len(sums))):
            part += np.take(sums[g], planes[b, g], axis=0, out=found, mode="clip")
        part <<= b
        if b < bits - 1:
            total += part
        else:  # the sign's place counts negative
            total -= part
    return total


def _first_per_group(group: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first ``most`` of their (sorted) group."""
    start = np.searchsorted(group, group)
    return np.arange(len(group)) - start < most


class _Rows:
    """A block of rows in the order in which ties are broken."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        key, ids, label = (table[c].to_numpy() for c in ("key", "vec_id", "label"))
        _, first = np.unique(key, return_index=True)  # copies of a row count once
        order = first[np.lexsort((key[first], ids[first]))]
        self.key, self.ids, self.label = key[order], ids[order], label[order]
        vectors = table["vector"].combine_chunks()
        matrix = _matrix(vectors)[order]
        self.width = int(np.abs(matrix).max(initial=0))
        self.planes = bit_planes(matrix)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Rows]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            held.append(batch.slice(at, _ROWS))
            size += held[-1].num_rows
            if size >= _ROWS:
                yield _Rows(held)
                held, size = [], 0
    if size:
        yield _Rows(held)


def _anchor_blocks(files: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Anchors from the stored table, a few at a time, with the sums of their subsets."""
    for path in files:
        store, local = fs.FileSystem.from_uri(path)
        with store.open_input_file(local) as file:
            for batch in pq.ParquetFile(file).iter_batches(_ANCHORS):
                if batch.num_rows:
                    found = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("key", "vec_id", "label")}
                    found["matrix"] = _matrix(batch["vector"])
                    for c in ("positive_ids", "positive_scores"):
                        if c in batch.schema.names:
                            found[c] = batch[c]
                    yield found


def _sums_for(matrix: np.ndarray, rows: _Rows) -> np.ndarray:
    """Subset sums in 32 bits if no score can be larger, else in 64."""
    small = matrix.shape[1] * int(np.abs(matrix).max(initial=0)) * 4 * (rows.width + 1) < 1 << 31
    return subset_sums(matrix.astype(np.int32 if small else np.int64))


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in _FOUND.split(", ")]
    types = [pa.int32() if c.endswith(" int") else pa.int64() for c in _FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)


def _positives(files: list[str], most: int):
    """Each anchor's best rows of its own label, of every block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            by_label = np.argsort(rows.label, kind="stable")
            labels = rows.label[by_label]
            for anchors in _anchor_blocks(files):
                for label in np.unique(anchors["label"]):
                    at = by_label[np.searchsorted(labels, label) : np.searchsorted(labels, label, "right")]
                    mine = np.flatnonzero(anchors["label"] == label)
                    if not len(at):
                        continue
                    found = score(rows.planes[:, :, at], _sums_for(anchors["matrix"][mine], rows))
                    # One more than asked for, since the anchor itself may be there.
                    least = np.partition(found, -min(most + 1, len(at)), axis=0)[-min(most + 1, len(at))]
                    row, col = np.nonzero(found >= least)
                    other = rows.key[at[row]] != anchors["key"][mine[col]]
                    row, col = row[other], col[other]
                    order = np.lexsort((row, -found[row, col], col))
                    order = order[_first_per_group(col[order], most)]
                    row, col = row[order], col[order]
                    none = np.zeros(len(row), np.int64)
                    yield _batch(
                        anchors["key"][mine[col]], anchors["vec_id"][mine[col]], none, none, none,
                        rows.key[at[row]], rows.ids[at[row]], found[row, col],
                    )

    return search


def _negatives(files: list[str], most: int, percent: int):
    """For each anchor and positive the best rows of other labels, of every
    block, that score from ``percent`` percent of the positive up to as much."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            for anchors in _anchor_blocks(files):
                places = anchors["positive_ids"].value_lengths().to_numpy(zero_copy_only=False)
                wide = np.arange(places.max()) < places[:, None]
                high = np.full(wide.shape, -1, np.int64)
                high[wide] = anchors["positive_scores"].flatten().to_numpy()
                ids = np.zeros(wide.shape, np.int64)
                ids[wide] = anchors["positive_ids"].flatten().to_numpy()
                whole, rest = np.divmod(high, 100)
                low = np.where(high < 0, 0, whole * percent - -rest * percent // 100)
                found = score(rows.planes, _sums_for(anchors["matrix"], rows))
                hit = (found >= np.where(high < 0, LARGEST**2 * 1024 - 1, low).min(1)) & (found <= high.max(1))
                row, col = np.nonzero(hit)
                other = rows.label[row] != anchors["label"][col]
                row, col = row[other], col[other]
                order = np.lexsort((row, -found[row, col], col))
                row, col = row[order], col[order]
                value = found[row, col].astype(np.int64)
                for place in range(wide.shape[1]):
                    fits = np.flatnonzero((value >= low[col, place]) & (value <= high[col, place]))
                    fits = fits[_first_per_group(col[fits], most)]
                    r, c = row[fits], col[fits]
                    if len(r):
                        yield _batch(
                            anchors["key"][c], anchors["vec_id"][c], np.full(len(r), place), ids[c, place],
                            high[c, place], rows.key[r], rows.ids[r], value[fits],
                        )

    return search


def _best(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows per anchor and place, numbered from 1. Copies of a
    row share a number, and one of them stays."""
    order = Window.partitionBy("anchor_key", "place").orderBy(F.desc("score"), "vec_id", "key")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= most)
    return ranked.dropDuplicates(["anchor_key", "place", "rank"])


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the components, each times 256 and rounded
    down. An anchor's positives are the ``positives`` other rows of its label
    that score highest. For each of them the ``negatives`` highest rows of other
    labels follow, ranked from 1, that score at most as high as the positive and
    at least ``percent`` percent of it. Ties go to the smaller id. Where there
    are fewer, all are given; an anchor without positives or with none that is
    matched gives no row.

    Rows take no part if the id, the label or the vector is null, or a component
    is null, not finite or beyond 262,144. Shorter vectors are filled up with zeros.
    Repeated rows count once; rows that differ but share an id count each. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = whole_vectors(vectors, vec_id, embedding, label)
    chosen = whole_vectors(vectors.where(is_anchor), vec_id, embedding, label).dropDuplicates(["key"])
    chosen = materialize(chosen, "anchors")
    near = rows.mapInArrow(_positives(chosen.inputFiles(), positives), _FOUND)
    near = _best(near, positives).groupBy("anchor_key").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")
    )
    paired = chosen.join(near, chosen["key"] == near["anchor_key"]).select(
        *chosen.columns, F.col("near.vec_id").alias("positive_ids"), F.col("near.score").alias("positive_scores")
    )
    paired = materialize(paired, "anchors-with-positives")
    found = rows.mapInArrow(_negatives(paired.inputFiles(), negatives, percent), _FOUND)
    return _best(found, negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
