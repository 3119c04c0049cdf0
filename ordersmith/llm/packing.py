"""Packing documents into sequences of a fixed number of tokens.

Sequences are filled one after another, each as full as the lengths still
available allow (minimum bin slack): the longest remaining piece goes in, and
a subset-sum search over the other lengths, kept as bits of one number, finds
the fullest way to complete it. A combination found is used as often as its
lengths last. The search sees only how many pieces there are of each length,
so its size is bounded by the sequence length, not by the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.tokens import encoder, record_batch
from ordersmith.session import materialize, text_batches

CAPACITY = 4096
END_ID = 1
_PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, task int, rank long"


def fullest_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to
    ``space`` without exceeding it. ``counts`` is ordered by falling length."""
    within = (1 << space + 1) - 1
    reach, steps = 1, []
    for length, available in counts.items():
        if length > space:
            continue
        left, block = min(available, space // length), 1
        # Blocks of 1, 2, 4, ... copies reach every number of copies.
        while left > 0 and not reach >> space:
            take = min(block, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & within
            left, block = left - take, block * 2
        if reach >> space:
            break
    total, taken = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= length * take
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first, each,
    sequence, offset): from its ``first`` piece on, ``each`` pieces of the
    length go into every sequence from ``sequence`` on, the first at
    ``offset``. Rows are sorted by length, then first."""
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest_fill({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, rank): every text's ids
    and ``END_ID``, cut into pieces of ``capacity``. ``rank`` counts the pieces
    of equal length that the same task has made."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode, seen = TaskContext.get().partitionId(), encoder(tokenizer).encode_all, [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    n = len(part)
                    rows.append((key, piece, start, n, zlib.crc32(part.tobytes()), task, seen[n]))
                    seen[n] += 1
            yield record_batch(rows, _PIECES)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(docs[doc_id].cast("string").alias("doc_id"), docs[text].alias("text"))
    found = rows.mapInArrow(cut, _PIECES)
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every
    piece of every document.

    Only documents longer than ``capacity`` are cut. A null text is empty and
    so has the end id alone. Repeated rows are packed each for itself. Other
    columns are ignored; an empty table gives no pieces. Only the number of
    pieces per length (``capacity`` numbers at most) reaches the driver.
    """
    with text_batches(docs.sparkSession):
        pieces = materialize(token_pieces(docs, tokenizer, doc_id, text, capacity), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(by_task, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Lengths and ranks as one number, so that one search finds each piece's row.
        shift = 1 << 50
        keys = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            row = plan[np.searchsorted(keys, length * shift + rank, side="right") - 1]
            turn, slot = np.divmod(rank - row[:, 1], row[:, 2])
            yield batch.assign(sequence_id=row[:, 3] + turn, offset=row[:, 4] + slot * length)

    kind = pieces.schema["doc_id"].dataType.simpleString()
    names = ["piece", "start", "length", "ids_crc32"]
    return (
        ranked.select(F.col("doc_id").cast("string").alias("doc_id"), *names, "rank")
        .mapInPandas(
            place,
            "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
