"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint of 64 bits is cut into three segments. Of two fingerprints that
differ in at most four bits, one segment differs in at most one. So every
segment is indexed once for each of its bits with that bit left out: two close
fingerprints then share an index entry exactly, and an equality join finds
them. Each candidate is verified by counting differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.components import connected_components
from ordersmith.session import materialize, text_batches

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Index entries with more fingerprints than this are linked by midpoints.
LARGE = 4096

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words lie between ASCII white space, with A-Z in lower case. Every run of
    ``shingle`` words counts, repeats included; shorter texts are one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(words) - n :].tolist(), strict=True)),
        dtype="<u8",
        count=n,
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """(doc_id, key, fingerprint) per row; ``key`` hashes id and text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch.pop("text")]
            yield batch.assign(fingerprint=np.array(prints, dtype=np.int64))

    rows = docs.select(
        docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], docs[text]).alias("key"), docs[text].alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Ids pass through Python as text: a null among integers would turn them into floats.
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        compute, "doc_id string, key long, fingerprint long"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def _variants(prints: DataFrame) -> DataFrame:
    """(entry, fingerprint): each segment without one of its bits, for each bit."""
    fp = F.col("fingerprint")
    entries = []
    for start, width in SEGMENTS:
        for bit in range(start, start + width):
            mask = sum(1 << b for b in range(start, start + width) if b != bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            # The segment's bits, rotated down, with the number of the omitted bit above them.
            entries.append(
                F.shiftrightunsigned(fp.bitwiseAND(F.lit(signed)), start).bitwiseOR(F.lit(bit << 32))
            )
    return prints.select(F.explode(F.array(*entries)).alias("entry"), "fingerprint")


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each a and b; every set is named by its least index."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def _link_entries(entry: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``distance`` that share an
    entry. ``entry`` is sorted. Every pair is compared, but only one link per
    fingerprint is given: to the first of the set it belongs to."""
    n = len(entry)
    ends = np.searchsorted(entry, entry, side="right")
    parent, left, step = np.arange(n), np.arange(n), 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            break
        close = np.bitwise_count(prints[left] ^ prints[left + step]) <= distance
        if close.any():
            parent = _merge(parent, left[close], left[close] + step)
        step += 1
    linked = np.flatnonzero(parent != np.arange(n))
    return prints[linked], prints[parent[linked]]


def _compare(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) from rows sorted by entry. The fingerprints of an entry
    with more than ``LARGE`` of them are passed on alone, b being null."""

    def frame(a: np.ndarray, b: np.ndarray | None) -> pd.DataFrame:
        far = pd.array([None] * len(a), dtype="Int64") if b is None else pd.array(b.view(np.int64), dtype="Int64")
        return pd.DataFrame({"a": a.view(np.int64), "b": far}).drop_duplicates()

    def compare(entry: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
        _, at, size = np.unique(entry, return_inverse=True, return_counts=True)
        large = size[at] > LARGE
        if large.any():
            yield frame(prints[large], None)
        yield frame(*_link_entries(entry[~large], prints[~large], distance))

    kept_entry, kept = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        entry = np.concatenate((kept_entry, batch["entry"].to_numpy()))
        prints = np.concatenate((kept, batch["fingerprint"].to_numpy().view(np.uint64)))
        if not len(entry):
            continue
        cut = int(np.searchsorted(entry, entry[-1]))
        if cut:
            yield from compare(entry[:cut], prints[:cut])
        kept_entry, kept = entry[cut:], prints[cut:]
        if len(kept) > LARGE:
            # Too large already: pass these on, and keep enough to know the rest of it as large.
            yield frame(kept[: -LARGE - 1], None)
            kept_entry, kept = kept_entry[-LARGE - 1 :], kept[-LARGE - 1 :]
    if len(kept):
        yield from compare(kept_entry, kept)


def _midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints of large entries, without comparing pairs.

    Fingerprints at most four bits apart have a common midpoint, at most two
    bits from either; and any two with a common midpoint are that close. Each
    is listed under all numbers half the distance away and tied to the least
    fingerprint there, so the work grows with the number of fingerprints, not
    with its square. An odd distance has unequal halves: those within the longer
    one are tied to the least within the shorter one.
    """
    shorter = distance // 2
    flips = [1 << i for i in range(64)]
    rings = [[0], flips, [flips[i] | flips[j] for i in range(64) for j in range(i)]]
    near = [m for ring in rings[: distance - shorter + 1] for m in ring]
    masks = F.from_json(F.lit(str([m - (1 << 64) if m >> 63 else m for m in near])), "array<bigint>")
    spread = prints.select(
        F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("middle"), "fingerprint"
    )
    is_close = F.bit_count(F.col("middle").bitwiseXOR(F.col("fingerprint"))) <= shorter
    least = spread.groupBy("middle").agg(F.min(F.when(is_close, F.col("fingerprint"))).alias("b"), F.count("*").alias("n"))
    return (
        spread.join(least.where("n > 1 and b is not null").select("middle", "b"), "middle")
        .select(F.col("fingerprint").alias("a"), "b")
        .where("a <> b")
        .distinct()
    )


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fingerprint``) that
    connect all those at most ``distance`` (four at most) bits apart."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the segments find distances from 0 to {MAX_DISTANCE}")
    rows = _variants(prints).repartition("entry").sortWithinPartitions("entry")
    found = materialize(
        rows.mapInPandas(lambda batches: _compare(batches, distance), "a long, b long"), "fingerprint-links"
    )
    large = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    links = found.where("b is not null")
    if large.isEmpty():
        return links
    return links.union(_midpoint_links(large, distance))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(doc_id, key, fingerprint, group, component_id) for every row.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``distance`` differing bits, the document itself included; null
    when no document of the group has an id. ``group`` is the same for the same
    documents and never null. ``key`` hashes id and text. Texts
    without words, null among them, all have fingerprint 0 and so belong
    together. Repeated rows get equal results. Other columns are ignored.

    Exact copies share a fingerprint and are compared once, whatever their
    number. Only fingerprints are shuffled, never texts.
    """
    with text_batches(docs.sparkSession):
        prints = materialize(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(firsts.select("fingerprint"), distance))
    members = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "group", "component_id")
