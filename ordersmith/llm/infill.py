"""Fill-in-the-middle training texts.

A text is cut at two token ends into prefix, middle and suffix, and put
together again with the middle last, so that a model learns to fill gaps. A
token is a run of characters with the white space before it; white space at the
end of a text is a token of its own.

Token ends are found eight bytes at a time: the UTF-8 bytes of a whole batch
are viewed as 64-bit words, arithmetic marks every byte that ends a token, and
running counts of the marks lead from a token's number to its word and byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of text worked on at once; a longer text is worked on by itself.
_CHUNK = 4 << 20
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


def _each(value: int) -> np.uint64:
    """A word with ``value`` in each of its bytes."""
    return np.uint64(value) * _ONES


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is ASCII white space."""
    low = words & ~_HIGH

    def at_least(value: int) -> np.ndarray:
        return low + _each(0x80 - value)

    control = at_least(0x09) & ~at_least(0x0E)
    blank = at_least(0x20) & ~at_least(0x21)
    return (control | blank) & ~words & _HIGH


class _Marks:
    """Marked bytes (high bit set) and how many lie before each word."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.until = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Marks among the first ``at`` bytes."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return np.where(word > 0, self.until[word - 1], 0) + np.bitwise_count(below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The byte that holds the mark of this number, counted from 1."""
        word = np.searchsorted(self.until, number)
        rest = number - np.where(word > 0, self.until[word - 1], 0)
        # Byte i of the product counts the marks in bytes 0 to i.
        counts = (self.words[word] >> np.uint64(7)) * _ONES
        reached = ((counts | _HIGH) - rest.astype(np.uint64) * _ONES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray):
    """Token counts and the lengths of prefix and middle in code points, for the
    texts between ``starts`` and ``ends`` of the bytes in ``data``."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    space = _spaces(words)
    after = space >> np.uint64(8)
    after[:-1] |= space[1:] << np.uint64(56)
    token_ends = ~space & after
    # A text's last byte always ends a token, whatever text comes next.
    token_ends.view(np.uint8)[ends[ends > starts] - 1] = 0x80
    tokens = _Marks(token_ends)
    # Bytes 10xxxxxx continue a character.
    continued = _Marks(words & ~(words << np.uint64(1)) & _HIGH)

    done = tokens.before(starts)
    n = tokens.before(ends) - done
    cuts = np.sort(np.stack((first % (n + 1), second % (n + 1))), axis=0)
    at = np.where(cuts > 0, tokens.find(np.maximum(done + cuts, 1)) + 1, starts)
    chars = at - continued.before(at)
    prefix = chars[0] - (starts - continued.before(starts))
    return n, prefix, chars[1] - chars[0]


def cut_texts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """For every text the number of its tokens and the lengths of prefix and
    middle in code points. The prefix ends after the smaller of ``first`` and
    ``second``, each modulo the number of tokens plus one; the middle after the
    larger."""
    text = text.cast(pa.large_string())
    size = len(text)
    _, offsets, data = text.buffers()
    places = np.frombuffer(offsets, np.int64)[text.offset : text.offset + size + 1] if size else np.zeros(1, np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and places[-1] else np.zeros(0, np.uint8)
    numbers = [np.asarray(x.to_numpy(zero_copy_only=False), np.int64) for x in (first, second)]
    out = np.zeros((3, size), np.int64)
    at = 0
    while at < size:
        to = max(at + 1, int(np.searchsorted(places, places[at] + _CHUNK, "right")) - 1)
        base = places[at]
        part = bytes_[base : places[to]]
        out[:, at:to] = _cut(part, places[at:to] - base, places[at + 1 : to + 1] - base, *(x[at:to] for x in numbers))
        at = to
    return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "prefix_chars", "middle_chars"])


def join_parts(form: Column, prefix: Column, middle: Column, suffix: Column) -> Column:
    """The three parts with their marks, in the order that ``form`` names."""
    suffix_first = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    prefix_first = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    return F.when(form == "spm", suffix_first).when(form == "psm", prefix_first)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""

    def between(start: str, end: str) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    suffix_first = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    prefix_first = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    return F.when(form == "spm", suffix_first).when(form == "psm", prefix_first).otherwise(output)


def fill_in_middle(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    share: int = 50,
    suffix_first: int = 80,
    seed: int = 42,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    those with the suffix first (``spm``), the others with the prefix first
    (``psm``). The choices and the two cuts come from a hash of ``seed`` and the
    id, so a repeated run gives the same texts and equal rows equal results; a
    null id counts as an empty one. Texts that are empty or hold one of the
    marks stay as they are (``plain``), as do the rest. Null is read as the
    empty text. ``n`` counts a text's tokens; the lengths are null for plain
    texts. An empty table gives an empty result; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[doc_id].cast("string"), F.lit(""))), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    cut = F.arrow_udf(cut_texts, "n long, prefix_chars long, middle_chars long")
    rows = docs.select(docs[doc_id].alias("doc_id"), whole_text(docs[text]).alias("text"), *[number(k).alias(f"h{k}") for k in range(4)])
    rows = rows.withColumn("cut", cut("text", "h0", "h1"))
    whole = F.col("text")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (F.col("h2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm")
    ends = [F.col("cut.prefix_chars"), F.col("cut.prefix_chars") + F.col("cut.middle_chars")]
    parts = [
        F.substring(whole, F.lit(1), ends[0].cast("int")),
        F.substring(whole, (ends[0] + 1).cast("int"), F.col("cut.middle_chars").cast("int")),
        F.substring(whole, (ends[1] + 1).cast("int"), F.length(whole)),
    ]
    rows = rows.withColumn("form", form)
    return rows.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.middle_chars")).alias("middle_chars"),
        F.coalesce(join_parts(F.col("form"), *parts), whole).alias("output"),
    )
