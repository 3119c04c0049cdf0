"""Token ids of whole texts, word by word.

Tokenizers that split a text into words before merging characters never merge
across a space between two words. So a text's ids are the ids of its pieces
between single spaces, put together, and a piece that occurs many times needs to
be encoded only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Texts that start within so many bytes are encoded together. A worker remembers
#: so many words (about 20 MB); beyond that it starts afresh.
CHUNK, REMEMBERED = 4_000_000, 600_000
#: New words that the tokenizer takes at once.
_TOGETHER = 1_000

#: Marks a cut; texts that hold it themselves are encoded whole.
_CUT = "\x01"
_BOTH = rf"\1{_CUT}\2"
_SPACE = r"[\t-\r \x{85}\p{Z}]"
_OTHER = r"[^\t-\r \x{85}\p{Z}]"
#: White space next to other white space or at an end of the text.
_WIDE = rf"{_SPACE}{_SPACE}|^{_SPACE}|{_SPACE}$"
#: Words also end before ASCII punctuation (but for the apostrophe, which may
#: belong to the word) and around a single line end.
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_ENDS = [
    (rf"({_LETTER})({_MARKS})", _BOTH),
    (rf"({_LETTER})(\n{_LETTER})", _BOTH),
    (rf"((?:{_MARKS}|\x01)\n)({_LETTER})", _BOTH),
]
#: Letters, with or without a space before them, that no tokenizer takes apart
#: before it merges them.
_WORD = rf"^ ?{_LETTER}+$"
_LETTERS = "".join(x for x in map(chr, range(0x100)) if re.match(_LETTER, x))


class PieceEncoder:
    """Encodes texts with the tokenizer in ``path``, special tokens being
    ordinary text and none being added."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spelling = self._spelling()
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its merge model, piece by piece."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def _spelling(self) -> dict[int, str] | None:
        """How the merge model spells each letter and the space before a word; None
        if it doesn't get words letter by letter."""
        letters = {ord(x): "".join(self._pieces(x)) for x in _LETTERS}
        found, spelt = self._pieces(f" {_LETTERS}"), _LETTERS.translate(letters)
        if len(found) != 1 or not found[0].endswith(spelt) or self._pieces(_LETTERS) != [spelt]:
            return None
        return letters | {ord(" "): found[0].removesuffix(spelt)}

    def _forget(self) -> None:
        """Start anew to remember words: their ids in a row, and each one's number."""
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Remember words. The merge model takes them as they are spelt for it, which
        saves splitting and aligning them first."""
        ids, sizes = [self.ids], [self.sizes]
        for start in range(0, len(words), _TOGETHER):
            some = words.slice(start, _TOGETHER).to_pylist()
            if self.spelling:
                spelt = "\n".join(some).translate(self.spelling).split("\n")
                found = [[token.id for token in self.tokenizer.model.tokenize(word)] for word in spelt]
                new = np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64)
            else:
                new = self._encode(some)
            ids.append(new[0])
            sizes.append(new[1])
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def _chunk(self, column: pa.Array) -> list[np.ndarray]:
        """Each different piece is encoded once; numpy puts the ids together."""
        # Where white space comes in runs, only cut between two words.
        wide = pc.match_substring_regex(column, _WIDE)
        between = pc.replace_substring_regex(column.filter(wide), rf"({_OTHER}) ({_OTHER})", rf"\1{_CUT} \2")
        cut = pc.replace_with_mask(pc.replace_substring(column, " ", f"{_CUT} "), wide, between)
        for pattern, to in _ENDS:
            cut = pc.replace_substring_regex(cut, pattern, to)
        split = pc.split_pattern(cut, _CUT)
        coded = split.values.dictionary_encode()
        simple = pc.match_substring_regex(coded.dictionary, _WORD)
        words = coded.dictionary.filter(simple)
        if len(self.words) > REMEMBERED:
            self._forget()
        known, at = len(self.words), pc.index_in(words, self.words)
        new = words.filter(pc.is_null(at))
        self._learn(new)
        ids, sizes = self._encode(coded.dictionary.filter(pc.invert(simple)).to_pylist())
        # Remembered words come first, then the other pieces of these texts.
        place, simple = np.empty(len(simple), np.int64), simple.to_numpy(zero_copy_only=False)
        at = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        at[at < 0] = known + np.arange(len(new))
        place[simple] = at
        place[~simple] = len(self.words) + np.arange(len(sizes))
        ids, sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        piece = place[coded.indices.to_numpy()]
        n = sizes[piece]
        done = np.cumsum(n)
        places = np.repeat((np.cumsum(sizes) - sizes)[piece] - done + n, n)
        places += np.arange(len(places))
        offsets = split.offsets.to_numpy()
        out = np.split(ids[places], done[offsets[1:-1] - 1])
        for row in np.flatnonzero(pc.match_substring(column, _CUT)):
            out[row] = self._encode([column[row].as_py()])[0]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every whole text; none for null or empty. Memory that Arrow
        holds for later use is given back after each portion."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        ends = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK)) + 1
        for start, end in zip([0, *ends], [*ends, len(texts)], strict=True):
            if end > start:
                yield from self._chunk(pc.fill_null(texts.slice(start, end - start), "").cast(pa.large_string()))
                pa.default_memory_pool().release_unused()


@lru_cache(2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for ``path``, loaded once."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the strings, ints and longs of ``schema``."""
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])
