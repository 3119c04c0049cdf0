"""Which languages a text is written in.

A word's script (told by the ranges of its characters) leaves only the languages
that are written in it. Each of them scores the word by how often its character
n-grams occur in that language. The words' scores are then joined up: the best
path through a text pays a fixed price for every change of language, so a few
odd words don't end a span, while a passage in another language gets its own.

The model is a table of fixed size: n-grams are hashed to ``BUCKETS`` rows, with
a column for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import materialize

#: Characters of an n-gram, rows of the model, and languages in it at most (the
#: most frequent ones of the training texts).
NGRAM = 4
BUCKETS = 1 << 16
LANGUAGES = 200
#: The price of a change of language, in nats.
SWITCH = 12.0
#: What every n-gram is taken to have occurred besides its count.
SMOOTHING = 0.5
#: The share of a script's letters in a language from which on the language
#: counts as written in that script.
WRITTEN = 0.01

UNDETERMINED = "und"

#: Where Unicode's scripts begin; what lies between unnamed ranges is "other".
SCRIPTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1D00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x2E80, "han"), (0x3040, "kana"),
    (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"), (0xA4D0, "other"), (0xA720, "latin"),
    (0xA800, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB13, "other"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "latin"),
    (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

#: Characters worked on at once, and scores of words by language held at once.
_CHUNK, _SCORES = 1 << 19, 1 << 24


@lru_cache(1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point whether it is a letter (2) or a mark on one (1), and
    its script's number."""
    kinds = ({"L": 2, "M": 1}.get(category(chr(c))[0], 0) for c in range(0x110000))
    letter = np.fromiter(kinds, np.int8, 0x110000)
    starts = np.array([0] + [start for start, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index("latin")] + [SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int8)
    script = names[np.searchsorted(starts, np.arange(0x110000), "right") - 1]
    return letter, script


class Words:
    """The words (runs of letters and their marks) of some texts, and the hashed n-grams of each."""

    def __init__(self, texts: list[str]) -> None:
        letter, script = _letters()
        joined = "\n".join(["", *texts, "", "", ""]).lower()
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kind = letter[points]
        is_letter = kind > 0
        edges = np.diff(is_letter.astype(np.int8))
        for at in np.flatnonzero((edges == 1) & (kind[1:] == 1)) + 1:
            # A run that starts with a mark: no word, unless a letter follows.
            end = at + int(np.argmin(is_letter[at:]))
            is_letter[at:end] = (kind[at:end] == 2).any()
        edges = np.diff(is_letter.astype(np.int8))
        self.starts = np.flatnonzero(edges == 1) + 1
        self.sizes = np.flatnonzero(edges == -1) + 1 - self.starts
        # N-grams begin one place before a word and reach past its end.
        code = np.where(is_letter, points, 0).astype(np.uint64)
        mixed = np.zeros(len(code), np.uint64)
        for k in range(NGRAM):
            mixed[: len(code) - k] += code[k:] * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % (1 << 64) | 1)
        mixed ^= mixed >> np.uint64(31)
        hashed = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64) % BUCKETS
        wanted = is_letter.copy()
        wanted[self.starts - 1] = True
        self.grams = hashed[wanted]
        self.first = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.script = script[points[self.starts]]
        # Texts are told apart by their line in the joined text; lower-casing can
        # change their length, so lines are counted, not computed.
        lines = np.array([t.count("\n") + 1 for t in texts])
        line = np.cumsum(points == 10)[self.starts] - 1
        self.text = np.searchsorted(np.cumsum(lines), line, "right")


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Texts by some hundred thousand characters, with the first one's place."""
    held, size, start = [], 0, 0
    for at, text in enumerate(texts, 1):
        held.append(text or "")
        size += len(held[-1])
        if size > _CHUNK or at == len(texts):
            yield start, held
            held, size, start = [], 0, at


def _count(names: list[str]):
    """N-grams and letters by script (in the rows after the buckets) of every language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(names)), np.int64)
        for batch in batches:
            of = np.array([names.index(x) for x in batch["lang"]], np.int64)
            for start, texts in _chunks(batch["text"]):
                words = Words(texts)
                lang = of[start + words.text]
                grams = words.grams * len(names) + np.repeat(lang, words.sizes + 1)
                scripts = (BUCKETS + words.script.astype(np.int64)) * len(names) + lang
                totals += np.bincount(grams, minlength=totals.size).reshape(totals.shape)
                totals += np.bincount(scripts, words.sizes, totals.size).astype(np.int64).reshape(totals.shape)
        row, lang = np.nonzero(totals)
        yield pd.DataFrame({"row": row, "lang": lang, "n": totals[row, lang]})

    return count


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The model as a stored table (row, lang, n) from all texts of ``labelled``.

    Rows whose text or language is null teach nothing. If there are more than
    ``LANGUAGES`` languages, the ones with the most texts are learned. Tasks
    combine their counts before the shuffle, so at most ``BUCKETS`` rows per
    language and task are moved.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].cast("string").alias("lang")).dropna()
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    names = sorted(r["lang"] for r in common)
    counted = rows.where(F.col("lang").isin(names)).mapInPandas(_count(names), "row int, lang int, n long")
    listed = F.get(F.array(*map(F.lit, names)) if names else F.array().cast("array<string>"), F.col("lang"))
    return materialize(counted.groupBy("row", "lang").agg(F.sum("n").alias("n")).select("row", listed.alias("lang"), "n"), "languages")


class Model:
    """Scores of hashed n-grams by language, and which languages a script is for."""

    def __init__(self, rows: list[int], langs: list[str], counts: list[int]) -> None:
        self.names = sorted(set(langs))
        table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(self.names)), np.float64)
        table[rows, [self.names.index(x) for x in langs]] = counts
        seen = table[:BUCKETS] + SMOOTHING
        self.scores = np.log(seen / seen.sum(0)).astype(np.float32)
        scripts = table[BUCKETS:]
        self.written = scripts > WRITTEN * scripts.sum(0)
        # A script that no language is known to use rules none out.
        self.written[~self.written.any(1)] = True

    @staticmethod
    @lru_cache(2)
    def load(files: tuple[str, ...]) -> Model:
        tables = []
        for path in files:
            store, local = fs.FileSystem.from_uri(path)
            tables.append(pq.read_table(local, filesystem=store, partitioning=None))
        table = pa.concat_tables(tables)
        return Model(*(table[c].to_pylist() for c in ("row", "lang", "n")))

    def word_scores(self, words: Words) -> np.ndarray:
        """(words, languages), much lower for languages not written in the word's script."""
        if not len(words.starts):
            return np.zeros((0, len(self.names)), np.float32)
        found = np.add.reduceat(self.scores[words.grams], words.first)
        return found - 1e4 * ~self.written[words.script]


def best_paths(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word on the best path through its text.

    ``text`` gives each word's text and rises. All texts advance together, word
    by word; those that have ended drop out.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(starts, append=len(text))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    stay = np.zeros(scores.shape, bool)  # whether a word's language was the previous word's too
    best = np.zeros(len(text), np.int32)  # the best language up to each word
    path = np.zeros(len(text), np.int32)
    longest = int(sizes.max(initial=0))
    alive = np.searchsorted(-sizes, -np.arange(longest), "left")
    total = scores[starts]
    best[starts] = total.argmax(1)
    for k in range(1, longest):
        at, total = starts[: alive[k]] + k, total[: alive[k]]
        changed = total.max(1, keepdims=True) - switch
        stay[at] = total >= changed
        total = np.maximum(total, changed) + scores[at]
        best[at] = total.argmax(1)
    ends = starts + sizes - 1
    path[ends] = best[ends]
    for k in range(longest - 1, 0, -1):
        at = starts[: alive[k]] + k
        path[at - 1] = np.where(stay[at, path[at]], path[at], best[at - 1])
    return path


def _judge(model: Model, scores: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """One row per text that has words, with ``text`` as the index."""
    path, langs = best_paths(scores, text), len(model.names)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    named, at = text[first], np.repeat(np.arange(len(first)), np.diff(first, append=len(text)))
    letters = np.bincount(at * langs + path, sizes, len(first) * langs).reshape(-1, langs)
    chosen = letters.argmax(1)
    # How far the words found to be in that language speak for it.
    own = np.where((path == chosen[at])[:, None], scores, 0)
    gain = np.add.reduceat(own, first, dtype=np.float64)
    gain -= np.take_along_axis(gain, chosen[:, None], 1)
    sure = letters.max(1) / letters.sum(1) / np.exp(np.minimum(gain, 50)).sum(1)
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    spans = [{"lang": model.names[x], "words": n} for x, n in zip(path[new].tolist(), np.diff(new, append=len(path)).tolist())]
    ends = np.searchsorted(new, np.append(first, len(path))).tolist()
    return pd.DataFrame(
        {
            "lang": [model.names[x] for x in chosen],
            "score": sure,
            "spans": [spans[i:j] for i, j in zip(ends, ends[1:])],
        },
        index=named,
    )


def _identify(files: tuple[str, ...]):
    def identify(text: pd.Series) -> pd.DataFrame:
        model = Model.load(files)
        judged, held, size = [], [], 0

        def flush() -> None:
            if size:
                judged.append(_judge(model, *map(np.concatenate, zip(*held, strict=True))))
            held.clear()

        for start, texts in _chunks(text if model.names else text.iloc[:0]):
            words = Words(texts)
            held.append((model.word_scores(words), start + words.text, words.sizes))
            size += held[-1][0].size
            if size > _SCORES:
                flush()
                size = 0
        flush()
        found = pd.concat(judged) if judged else pd.DataFrame({"lang": [], "score": [], "spans": []})
        found = found.reindex(np.arange(len(text)))
        found["spans"] = [x if isinstance(x, list) else [] for x in found["spans"]]
        return found.fillna({"lang": UNDETERMINED, "score": 0.0}).astype({"lang": object, "score": float})

    return identify


def identify_languages(docs: DataFrame, model: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang, score, spans) for every row.

    ``spans`` lists the text's languages in order, each with its number of words
    (runs of letters). ``lang`` is the one with the most letters, ``score`` their
    share, times how far the words together speak for that language. A text that
    is null or has no letter is "und" with score 0 and no spans, as is every text
    under an empty model. Ties go to the language first in the alphabet. Only the
    text is looked at; repeated rows get equal results.
    """
    identify = F.pandas_udf(
        _identify(tuple(sorted(model.inputFiles()))),
        "lang string, score double, spans array<struct<lang string, words long>>",
    )
    found = docs.select(docs[doc_id].alias("doc_id"), identify(docs[text]).alias("found"))
    return found.select("doc_id", "found.lang", "found.score", "found.spans")
