"""Secrets left in texts: known credential forms and random-looking strings.

Known forms are found by pattern. Other secrets show by their randomness: the
Shannon entropy of a window sliding over a long token is higher than that of
words, names or numbers. Both give spans, in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import bind, whole_text

#: Known forms, in the order in which spans with equal starts are listed. The
#: length tested is that of the value (the whole match where there is none).
ASSIGNED_VALUE = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FORMS = (
    ("assign", ASSIGNED_VALUE, 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

#: Tokens whose randomness is measured; the look-behind keeps the search from
#: starting again inside a word.
TOKENS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: A token may be a name and a key, as in ``auth=...`` or ``key-...``; what lies
#: between separators is measured too.
SEPARATOR = r"[+/_=-]"
PARTS = r"(?<![A-Za-z0-9])(?<!(?i:your)[_-])[A-Za-z0-9]{20,}"


@dataclass(frozen=True)
class CharacterClass:
    """Tokens made of one kind of characters, and the entropy (bits per
    character, over 20 characters) from which they count as random."""

    name: str
    pattern: str
    min_bits: float


#: The first class whose pattern fits a token decides.
CLASSES = (
    CharacterClass("hex_digits", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
    CharacterClass("letters_digits", r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.7),
)

#: Random-looking tokens that are no secrets: UUIDs and content digests named as
#: such.
ALLOWED_TOKENS = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-=_][A-Za-z0-9+/]+={0,2}$",
)
#: Placeholders, alphabets and counting rows. They excuse the part of a token in
#: which they stand, not a key in another part.
ALLOWED_WORDS = (
    r"(?i)example|placeholder|changeme|your[_-]",
    r"(?i)abcdefgh|0123456789|1234567890",
)


#: Items that :func:`_running` takes together.
_BLOCK = 256


def _running(items: Column, start: Column, none: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` puts out for each item, as an array. ``step`` takes what the
    item before has carried on (``start`` for the first) and the item, and gives
    (carried, out). ``none`` is an empty array of the outs' type.

    Items are taken in blocks, so that a long array isn't copied for each one."""

    def add(state: Column, made: Column, out: Column) -> Column:
        return F.struct(made["carried"].alias("carried"), F.concat(state["out"], F.array(out)).alias("out"))

    def block(part: Column, carried: Column) -> Column:
        first = F.struct(carried.alias("carried"), none.alias("out"))
        return F.aggregate(part, first, lambda s, x: bind(step(s["carried"], x), lambda made: add(s, made, made["out"])))

    def blocks(all_items: Column) -> Column:
        first = F.struct(start.alias("carried"), F.slice(F.array(none), 2, 1).alias("out"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / _BLOCK).cast("int"))

        def more(state: Column, k: Column) -> Column:
            part = F.slice(all_items, k * _BLOCK + 1, F.lit(_BLOCK))
            return bind(block(part, state["carried"]), lambda made: add(state, made, made["out"]))

        return F.flatten(F.aggregate(numbers, first, more)["out"])

    return bind(items, lambda found: F.when(F.size(found) > 0, blocks(found)).otherwise(none))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches of ``pattern``, as (start, rank of kind, end, kind),
    without those whose group is shorter than ``least``.

    The text between two matches is what splitting at the pattern leaves, so
    starts are running sums of lengths.
    """
    kinds = [form[0] for form in FORMS]
    rank = kinds.index(kind) if kind in kinds else len(kinds)
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")

    def locate(matches: Column) -> Column:
        def place(at: Column, x: Column) -> Column:
            start = at + F.length(x["gap"])
            end = start + F.length(x["match"])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("value")
            )
            return F.struct(end.alias("carried"), span.alias("out"))

        # Splitting leaves one gap more than there are matches.
        pairs = F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("gap"))
        return _running(F.slice(pairs, F.lit(1), F.size(matches)), F.lit(0), empty, place)

    def long_enough(span: Column) -> Column:
        value = F.regexp_extract(span["value"], pattern, group) if group else span["value"]
        return F.length(value) >= least

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda m: F.when(F.size(m) > 0, F.filter(locate(m), long_enough)).otherwise(empty),
    )


def peak_entropy(token: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    characters in a row.

    The sum of c * log2(c) over the window's character counts is carried from
    one position to the next: only the character that leaves and the one that
    enters change it. Tokens shorter than the window give 0.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def count(characters: Column, c: Column) -> Column:
        return F.length(characters) - F.length(F.replace(characters, c, F.lit("")))

    def enter(state: Column, c: Column) -> Column:
        return bind(
            count(state["seen"], c),
            lambda n: F.struct(
                F.concat(state["seen"], c).alias("seen"),
                (state["sum"] - term(n) + term(n + 1)).alias("sum"),
                state["peak"].alias("peak"),
            ),
        )

    def leave(state: Column) -> Column:
        def without_first(n: Column) -> Column:
            return F.struct(
                F.substring(state["seen"], 2, window).alias("seen"),
                (state["sum"] - term(n) + term(n - 1)).alias("sum"),
                state["peak"].alias("peak"),
            )

        return F.when(
            F.length(state["seen"]) == window,
            bind(count(state["seen"], F.substring(state["seen"], 1, 1)), without_first),
        ).otherwise(state)

    def measure(state: Column) -> Column:
        bits = F.log2(F.lit(float(window))) - state["sum"] / window
        return F.struct(
            state["seen"].alias("seen"),
            state["sum"].alias("sum"),
            F.when(F.length(state["seen"]) == window, F.greatest(state["peak"], bits))
            .otherwise(state["peak"])
            .alias("peak"),
        )

    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
    characters = F.filter(F.split(token, ""), lambda c: c != "")
    return F.aggregate(
        characters, start, lambda s, c: bind(leave(s), lambda left: bind(enter(left, c), measure))
    )["peak"]


def _is_random(token: Column) -> Column:
    """Whether a token is random for its character class."""
    limit = F.lit(None).cast("double")
    for c in reversed(CLASSES):
        limit = F.when(token.rlike(c.pattern), F.lit(c.min_bits)).otherwise(limit)
    return bind(limit, lambda bits: F.when(bits.isNull(), False).otherwise(peak_entropy(token) >= bits))


def _has(value: Column, patterns: tuple[str, ...]) -> Column:
    return reduce(or_, [value.rlike(pattern) for pattern in patterns])


def _with_parts(token: Column) -> Column:
    """The span of a token, then those of its parts if it has separators."""

    def moved(part: Column) -> Column:
        return F.struct(
            (token["start"] + part["start"]).alias("start"),
            part["rank"].alias("rank"),
            (token["start"] + part["end"]).alias("end"),
            part["kind"].alias("kind"),
            part["value"].alias("value"),
        )

    parts = F.transform(_spans(token["value"], "entropy", PARTS, 0, WINDOW), moved)
    return F.when(token["value"].rlike(SEPARATOR), F.concat(F.array(token), parts)).otherwise(F.array(token))


def secret_spans(text: Column) -> Column:
    """All secrets of a text: array of (start, rank, end, kind, value) by
    start, then kind. Spans of known forms are all there; random tokens, or
    else their random parts, are added where no known form overlaps them, as
    kind ``entropy``."""

    def add_random(known: Column) -> Column:
        def is_new(span: Column) -> Column:
            clash = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
            return ~_has(span["value"], ALLOWED_WORDS) & ~clash & _is_random(span["value"])

        def random_spans(token: Column) -> Column:
            return bind(
                F.filter(_with_parts(token), is_new),
                lambda found: F.when(F.get(found, F.lit(0))["value"] == token["value"], F.slice(found, 1, 1)).otherwise(found),
            )

        tokens = F.filter(_spans(text, "entropy", TOKENS, 0, WINDOW), lambda token: ~_has(token["value"], ALLOWED_TOKENS))
        return F.array_sort(F.concat(known, F.flatten(F.transform(tokens, random_spans))))

    return bind(F.concat(*[_spans(text, *form) for form in FORMS]), add_random)


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, found) for every row: ``found`` holds the spans with their
    kind and value, empty where there is no secret. A null text has none. One
    pass over the rows without a shuffle; other columns are ignored."""
    return docs.select(
        docs[doc_id].alias("doc_id"), bind(whole_text(docs[text]), secret_spans).alias("found")
    )


def redact(text: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping spans
    become one. A null text stays null, a text without secrets as it is."""

    def cut(spans: Column) -> Column:
        def piece(at: Column, s: Column) -> Column:
            kept = F.concat(F.substring(text, at + 1, s["start"] - at), F.lit(mask))
            return F.struct(
                F.greatest(at, s["end"]).alias("carried"), F.when(s["start"] < at, "").otherwise(kept).alias("out")
            )

        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        pieces = _running(spans, F.lit(0), F.expr("cast(array() as array<string>)"), piece)
        return F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))

    return F.when(text.isNull(), text).otherwise(
        bind(secret_spans(text), lambda spans: F.when(F.size(spans) == 0, text).otherwise(cut(spans)))
    )
