"""Corpus operators against brute force on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.llm import (
    decontaminate,
    host_quality,
    language_model,
    packing,
    pages,
    records,
    repeats,
    secrets,
    shards,
    simhash,
    tokens,
)
from ordersmith.operators import components
from ordersmith.session import run_dir

SCHEMA = "doc_id long, text string, source string, lang string, key string, kept int"
PROSE = "The quick brown fox jumps over the lazy dog while seven old wizards brew fresh tea near the harbour wall"


def docs(spark, texts, source="a"):
    """Rows with a null id, a repeated row and columns named like results."""
    rows = [(i, t, source, "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None), rows[0]], SCHEMA)


ODD = [PROSE, None, "", "   \n\t ", "word", PROSE, "é" * 500, PROSE.upper(), "a\0b " * 30]


def test_slots_are_shared_evenly_and_stable():
    names = [f"s{i}" for i in range(7)]
    table = shards.fill_slots(names, 997)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = shards.fill_slots(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.2 * 997


def test_placement_of_odd_rows(spark):
    df = docs(spark, ODD)
    got = shards.place_rows(df, "doc_id", ["a", "b", "c"], "text", 101).collect()
    assert len(got) == df.count() and all(r.shard in "abc" for r in got)
    assert shards.place_rows(df.limit(0), "doc_id", ["a"], "text", 101).isEmpty()


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)


def test_text_counts_match_brute_force(spark):
    random.seed(3)
    texts = ODD + ["".join(random.choice(["a ", "b ", "c", "\n", "#", "dd ", " "]) for _ in range(120)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r.c) for r in df.select("doc_id", host_quality.text_counts(F.col("text")).alias("c")).collect()}
    for i, t in enumerate(texts):
        n = got[i]
        assert (n[0], n[1], n[2], n[3], n[5]) == _counts(t), repr(t)


def test_bad_hosts_take_their_documents_down(spark):
    good = [(i, f"{PROSE} {i}", "good") for i in range(40)]
    bad = [(100 + i, "spam", "bad") for i in range(40)] + [(200, PROSE, "bad"), (201, PROSE, None)]
    few = [(300, "spam", "new"), (301, PROSE, "new")]
    df = spark.createDataFrame(good + bad + few, "doc_id int, text string, source string")
    kept = {r.doc_id: r.kept for r in host_quality.judge_documents(df).collect()}
    assert all(kept[i] for i in range(40)) and kept[201]
    assert not kept[200] and not kept[100] and not kept[300]
    assert host_quality.judge_documents(df.limit(0)).isEmpty()


def test_secret_spans(spark):
    # Invented credentials.
    token = "q8Zr2LxT7vKp4NwYb9Ds"
    texts = [
        f'password = "{"x1" * 8}" and é AKIA{"B7" * 9} then {"0a" * 10}',
        "secret=token:abcdefghijklmnop",  # the first match takes the second word
        f"see {token} here",
        "id 123e4567-e89b-12d3-a456-426614174000 notrandomnotrandomnotrandom",
        None,
        "",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.s for r in secrets.find_secrets(df).select("doc_id", secrets.span_list(F.col("found")).alias("s")).collect()}
    for i, text in enumerate(texts[:1]):
        want = []
        for kind, pattern, group, least in secrets.FORMS:
            for m in re.finditer(pattern, text):
                if len(m[group]) >= least:
                    want.append((m.start(), f"{kind}:{m.start()}:{m.end()}"))
        assert got[i] == ",".join(x for _, x in sorted(want, key=lambda x: x[0]))
    assert got[1] == "" and got[3] == "" and got[4] == "" and got[5] == ""
    assert got[2] == "entropy:4:24"
    masked = [r.t for r in df.orderBy("doc_id").select(secrets.redact(F.col("text")).alias("t")).collect()]
    assert masked[2] == "see [REDACTED] here" and masked[1] == texts[1] and masked[4] is None


def test_keys_are_found_behind_a_name(spark):
    # Invented keys.
    key = "k3v9x0q7m2z8t5w1r6p4j8h3n7b2y5g9"
    texts = [key, f"auth={key}", f"é pwd={key} x", f"key-{key}/v1"]
    texts += [t.upper() for t in texts]
    texts += [f"{key}={key.upper()}", f"{'0a' * 10}={key}", "some-very-long-name_of-a/path/2024/with=words", f"your-{key}"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.t for r in df.orderBy("i").select(secrets.redact(F.col("text")).alias("t")).collect()]
    mask = "[REDACTED]"
    assert got[:4] == [mask, f"auth={mask}", f"é pwd={mask} x", f"key-{mask}/v1"]
    assert got[4:8] == [mask, f"AUTH={mask}", f"É PWD={mask} X", f"KEY-{mask}/V1"]
    assert key not in got[8] and key.upper() not in got[8]
    assert got[9] == f"{mask}={mask}" and got[10:] == texts[10:]


def test_peak_entropy_matches_brute_force(spark):
    random.seed(4)
    words = ["".join(random.choice("abcdef0123") for _ in range(n)) for n in (5, 20, 21, 60)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", secrets.peak_entropy(F.col("w")).alias("h")).collect():
        spans = [Counter(r.w[i : i + 20]) for i in range(len(r.w) - 19)]
        want = max((-sum(c / 20 * math.log2(c / 20) for c in s.values()) for s in spans), default=0)
        assert abs(r.h - want) < 1e-9


def test_contamination_matches_brute_force(spark):
    random.seed(5)
    vocabulary = ["the", "of", "cat", "dog", "Émile", "x1", "runs"]

    def text(n):
        return " ".join(random.choice(vocabulary) for _ in range(n))

    items = [text(15), text(13), text(3), "", None, text(20)]
    texts = [f"{text(5)}, {random.choice(items) or ''}! {text(k)}" for k in range(0, 60, 2)] + [None, "", "cat"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")

    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(df, bench).collect()}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for k, item in enumerate(items):
            v = words(item)
            for window in [v[s : s + 13] for s in range(max(1, len(v) - 12))] if v else []:
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(k))
        assert got[i] == (len(w), len(hit), sorted(found)), i
    clean = decontaminate.find_contamination(df, bench.limit(0))
    assert clean.count() == len(texts) and clean.where("contaminated").isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_ids(name):
    random.seed(6)
    encoder = tokens.PieceEncoder(tokens.tokenizer_path(name))
    parts = ["a", "don't", "é", " ", " ", "\n", "\t", "\0", "\xa0", "12", "7", " 7a", ".", "!!", "'s", "́", "<|endoftext|>", "Z", "日本"]
    for _ in range(3000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 9)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == whole, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_go_straight_to_the_merge_model(name, monkeypatch):
    encoder, text = tokens.PieceEncoder(tokens.tokenizer_path(name)), "Éai Thening été.\nReatinth OUÉ"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encode, split = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: split.extend(texts) or encode(texts))
    assert encoder.encode(text).tolist() == whole
    assert not any(c.isalpha() for piece in split for c in piece)


def test_records_round_trip_in_any_order(spark):
    df, path = docs(spark, ODD), tokens.tokenizer_path("byte_bpe_50k.json")
    folder = run_dir(spark, "records-check")
    index = records.write_records(df, folder, path)
    got = records.read_records(index.orderBy(F.rand(1)), folder).orderBy("start").collect()
    encode = tokens.PieceEncoder(path).encode
    want = sorted(((-1 if r.doc_id is None else r.doc_id, r.text) for r in df.collect()), key=lambda x: x[0])
    start = 0
    for r, (key, text) in zip(got, want, strict=True):
        ids = np.append(encode(text), np.uint32(records.END_ID)).astype("<u4")
        assert (r.doc_id if r.doc_id is not None else -1, r.start) == (key, start)
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_record_is_noticed():
    record = bytearray(records.frame(b"payload"))
    assert records.unframe(bytes(record)) == b"payload"
    for at in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            records.unframe(bytes(damaged))


def test_fullest_fill_matches_brute_force():
    random.seed(7)
    for _ in range(200):
        counts = {n: random.randint(1, 3) for n in sorted(random.sample(range(2, 40), 4), reverse=True)}
        space, sums = random.randint(1, 60), {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1)}
        taken = packing.fullest_fill(counts, space)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= space)
        assert all(k <= counts[n] for n, k in taken.items())


def test_packing_is_gapless(spark):
    df = docs(spark, [*ODD, PROSE * 9])
    got = packing.pack_documents(df, tokens.tokenizer_path("word_bpe_49k.json"), capacity=64).collect()
    assert {r.doc_id for r in got} == {r.doc_id for r in df.collect()}
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.start == r.piece * 64
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1 + -(-sum(ends.values()) // 64)


def test_repeats_match_brute_force(spark):
    random.seed(8)
    passages = ["".join(random.choice("abcdé ") for _ in range(random.randint(150, 600))) for _ in range(8)]
    texts = [None, "", "a" * 199, "a" * 201, "ab" * 300]
    for _ in range(30):
        cut = random.randint(0, 80)
        texts.append("".join(random.choice(passages)[cut:] + "xyz"[: random.randint(0, 3)] for _ in range(3)))
    long = "".join(random.choice("abcdefgh") for _ in range(70_000))  # longer than a slab
    texts += [texts[-1], long, long[64_000:68_000]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(df).collect()}
    data = [(t or "").encode() for t in texts]
    often = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for k, b in enumerate(data):
        covered = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - 199):
            if often[b[i : i + 200]] > 1:
                covered[i + 1 : i + 201] = True
        runs = int((covered[1:] & ~covered[:-1]).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~covered[1:-1]])
        assert got[k] == (len(b), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()), k


def test_classifier_on_held_out_texts(spark):
    random.seed(9)
    words = PROSE.split()

    def good():
        return " ".join(random.choice(words) for _ in range(60))

    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), "en") for i in range(200)]
    df = spark.createDataFrame([*rows, (None, None, None), (900, "", "fr")], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id int, quality int, toxic int")
    got = {r.doc_id: r.kept for r in language_model.classify_quality(df, labels).collect()}
    assert all(got[i] == bool(i % 2) for i in range(100, 200)) and got[None] and got[900]
    assert language_model.classify_quality(df, labels.limit(0)).where("not kept").isEmpty()


def test_model_probabilities_sum_to_one(spark):
    text = spark.createDataFrame([("abracadabra abba",), ("cab",)], "text string")
    folder = language_model.train(text)
    context = sum(ord(c) << 16 * k for k, c in enumerate("arb"))  # "bra"
    grams = np.arange(1 << 16, dtype=np.uint64) | np.uint64(context << 16)
    assert abs(np.exp(language_model.Scorer(language_model.shard_files(spark, folder)).score(grams).astype(float)).sum() - 1) < 1e-3


PAGE = (
    "<html><head><title>t</title><script>var x='</p>';</script></head><body><nav>menu</nav><div class='frame'>Our site</div>"
    "{}<div class='comments'><p>reader</p></div><footer>foot</footer></body></html>"
)


def test_pages_keep_their_article(spark):
    article = PAGE.format("<article><h1>A &amp; b</h1><p>one\n two<br>three<p>four<aside>ad</aside></article>")
    # Without an article element, what a site repeats shows by its low entropy.
    plain = [(i, "http://h.example/x", PAGE.format(f"<div class='body'><p>text {i}</p></div>")) for i in range(8)]
    rows = [(100, "https://a.example/", article), (101, None, None), (102, "bad", ""), *plain]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_pages(df).collect()}
    assert got[100] == "A & b\none two three\nfour" and got[101] == got[102] == ""
    assert [got[i] for i in range(8)] == [f"text {i}" for i in range(8)]


# Made-up markup whose names mislead, and the text that is to be found.
MISLEADING = [
    ("<div class='layout has-sidebar'><article><p>one</p></article><div class='sidebar'>side</div></div>", "one"),
    ("<form action='/x'><nav>menu</nav><div><p>the whole page</p></div><div class='ad'>buy</div></form>", "the whole page"),
    ("<form><header>Site</header><main><p>one</p></main><footer>foot</footer></form>", "one"),
    ("<article><p>one</p><h2 id='cookies'>two</h2><section id='related-work'>three</section></article>", "one\ntwo\nthree"),
    ("<div class='page with-menu'><p>a long story</p><div class='menu'><a>x</a></div></div>", "a long story"),
    # Names that don't mislead.
    ("<article><p>one</p></article><div class='comments'><article class='comment'>a longer one</article></div>", "one"),
    ("<main><p>a long story</p><div class='related'><article>next</article></div></main>", "a long story"),
    ("<div><p>a long story</p></div><div class='related'><article>next</article></div>", "a long story"),
    ("<p>one</p><footer>a long legal notice</footer>", "one"),
    ("<p>one</p><div class='menu'><a>a long list of links</a></div>", "one"),
]


@pytest.mark.parametrize(("html", "text"), MISLEADING)
def test_names_do_not_take_the_article(html, text):
    assert pages.main_text(pages.Page(f"<html><body>{html}</body></html>")) == text


def test_unnamed_frame_is_removed(spark):
    # Made-up pages without a class, an id or a role; articles differ in length.
    def page(i):
        body = "".join(f"<p>text {i} {k}</p>" for k in range(i % 4 + 1))
        menu = "<table><tr><td>Home</td><td>About us</td></tr></table><ul><li>News</li><li>Shop</li></ul>"
        return f"<html><body><div>{menu}</div><div>{body}<p>Share this</p></div><div>Imprint</div></body></html>"

    rows = [(i, "http://plain.example/x", page(i)) for i in range(12)]
    rows += [(12, "http://plain.example/y", "<div>Another start</div><div><p>b</p><p>c</p></div><div>Another end</div>")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_pages(df).collect()}
    for i in range(12):
        assert got[i] == "\n".join(f"text {i} {k}" for k in range(i % 4 + 1))
    assert got[12] == "Another start\nb\nc\nAnother end"


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    h = [simhash.xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_groups(spark):
    df = docs(spark, ODD)
    got = simhash.near_duplicates(df).collect()
    texts = {r.doc_id: r.text for r in df.collect()}
    assert len(got) == df.count()
    for r in got:
        assert r.fingerprint % (1 << 64) == _fingerprint(texts[r.doc_id])
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[5] == groups[7] == 0 and groups[2] == groups[3] == groups[None] == 1


@pytest.mark.parametrize("large", [4096, 5])
def test_links_connect_all_close_fingerprints(spark, large):
    random.seed(10)
    prints = set()
    for _ in range(12):
        x = random.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for _ in range(random.randint(1, 5)):
                x ^= 1 << random.randrange(64)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    links = simhash.link_fingerprints(df) if large > 5 else simhash._midpoint_links(df, 4)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    values = [p for (p,) in signed]
    parent = {p: p for p in values}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in values:
        for b in values:
            if bin((a ^ b) % (1 << 64)).count("1") <= 4:
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    assert all(roots.get(p, p) == top(p) for p in values)


@pytest.mark.parametrize("distance", range(5))
def test_large_entries_are_linked_at_every_distance(spark, distance):
    random.seed(11)
    prints = {0}
    for _ in range(150):
        x = random.choice(sorted(prints))
        for bit in random.sample(range(64), random.randint(1, 5)):
            x ^= 1 << bit
        prints.add(x)
    values = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash._midpoint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()

    def groups(pairs):
        group = {v: {v} for v in values}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return {frozenset(g) for g in group.values()}

    def apart(a, b):
        return ((a ^ b) % (1 << 64)).bit_count()

    assert all(apart(a, b) <= distance for a, b in links)
    assert groups(links) == groups((a, b) for a in values for b in values if apart(a, b) <= distance)


def test_allowed_words_hide_only_their_part(spark):
    # Invented keys.
    key = "k3v9x0q7m2z8t5w1r6p4j8h3n7b2y5g9"
    found = [f"/example-app/key={key}", f"/your-account/auth={key}", f"md5_pwd={key}"]
    hidden = [f"your-{key}", f"md5={'0a1b2c3d' * 4}"[:12], "sha256-" + "q8Zr2LxT7vKp4NwYb9Ds" * 2 + "==", f"example{key}"]
    many = " ".join(f"n{i} {hashlib.sha256(str(i).encode()).hexdigest()}" for i in range(700))
    df = spark.createDataFrame(list(enumerate([*found, *hidden, many])), "i int, text string")
    got = [r.t for r in df.orderBy("i").select(secrets.redact(F.col("text")).alias("t")).collect()]
    assert got[:3] == [t.replace(key, "[REDACTED]") for t in found] and got[3:7] == hidden
    assert got[7] == " ".join(f"n{i} [REDACTED]" for i in range(700))
