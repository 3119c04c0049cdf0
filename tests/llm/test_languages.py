"""Language identification on made-up words, and its best paths against trying
every path."""

import itertools
import random

import numpy as np

from ordersmith.llm.languages import Words, best_paths, identify_languages, train

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["esch", "ung", "pfe", "ort"], "cc": ["ж", "ра", "зо", "ны"]}


def sentence(lang, words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


def test_best_paths_match_trying_every_path():
    r = np.random.default_rng(4)
    sizes = [1, 5, 2, 6, 3, 1, 5]
    text = np.repeat(np.arange(len(sizes)) * 2, sizes)
    scores = r.normal(size=(len(text), 3)).astype(np.float32) * 2
    got = best_paths(scores, text, 1.5)
    for t in np.unique(text):
        own, path = scores[text == t], got[text == t]

        def worth(p, own=own):
            return own[range(len(own)), list(p)].sum() - 1.5 * sum(a != b for a, b in zip(p, p[1:]))

        best = max(itertools.product(range(3), repeat=len(own)), key=worth)
        assert np.isclose(worth(path), worth(best))


def test_words_keep_to_their_text():
    texts = ["", "ab \n\nd", "İİ ß\n", "12 !?", "x'y\0z", "\n\u0301 \u0301"]
    words = Words(texts)
    assert words.text.tolist() == [1, 1, 2, 2, 4, 4, 4]
    assert words.sizes.tolist() == [2, 1, 4, 1, 1, 1, 1] and len(words.grams) == (words.sizes + 1).sum()


def test_held_out_texts_get_their_language(spark):
    schema = "doc_id long, text string, lang string, score double"
    rows = [(i, sentence(lang, 30, i), lang, 1.0) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    model = train(spark.createDataFrame([*rows, (500, None, "dd", 1.0), (501, "x", None, 1.0)], schema))
    mixed = f"{sentence('aa', 20, 900)}. {sentence('bb', 30, 901)}\n{sentence('cc', 5, 902)}"
    new = [(1000 + i, sentence(lang, 4, 1000 + i), lang, 0.0) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(1, None, "aa", 0.0), (2, "", "bb", 0.0), (3, "12 — 3!", None, 0.0), (None, mixed, None, 0.0), (4, sentence("bb", 60_000, 5), None, 0.0)]
    df = spark.createDataFrame(new + odd + odd[:1], schema)
    got = identify_languages(df, model).collect()
    assert len(got) == df.count() and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang == lang for r, (_, _, lang, _) in zip(got, new))
    found = {r.doc_id: r for r in got[len(new) :]}
    assert all(found[i].lang == "und" and found[i].score == 0 and found[i].spans == [] for i in (1, 2, 3))
    assert [(s.lang, s.words) for s in found[None].spans] == [("aa", 20), ("bb", 30), ("cc", 5)]
    assert found[4].lang == "bb"
    # Nothing learned, nothing to name.
    empty = train(spark.createDataFrame([], schema))
    assert {r.lang for r in identify_languages(df, empty).collect()} == {"und"}
    assert identify_languages(df.limit(0), model).isEmpty()
