"""Language and quality classifiers: gradients, held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.language import ByteTagger, identify_languages, learn_languages
from pitwall.llm.quality import learn_quality, score_quality

WORDS = {"aa": "sol mar luna casa perro gato rojo verde".split(), "bb": "über straße haus hund katze grün weiß und".split()}


def test_gradients_equal_differences():
    model = ByteTagger(["a", "b", "c"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    rows, used, language = rng.integers(97, 101, (5, 4)).astype(np.uint8), np.ones((5, 4)), np.array([0, 1, 2, 0])
    used[3:, 1] = 0
    _, slopes = model.gradients(rows, used, language)
    for name, value in model.weights.items():
        for at in [(0, 0), (-1, -1), (1, 98 % value.shape[1])]:
            kept, sides = value[at], []
            for step in (1e-3, -1e-3):
                value[at] = kept + step
                sides.append(model.gradients(rows, used, language)[0])
            value[at] = kept
            assert abs((sides[0] - sides[1]) / 2e-3 - slopes[name][at]) < 1e-4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(2, 60))), lang) for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(500, None, "aa"), (501, "", "bb"), (502, "12 -- 34", "aa"), (503, "casa " * 40_000, None), (None, "haus und hund", "bb"), (3, rows[3][1], rows[3][2])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(df, learn_languages(df, F.col("doc_id") % 4 != 2)).collect()
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 2 and r.doc_id < 200]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    assert all(0 <= r.lang_score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in got if r.doc_id is None or r.doc_id >= 500}
    assert odd == {500: "und", 501: "und", 502: "und", 503: "aa", None: "bb"}
    none = df.limit(0)
    assert identify_languages(none, learn_languages(none, F.lit(True))).collect() == []


def test_languages_are_learned_from_all_of_a_long_text(spark):
    # only the ends of the texts, far from each other, tell the languages apart
    rows = [(i, "0 " * 3000 * (i % 3) + " ".join(WORDS[lang]) * 60 + " 0" * 3000 * (2 - i % 3), lang) for i in range(60) for lang in WORDS]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    short = spark.createDataFrame([(lang, " ".join(words), "clash") for lang, words in WORDS.items()], "lang string, text string, lang_pred string")
    assert all(r.lang == r.lang_pred for r in identify_languages(short, learn_languages(df, F.lit(True))).collect())


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    vocabulary = WORDS["aa"] + WORDS["bb"]
    say = lambda: rng.choices(vocabulary, k=rng.randrange(8, 80))
    good = [rng.random() < 0.8 for _ in range(600)]
    rows = [(i, " ".join(say()) + "." if g else " ".join(w.upper() + "!!" for w in say())) for i, g in enumerate(good)]
    labels = [(i, int(g)) for i, g in enumerate(good)] + [(9999, None), (None, 1)]
    docs = spark.createDataFrame(rows + [(700, None), (701, ""), (None, "sol mar"), (702, "sol " * 50_000)], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, marks, F.col("doc_id") % 3 != 1)).collect()
    assert len(got) == 604 and all(0 <= r.quality_score <= 1 for r in got)
    assert np.mean([(r.quality_score >= 0.5) == good[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 1]) > 0.95
    unlabelled = learn_quality(docs, marks.limit(0), F.lit(True))
    assert {r.quality_score for r in score_quality(docs, unlabelled).collect()} == {0.5}
    assert score_quality(docs.limit(0), unlabelled).collect() == []
