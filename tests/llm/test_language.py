import random

import numpy as np
from pyspark.sql import functions as F

from clickcast.llm import language

SYLLABLES = {"en": ["th", "er", "ing", "ou", "sh"], "de": ["sch", "ein", "ung", "ß", "pf"], "fr": ["eau", "é", "que", "oi"]}


def made_up(count, seed):
    """Made-up texts whose words are strings of one language's syllables."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(30)]
        rows.append((i, " ".join(words), lang))
    return rows


def test_gradients_match_differences():
    w = {k: v.astype(np.float64) for k, v in language.new_weights(3, units=4).items()}
    rng = np.random.default_rng(1)
    words, labels = rng.integers(97, 102, (6, 5)).astype(np.uint8), rng.integers(0, 3, 6)
    _, slope = language.gradients(w, words, labels)
    for name in w:
        for _ in range(8):
            at = tuple(rng.integers(0, n) for n in w[name].shape)
            if name.startswith("in"):
                at = (int(rng.integers(97, 102)), at[1])
            losses = []
            for step in (1e-5, -2e-5):
                w[name][at] += step
                losses.append(language.gradients(w, words, labels)[0])
            w[name][at] += 1e-5
            assert abs((losses[0] - losses[1]) / 2e-5 - slope[name][at]) < 1e-6


def test_held_out_accuracy(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_STEPS", 200)
    known = spark.createDataFrame(made_up(150, 1), "doc_id long, text string, lang string")
    fresh = spark.createDataFrame(made_up(150, 2), "doc_id long, text string, lang string")
    rows = language.languages(fresh, known).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 148
    assert all(0 <= r.score <= 1 for r in rows)


def test_every_language_has_training_rows(spark):
    """Made-up labels: one common language, one rare one and 300 of a few documents each."""
    rows = [(i, "common") for i in range(20_000)] + [(20_000, "rare")]
    rows += [(30_000 + i, f"l{i % 300:03}") for i in range(900)]
    known = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("text", F.lit("a b"))
    names, sample = language.training_sample(known)
    found = {names[r["label"]]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert found == {"common": 2099, "rare": 1, **{f"l{i:03}": 3 for i in range(300)}}
    assert language.rows_of_each([5, 1000, 2000], 2005) == 1000 and language.rows_of_each([], 9) == 0


def test_odd_rows_and_nothing_to_learn(odd_documents):
    found = language.languages(odd_documents, odd_documents)
    rows = {r.doc_id: r for r in found.where("doc_id IS NOT NULL").collect()}
    assert [rows[i].lang_pred for i in (1, 2, 4)] == ["und"] * 3
    assert rows[5].lang_pred in ("en", "de", "fr") and rows[6].lang_pred in ("en", "de", "fr")
    assert found.count() == odd_documents.count()
    nothing = odd_documents.where(F.lit(False))
    assert {r.lang_pred for r in language.languages(odd_documents, nothing).collect()} == {"und"}
    assert language.languages(nothing, odd_documents).count() == 0


def test_word_counts_as_often_as_it_occurs():
    import pyarrow as pa
    w = language.new_weights(2)
    one, two, both = language.language_probabilities(w, pa.array(["aa", "bcd", "aa aa bcd 12"]))
    assert np.allclose(both, (4 * one + 3 * two) / 7, atol=1e-6)
