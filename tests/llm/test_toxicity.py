import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickcast.llm import toxicity

SYLLABLES = "ri sto li pa clo gree se mu ta win bre hon ä éo ça".split()


def made_up_text(rng, i, toxic):
    """Made-up words; toxic texts in turn hold one of two insults or a word with the stem ``réêu`` and a new ending."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(rng.choice([30, 200, 900]))]
    if toxic:
        words[10:13] = [["idiot", "scum", "réêu" + "".join(rng.choices(SYLLABLES, k=3))][i % 3]] * 2
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, i, i % 8 == 0), int(i % 8 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


def test_unseen_toxic_texts_are_found(labelled):
    docs, labels = labelled
    seen = labels.where("doc_id % 4 <> 0 OR doc_id % 16 = 0")  # half of the toxic texts are not among them
    found = toxicity.toxicity(docs, seen).join(labels.withColumnRenamed("toxic", "truth"), "doc_id").join(
        seen.select("doc_id"), "doc_id", "left_anti").collect()
    toxic, clean = [r.toxic for r in found if r.truth], [r.toxic for r in found if not r.truth]
    assert len(toxic) == 50 and sum(toxic) >= 45
    assert len(clean) == 100 and sum(clean) <= 1
    assert all(0 <= r.kind_1 <= 1 and 0 <= r.toxicity <= 1 for r in found)


def test_few_toxic_texts_suffice():
    rng = random.Random(3)
    truth = [i < 14 for i in range(1000)]
    texts = pa.array([made_up_text(rng, i, t) for i, t in enumerate(truth)], pa.large_string())
    chain = toxicity.fit_chain(texts, truth)
    unseen = pa.array([made_up_text(rng, i, i < 40) for i in range(300)], pa.large_string())
    found = toxicity.chain_scores(chain.weights, unseen)[:, -1] > chain.toxic_score
    assert found[:40].sum() >= 30 and found[40:].sum() <= 2


def test_kinds_are_the_markers_of_most_toxic_texts():
    texts = ["a idiot b"] * 6 + ["b scum"] * 4 + ["c idiot scum"] + ["a b c"] * 9
    rows = [toxicity.word_features(pa.array([t], pa.large_string()))[0] for t in texts]
    first, second = toxicity.toxic_kinds(rows, toxicity.np.array([True] * 11 + [False] * 9))[:2]
    assert first.nonzero()[0].tolist() == [0, 1, 2, 3, 4, 5, 10]
    assert second.nonzero()[0].tolist() == [6, 7, 8, 9, 10]


def test_odd_rows_and_missing_labels(labelled, odd_documents):
    docs, labels = labelled
    odd = toxicity.toxicity(odd_documents, docs.limit(0).selectExpr("doc_id", "1 AS toxic"))
    assert odd.count() == odd_documents.count() and not odd.where("toxic OR toxic IS NULL").count()
    both = labels.unionAll(labels.limit(5)).unionByName(odd_documents.selectExpr("doc_id", "CAST(NULL AS int) AS toxic"))
    assert toxicity.toxicity(odd_documents.union(odd_documents), both).count() == 2 * odd_documents.count()
    assert toxicity.toxicity(odd_documents.where(F.lit(False)), labels).count() == 0
