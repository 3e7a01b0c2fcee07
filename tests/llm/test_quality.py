import random

import pytest
from pyspark.sql import functions as F

from clickcast.llm import quality

WORDS = "river stone light paper cloud green seven music table winter bread honest".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones repeat words or are strewn with symbols."""
    rng, rows = random.Random(2), []
    for i in range(900):
        words = rng.choices(WORDS, k=60)
        good = int(i % 3 > 0)
        if not good:
            words = [w + "***" for w in words] if i % 2 else [w for w in words[:8] for _ in range(8)]
        rows.append((i, " ".join(words), good))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return frame.select("doc_id", "text"), frame.drop("text")


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    score = quality.trained_quality_score(docs, labels)
    rows = (docs.join(labels, "doc_id").where(quality.crc_remainder("doc_id", quality.HELD_OUT) == 0)
            .select("quality", (score(F.col("text")) >= quality.KEEP_SCORE).cast("int").alias("found")).collect())
    assert len(rows) > 100
    assert sum(r.quality == r.found for r in rows) >= 0.98 * len(rows)


def test_quality_of_odd_rows(labelled, odd_documents):
    docs, labels = labelled
    kept = quality.good_documents(odd_documents, labels, docs)
    assert kept.columns == odd_documents.columns
    score = quality.trained_quality_score(docs, labels.where(F.lit(False)))
    assert {r[0] for r in odd_documents.select(score(F.col("text"))).collect()} == {0.5}  # nothing learned
    assert quality.good_documents(odd_documents.where(F.lit(False)), labels, docs).count() == 0
