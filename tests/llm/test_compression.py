import base64
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.llm import compression


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            inside |= {i, i + 1, i + 2}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeats, len(inside))


def test_counts_match_plain_python(spark, odd_documents):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["ab", "é", " ", "\n", "#", " ", "c", "\r"], k=rng.randint(0, 80))) for _ in range(300)]
    texts += [r.text for r in odd_documents.collect()]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in frame.select("text", compression.text_rules(frame["text"]).alias("r")).collect():
        counts = plain_counts(r.text)
        assert tuple(r.r)[:5] == counts, r.text[:80]
        assert r.r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_verdicts(spark, odd_documents):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(1500)]
    prose = " ".join(rng.choices(vocabulary, weights=[1 / (i + 3) for i in range(1500)], k=2000))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(6)) for _ in range(900))
    pattern = " ".join(f"row {i} of the same old table ends here" for i in range(900))
    rows = spark.createDataFrame([(1, prose), (2, noise), (3, pattern), (4, prose + pattern)], "doc_id long, text string")
    assert [r.doc_id for r in compression.documents_within_rules(rows).collect()] == [1]
    assert compression.documents_within_rules(odd_documents).columns == odd_documents.columns
    assert compression.documents_within_rules(rows.limit(0)).count() == 0


def test_end_of_a_text_is_checked_as_a_chunk(spark):
    """Made-up prose with a tail, shorter than a chunk, of random letters or of one phrase."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(1500)]
    prose = " ".join(rng.choices(vocabulary, weights=[1 / (i + 3) for i in range(1500)], k=3000))
    noise = base64.b64encode(rng.randbytes(2850)).decode()
    rows = [(1, prose[:8200]), (2, prose[:12000]), (3, prose[:4100] + noise), (4, prose[:8200] + "the same again " * 253)]
    compressor = compression.zstandard.ZstdCompressor(level=compression.LEVEL)
    found = {i: compression.compression_verdict(text.encode(), compressor) for i, text in rows}
    assert [i for i, (_, within) in found.items() if within] == [1, 2], found
    frame = spark.createDataFrame(rows[:3], "doc_id long, text string")
    assert {r.doc_id for r in compression.documents_within_rules(frame).collect()} == {1, 2}


def test_learned_limits_catch_texts_that_repeat_more_than_good_ones(spark):
    """Made-up prose of three lengths; in bad texts each word comes three times."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for i in range(1500):
        good = i % 5 > 0
        length = rng.choice([80, 300, 900])
        rows.append((i, " ".join(rng.choices(vocabulary[:3000 if good else length // 3], k=length)), int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = frame.select("doc_id", "text"), frame.select("doc_id", "quality")
    bands = compression.learned_bands(docs, labels.where("doc_id % 3 <> 0"))
    unseen = frame.where("doc_id % 3 = 0")
    kept = [r.quality for r in compression.documents_within_rules(unseen, bands).collect()]
    assert kept.count(1) >= 0.98 * unseen.where("quality = 1").count() and kept.count(0) <= 5
    wide = [r.quality for r in compression.documents_within_rules(unseen).collect()]
    assert wide.count(0) > 50  # the fixed limits alone keep them
    assert compression.learned_bands(docs, labels.limit(0)) == {}


def test_limits_are_learned_from_every_good_text(spark):
    """Made-up prose of 80 words, but for one longer text."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    longer = spark.range(10_500).orderBy(F.xxhash64("id").desc()).first().id  # far from the first in any order of ids
    texts = [" ".join(rng.choices(vocabulary, k=200 if i == longer else 80)) for i in range(10_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bands = compression.learned_bands(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert 2 ** bands[1].longest == pytest.approx(len(texts[longer]))


def test_texts_are_neither_shuffled_nor_read_again(spark, tmp_path, monkeypatch):
    """Made-up prose; only measures of the texts meet the labels."""
    rng = random.Random(10)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary[:3000 if i % 4 else 60], k=rng.choice([90, 200, 700]))) for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 4 > 0 AS INT) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    written, stored = [], compression.stored
    monkeypatch.setattr(compression, "stored", lambda df, name: written.append(df.columns) or stored(df, name))
    found = compression.document_rules(spark, str(tmp_path))
    assert written and all("text" not in columns for columns in written)
    assert all("documents.parquet" not in file for file in found.inputFiles())
    bands = compression.learned_bands(docs, spark.read.parquet(f"{tmp_path}/labels.parquet"))
    plain = docs.select("doc_id", compression.text_rules(F.col("text"), bands).alias("r")).select("doc_id", "r.*")
    assert bands and sorted(found.collect()) == sorted(plain.select(found.columns).collect())


def test_long_prose_of_other_scripts_passes():
    """Made-up words of Devanagari, Thai and Greek letters, 1,500 of them."""
    rng = random.Random(8)
    compressor = compression.zstandard.ZstdCompressor(level=compression.LEVEL)
    for first, width in ((0x0905, 3), (0x0E01, 3), (0x03B1, 2)):
        words = ["".join(chr(first + rng.randrange(24)) for _ in range(rng.randint(2, 7))) for _ in range(1500)]
        text = " ".join(rng.choices(words, weights=[1 / (i + 3) for i in range(1500)], k=1500))
        assert compression.compression_verdict(text.encode(), compressor, width)[1]
