import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickcast.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], codec.MODEL_FILE)


def test_ids_equal_the_library(path):
    rng = random.Random(1)
    parts = ["a", "aa", "th", "er", " ", "   ", "\n", "é", "日", "\t", "ing", "x" * 9, "==", codec.SPACE, "😀", ".", "0", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    assert codec.PieceTransducer(path).encode(pa.array(texts)).to_pylist() == \
        SentencePieceProcessor(model_file=path).encode(texts)


def test_pairs_equal_plain_merging(path):
    machine, rng = codec.PieceTransducer(path), random.Random(2)

    def merged(parts):
        while len(parts) > 1:
            costs = [machine.order.get(a + b, codec.NEVER) for a, b in zip(parts, parts[1:])]
            if min(costs) == codec.NEVER:
                break
            at = costs.index(min(costs))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    pieces = [i for p, i in machine.id_of.items() if set(p) <= set("aeinst")]
    for _ in range(5000):
        left, right = rng.choice(pieces), rng.choice(pieces)
        if machine.may_follow(0, left):
            pair = [machine.text_of[left], machine.text_of[right]]
            assert machine.may_follow(left, right) == (merged(list("".join(pair))) == pair)


def test_round_trip_of_odd_rows(odd_documents, path):
    ids = odd_documents.withColumn("ids", codec.encoded(F.col("text"), path))
    rows = ids.withColumn("back", codec.decoded(F.col("ids"), path)).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.back == (r.text or "") for r in rows)
    assert all(bool(r.ids) == bool(r.text) for r in rows)
    assert ids.where(F.lit(False)).count() == 0
    both = ids.select("ids", codec.encoded_and_restored(F.col("text"), path).alias("both")).collect()
    assert all(r.both.restored and r.both.ids == r.ids for r in both)


def test_broken_ids(spark, path):
    rows = spark.createDataFrame([([200, 5],), (None,), ([],)], "ids array<int>")  # a stray byte, null and nothing
    assert [r[0] for r in rows.select(codec.decoded(F.col("ids"), path)).collect()] == ["�\x02", "", ""]
