"""Vocabulary order, slot layout and the handling of rare, unseen and null values."""

import pytest
from pyspark.sql import functions as F

from clickcast.operators.encoder import active_slots, fit_encoder
from clickcast.operators.vocabulary import (VocabularyTooLarge, check_vocabulary_size, feature_cells, hot_values,
                                            joined_slots, lookup_values, number_values, value_counts, vocabulary)
from clickcast.plans import encoding_reports
from clickcast.plans.encoding_reports import encoded_rows
from clickcast.sources.tables import Tables


def test_vocabulary_order_counts_then_text(spark):
    df = spark.createDataFrame([(9,), (10,), (-1,), (5,), (5,)], "x int")
    got = [r["value"] for r in vocabulary(df, ["x"], {"x": "int"}).orderBy("idx").collect()]
    assert got == ["5", "-1", "10", "9"]


def test_text_values_are_exact(spark):
    df = spark.createDataFrame([("AB",), ("ab ",), ("ab",), ("ab",)], "s string")
    got = {r["value"]: r["idx"] for r in vocabulary(df, ["s"], {"s": "string"}).collect()}
    assert got == {"ab": 0, "AB": 1, "ab ": 2}


def _slots(spark, enc, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r["slots"] for r in enc.transform(df).select(active_slots().alias("slots")).collect()]


def test_rarest_unseen_and_null_activate_nothing(spark):
    corpus = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",)], "f string")
    enc = fit_encoder(corpus, ["f"], {"f": "string"})
    assert enc.width == 2
    got = _slots(spark, enc, [("a",), ("b",), ("c",), ("z",), (None,)], "f string")
    assert got == [[0], [1], [], [], []]


def test_blocks_follow_feature_order_and_constant_feature_has_no_block(spark):
    corpus = spark.createDataFrame([("x", 1, "p"), ("x", 2, "q"), ("x", 2, "q")], "k string, n int, s string")
    enc = fit_encoder(corpus, ["n", "k", "s"], {"k": "string", "n": "int", "s": "string"})
    assert enc.width == 2 and enc.offsets() == {"n": 0, "k": 1, "s": 1}
    got = _slots(spark, enc, [("x", 2, "q"), ("x", 1, "p")], "k string, n int, s string")
    # Dense storage (both slots active in a width-2 vector) lists slots too.
    assert got == [[0, 1], []]


def test_encoding_does_not_depend_on_partitioning(spark):
    rows = [(str(i % 7), i % 3) for i in range(200)]
    corpus = spark.createDataFrame(rows, "a string, b int")
    enc = fit_encoder(corpus, ["a", "b"], {"a": "string", "b": "int"})
    one = enc.transform(corpus.repartition(1)).select("a", "b", active_slots().alias("s")).collect()
    many = enc.transform(corpus.repartition(7)).select("a", "b", active_slots().alias("s")).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_vocabulary_limit_names_the_feature(spark):
    corpus = spark.createDataFrame([(str(i), "x") for i in range(20)], "wide string, narrow string")
    with pytest.raises(VocabularyTooLarge, match="wide"):
        fit_encoder(corpus, ["narrow", "wide"], {"wide": "string", "narrow": "string"}, max_values=10)


def test_unseen_count(spark):
    corpus = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "s string, n int")
    enc = fit_encoder(corpus, ["s", "n"], {"s": "string", "n": "int"})
    df = spark.createDataFrame([("a", 1), ("b", 3), ("z", None), (None, 9)], "s string, n int")
    got = [r["unseen"] for r in enc.with_unseen_count(df).collect()]
    assert got == [0, 1, 1, 1]


def _lookup_case(spark):
    # One value holds most rows, one row is repeated, cells and the table hold nulls,
    # and one value is missing from the table.
    rows = [(i, "hot", i % 3) for i in range(40)] + [(100, "b", 1), (100, "b", 1), (101, None, 2),
                                                       (102, "c", None), (103, "gone", 0)]
    df = spark.createDataFrame(rows, "id int, s string, x int").repartition(3)
    types = {"s": "string", "x": "int"}
    vocab = vocabulary(df.where(F.col("s") != "gone"), ["s", "x"], types)
    cells = feature_cells(df, ["s", "x"], types, keep=["id"])
    table = vocab.select("feature", "value", "idx")
    return cells, table, vocab


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_value_lookup_matches_plain_join(spark, max_broadcast):
    cells, table, vocab = _lookup_case(spark)
    want = sorted(map(tuple, cells.join(table, ["feature", "value"], "left")
                      .select("id", "feature", "value", "idx").collect()), key=repr)
    got = lookup_values(cells, table, table.count(), hot_values(vocab, per_feature=1),
                        max_broadcast=max_broadcast, buckets=4)
    assert sorted(map(tuple, got.select("id", "feature", "value", "idx").collect()), key=repr) == want


def test_unseen_share_adds_up_to_unseen_values(spark, odd_dir):
    shares = encoding_reports.unseen_share_by_hour(spark, odd_dir).collect()
    unseen = {}
    for r in encoding_reports.unseen_categories(spark, odd_dir).collect():
        unseen[r["feature"]] = unseen.get(r["feature"], 0) + r["n"]
    hours = {r["hour"]: r["count"] for r in Tables(spark, odd_dir).requests.groupBy("hour").count().collect()}
    assert len(shares) == 18 * len(hours)
    assert all(r["requests"] == hours[r["hour"]] and r["share"] == r["unseen"] / r["requests"] for r in shares)
    for feature in {r["feature"] for r in shares}:
        assert sum(r["unseen"] for r in shares if r["feature"] == feature) == unseen.get(feature, 0)


def test_slots_are_the_same_from_the_encoder_and_from_the_distributed_vocabulary(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = t.impressions.repartition(3)
    held = encoded_rows(t, rows, ["id", "click"])
    joined = encoded_rows(t, rows, ["id", "click"], max_values=3)
    assert "Join" in joined._jdf.queryExecution().toString() and "Join" not in held._jdf.queryExecution().toString()
    assert sorted(map(str, held.collect())) == sorted(map(str, joined.collect()))
    counts = value_counts(t.impressions, t.roles.features, t.roles.types)
    vocab, sizes = number_values(counts), check_vocabulary_size(counts, None)
    args = (rows, ["id"], vocab, sizes, t.roles.features, t.roles.types)
    assert sorted(map(str, joined_slots(*args).collect())) == sorted(map(str, joined_slots(*args, max_broadcast=1).collect()))


def test_values_are_counted_before_they_are_shuffled(spark):
    """Made-up rows: one row for each distinct value of a batch is added up, none for each cell."""
    rows = spark.range(0, 4000, 1, 2).selectExpr("IF(id % 4 = 0, NULL, CAST(id % 3 AS INT)) AS a", "IF(id % 2 = 0, ' x', 'é') AS b")
    counts = value_counts(rows, ["a", "b"], {"a": "int", "b": "string"})
    want = {("a", str(k)): sum(i % 4 > 0 and i % 3 == k for i in range(4000)) for k in range(3)} | {("b", " x"): 2000, ("b", "é"): 2000}
    assert {(r.feature, r.value): r.n for r in counts.collect()} == want
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    assert value_counts(rows.limit(0), ["a", "b"], {"a": "int", "b": "string"}).count() == 0
