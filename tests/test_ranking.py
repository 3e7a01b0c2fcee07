import random

from pyspark.sql import functions as F

from clickcast.operators.ranking import numbered, numbered_in_groups


def test_numbers_follow_the_order_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "b", "b", "b"]), rng.randint(0, 400), i) for i in range(5000)]
    frame = spark.createDataFrame(rows, "g string, v int, i int").repartition(7)
    found = [(r.g, r.v, r.i) for r in numbered(frame, F.col("v").desc(), F.col("i")).orderBy("number").collect()]
    assert found == sorted(rows, key=lambda r: (-r[1], r[2]))
    within = numbered_in_groups(frame, "g", F.col("v"), F.col("i")).collect()
    for g in (None, "a", "b"):
        want = sorted((v, i) for h, v, i in rows if h == g)
        assert [(r.v, r.i) for r in sorted(within, key=lambda r: r.number) if r.g == g] == want
        assert sorted(r.number for r in within if r.g == g) == list(range(len(want)))


def test_empty_table(spark):
    assert numbered(spark.createDataFrame([], "v int"), F.col("v")).count() == 0
