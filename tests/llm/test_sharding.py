from collections import defaultdict

from pyspark.sql import functions as F

from clickcast.llm import sharding


def check(rows, shards):
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    largest = max(r.size for r in rows)
    share = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - share) <= largest + 1 for s in range(shards))


def test_equal_bytes_with_a_frequent_key(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 200)
    rows = (spark.range(6000).withColumn("key", F.when(F.col("id") % 3 == 0, 77).when(F.col("id") % 50 == 1, None)
                                         .otherwise(F.col("id") * 13 % 5000))
            .withColumn("size", 8 + F.pmod(F.xxhash64("id"), F.lit(500))))
    found = sharding.equal_shards(rows, 24).collect()
    assert sorted(r.id for r in found) == list(range(6000))
    check(found, 24)


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = odd_documents.select(F.col("doc_id").alias("key"), F.lit(9).cast("long").alias("size"), "shard_name"
                                if "shard_name" in odd_documents.columns else "score")
    check(sharding.equal_shards(rows, 3).collect(), 3)
    assert sharding.equal_shards(rows.limit(0), 3).count() == 0
