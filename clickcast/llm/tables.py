"""Intermediate tables, labelled training samples and connected groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.session import stored

FREQUENT_KEYS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crc_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of the column's value as text, modulo ``modulus``; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, use: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, drawn by a hash of doc_id.

    ``use`` says which doc_ids may be drawn. Rows without id or label take no
    part; of repeated ids the largest label and text count, so every run
    draws the same sample.
    """
    drawn = (labels.where(use & F.col("doc_id").isNotNull()).select("doc_id", label.cast("int").alias("label"))
             .where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return with_texts(docs, drawn)


def with_texts(docs: DataFrame, drawn: DataFrame) -> DataFrame:
    """(doc_id, text, label) for the few rows of ``drawn`` (doc_id, label); of repeated ids the largest text counts."""
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label")))


def with_group_values(rows: DataFrame, key: str, *values: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of an equal ``key``; rows without a key go.

    Fewer than FREQUENT_KEYS keys can hold more than that fraction of the rows.
    Their values are broadcast and their rows stay where they are, so a key of
    any size never meets in one task; other rows are shuffled to their key.
    ``rows`` is read several times, so it should be a written table.
    """
    groups = rows.groupBy(key).agg(F.count("*").alias("_n"), *values)
    limit = rows.count() / FREQUENT_KEYS
    frequent = groups.where(F.col("_n") > limit)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return (rows.join(F.broadcast(frequent), key)
            .unionByName(others.join(groups.where(F.col("_n") <= limit), key)).drop("_n"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b: long): root is the smallest node it is connected with.

    Alternates two star operations until the edges no longer change: first
    every node's larger neighbours, then its smaller ones, move to the
    smallest neighbour. The number of rounds grows with the logarithm of the
    longest chain, and edges never outnumber those given.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    edges, state = stored(edges, "edges"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != state:
        state = now
        if not now[0]:
            break
        both = with_group_values(edges.union(edges.select("b", "a")), "a", F.min("b").alias("m"))
        large = stored(both.where("b > a").selectExpr("b AS a", "least(a, m) AS b").distinct(), "edges")
        small = with_group_values(large, "a", F.min("b").alias("m"))
        edges = stored(small.selectExpr("IF(b = m, a, b) AS a", "m AS b").distinct(), "edges")
    return edges.selectExpr("a AS node", "b AS root").union(edges.selectExpr("b AS node", "b AS root").distinct())
