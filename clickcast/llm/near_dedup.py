"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds the hashes of its distinct five-word shingles. Texts
with equal sets collapse to one node first, so a passage copied a million
times costs one node. MinHash bands then bring similar nodes together, and
connected bands form blocks that hold every candidate pair. Within a block the
XOR of two odd sketches estimates the similarity of each pair; promising pairs
are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.tables import connected, read_table, stored, with_group_values
from clickcast.llm.words import byte_kinds, hashed_words, row_slices, windows

SHINGLE_WORDS = 5
LINK_PERCENT = 85      # shared shingles of a link, in percent of both documents' shingles
TRAINING_PERCENT = 80  # the same where one document of each group is kept to train on
LOWEST_PERCENT = 80    # bands and sketches would miss links below it
BANDS, BAND_ROWS = 60, 6   # two sets that share 80 % meet in a band with probability 1 - 1.2e-8
SAMPLES = BANDS * BAND_ROWS  # MinHash samples, also folded into a sketch
SKETCH_BITS = 1024
ESTIMATE_SLACK = 0.12  # over five standard errors of an estimate near the limit
BLOCK_NODES = 1000     # nodes whose full sets one task compares with as many others

_WORDS = byte_kinds(fold_case=True)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * 2 + 1
_PLACES = np.random.default_rng(8).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * 2 + 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    runs, at = windows(*hashed_words(texts, _WORDS), SHINGLE_WORDS)
    return [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit value for the whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """SAMPLES minima for each non-empty set."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(joined * f, starts) for f in _FACTORS], 1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each row of samples: each sample flips the bit it hashes to."""
    bit = ((samples * _PLACES) ^ (samples >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(22)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(samples))[:, None], bit), 1)
    return np.packbits(flips & 1, axis=1).view(np.uint64)


def estimated_similarity(odd_bits: np.ndarray) -> np.ndarray:
    """Share of equal samples, from the number of bits in which two sketches differ."""
    share = np.minimum(odd_bits / SKETCH_BITS, 0.499)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - 2 * share)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in row_slices(batch["text"]):
            sets = shingle_sets(texts)
            full = [s for s in sets if len(s)]
            bands = [None] * len(sets)
            if full:
                samples = minhashes(full).reshape(len(full), BANDS, BAND_ROWS)
                keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
                for k in range(BAND_ROWS):
                    keys = (keys ^ samples[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
                    keys ^= keys >> np.uint64(29)
                for i, row in zip((i for i, s in enumerate(sets) if len(s)), keys.view(np.int64)):
                    bands[i] = row
            yield pa.record_batch({
                "id": batch["id"].slice(at, len(texts)),
                "row_key": batch["row_key"].slice(at, len(texts)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})
            at += len(texts)


def _block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the nodes of a block as all its links would.

    ``side`` is 0 for nodes compared with each other, else nodes of side 1
    are compared with those of side 2. Pairs come in order of estimated
    similarity; a pair that is connected already needs no comparison.
    """
    texts = pa.array(block["text"], pa.large_string())
    found = {}  # another text whose row has an equal key may have come along
    for node, side, shingles in zip(block["node"], block["side"],
                                    (s for part in row_slices(texts) for s in shingle_sets(part))):
        if len(shingles) and set_key(shingles) == node:
            found[node] = (side, shingles)
    nodes = sorted(found)
    side, sets = np.array([found[n][0] for n in nodes]), [found[n][1] for n in nodes]
    sketches = odd_sketches(minhashes(sets))
    pairs = []
    for i in range(len(sets) - 1):
        odd = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(1, dtype=np.int64)
        like = estimated_similarity(odd)
        near = np.flatnonzero((like * 100 >= percent - 100 * ESTIMATE_SLACK)
                              & ((side[i + 1:] != side[i]) | (side[i] == 0)))
        pairs += [(-like[j], i, i + 1 + j) for j in near]
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for _, i, j in sorted(pairs):
        a, b = top(i), top(j)
        if a != b:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                root[max(a, b)] = min(a, b)
    return pd.DataFrame([(nodes[i], nodes[top(i)]) for i in range(len(sets)) if top(i) != i], columns=["a", "b"])


def near_duplicates(texts: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """(id, n_shingles, component) for each row of ``texts`` (id: long, text: string).

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    a text of fewer than five words has one shingle, all of it. Two texts are
    linked if they share ``percent`` (80 or more) of their shingles. ``component``
    is the smallest id reachable over links, the row's own included. Texts that
    are null, empty or blank have no shingles and no links. Rows with a null id
    take part, but never name a component unless all its ids are null.
    """
    if percent < LOWEST_PERCENT:
        raise ValueError(f"links below {LOWEST_PERCENT} % of shared shingles can't all be found, {percent} % asked")
    texts = (texts.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
             .withColumn("row_key", F.xxhash64("id", "text")))
    rows = stored(texts.mapInArrow(_signatures, "id long, row_key long, n_shingles long, node long, bands array<long>"),
                  "signatures")
    nodes = (rows.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("id").alias("first_id"), F.min("row_key").alias("row_key")))

    members = rows.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = with_group_values(members, "band", F.min("node").alias("hub"), F.max("node").alias("last"))
    blocks = connected(shared.where("hub <> last").selectExpr("node AS a", "hub AS b"))

    links = stored(_links(texts, nodes.select("node", "row_key"), blocks, percent), "links")
    grouped = stored(nodes.join(connected(links), "node").select("node", "root", "first_id"), "groups")
    smallest = with_group_values(grouped, "root", F.min("first_id").alias("component")).select("node", "component")
    component = stored(nodes.join(smallest, "node", "left")
                       .select("node", F.coalesce("component", "first_id").alias("component")), "components")
    return (rows.select("id", "n_shingles", "node").join(component, "node", "left")
            .select("id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")))


def _links(texts: DataFrame, nodes: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) among the ``nodes`` (node, row_key of one of its texts) of each of ``blocks`` (node, root).

    A block of more than BLOCK_NODES nodes is dealt into parts, and each pair
    of parts is a task of its own, so no task holds more than two parts.
    """
    def links(_: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return _block_links(block, percent)

    own = "struct(least(part, other) AS low, greatest(part, other) AS high, " \
          "CASE WHEN part = other THEN 0 WHEN part < other THEN 1 ELSE 2 END AS side)"
    tasks = (with_group_values(blocks, "root", F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("parts"))
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .selectExpr("node", "root", f"transform(sequence(0, parts - 1), other -> {own}) AS tasks"))
    with_text = (texts.join(nodes.join(tasks, "node"), "row_key")
                 .groupBy("node", "root", "tasks", F.xxhash64("text")).agg(F.first("text").alias("text")))
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # blocks are small but take long
    return (with_text.select("node", "text", "root", F.inline("tasks"))
            .repartition(spread, "root", "low", "high")
            .groupBy("root", "low", "high").applyInPandas(links, "a long, b long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles, its component and whether it is the one to keep.

    Rows that repeat the smallest doc_id of a component are all kept here.
    """
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles",
                                        F.col("component").alias("component_id"),
                                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = TRAINING_PERCENT) -> DataFrame:
    """``docs`` with one row of each component; of exactly repeated rows one stays."""
    keyed = docs.select(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("id"), F.struct("*").alias("row"))
    kept = (near_duplicates(keyed.select("id", F.col("row.text").alias("text")), percent)
            .where("id = component").select("id").distinct())
    return keyed.join(kept, "id", "left_semi").groupBy("id").agg(F.first("row").alias("row")).select("row.*")
