"""Documents that share most of their four-word shingles, found by adaptive prefixes.

Shingles are ordered by how many texts hold them, rarest first. Two similar
texts then meet near the start of that order: if they share enough shingles to
be linked, they share at least ``need`` of the first (unshareable + need) ones.
Each text picks its ``need`` by estimated cost. A longer prefix is more to
compare, but a partner must share more of it before whole texts are compared.

Texts with equal sets count once. Where more than ``SHORT_LIST`` texts hold a
prefix shingle, each is first compared with those next to it only, which joins
most groups of near copies. Then texts of such a list that are still apart are
compared by parity bitmaps, whose differing bits never outnumber the shingles
that only one of two texts has, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.tables import connected, read_table, with_group_values
from clickcast.llm.words import byte_kinds, hashed_words, row_slices, windows
from clickcast.session import stored

SHINGLE_WORDS = 4
LINK_PERCENT = 85         # shared shingles of a link, in percent of both documents' shingles

COUNTED_SHINGLES = 2_000_000  # shingles among which repeats are counted at once
COUNTED_REPEATS = 2           # among them that make a shingle frequent
FREQUENT_SHINGLES = 1_000_000  # that tasks know by count, at most; the others pass for rare
RARE_PARTNERS = 0.5       # expected of a rare shingle
COMPARISON_COST = 10      # of two whole texts, in prefix shingles
MOST_NEEDED = 12          # shared prefix shingles
SHORT_LIST = 12           # texts whose pairs are all counted
LIST_PART = 2000          # texts of a long list that a task compares with as many others
LED_TEXTS = 500           # that a task compares with one text
LEAST_BITS = 256          # of a parity bitmap
BROADCAST_ROWS = 300_000  # of a few numbers each, at most

_WORDS = byte_kinds(fold_case=True)


def few(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast in a join if they are few, so that the other side isn't shuffled."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a text of fewer than four words has one shingle."""
    runs, at = windows(*hashed_words(texts, _WORDS), SHINGLE_WORDS)
    return [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]


def set_key(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's set size and key, and between them rows with the counts of repeated shingles."""
    seen, waiting, size = set(), [], 0

    def repeats() -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(waiting), return_counts=True)
        often = n >= COUNTED_REPEATS
        return pa.record_batch({
            "id": pa.array([None], pa.int64()), "row_key": pa.array([None], pa.int64()),
            "n_shingles": pa.array([None], pa.int64()), "node": pa.array([None], pa.int64()),
            "shingles": pa.array([shingle[often].view(np.int64)]), "counts": pa.array([n[often]])})

    for batch in batches:
        at = 0
        for texts in row_slices(batch["text"]):
            sets = shingle_sets(texts)
            keys = [set_key(s) for s in sets]
            yield pa.record_batch({
                "id": batch["id"].slice(at, len(texts)), "row_key": batch["row_key"].slice(at, len(texts)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(keys, pa.int64()),
                "shingles": pa.array([None] * len(texts), pa.list_(pa.int64())),
                "counts": pa.array([None] * len(texts), pa.list_(pa.int64()))})
            at += len(texts)
            for key, shingles in zip(keys, sets):
                if key is not None and key not in seen:
                    seen.add(key)
                    waiting.append(shingles)
                    size += len(shingles)
            if size > COUNTED_SHINGLES:
                yield repeats()
                seen, waiting, size = set(), [], 0
    if waiting:
        yield repeats()


def frequent_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of frequent shingles and their counts; of more than FREQUENT_SHINGLES the most frequent."""
    counts = stored(rows.where("shingles IS NOT NULL").select(F.inline(F.arrays_zip("shingles", "counts")))
                    .groupBy("shingles").agg(F.sum("counts").alias("n")), "frequent")
    found = counts.count()
    if found > FREQUENT_SHINGLES:
        share = 1 - FREQUENT_SHINGLES / found
        counts = counts.where(F.col("n") > counts.agg(F.percentile_approx("n", share)).first()[0])
    table = counts.toArrow()
    shingles = table["shingles"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["n"].to_numpy()[order]


def prefixes(sets: list[np.ndarray], frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each non-empty set the prefix shingles that a partner must share, and the prefix."""
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    shingles = np.concatenate(sets)
    partners = np.full(len(shingles), RARE_PARTNERS)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], shingles), len(frequent[0]) - 1)
        partners = np.where(frequent[0][at] == shingles, frequent[1][at], partners)
    order = np.lexsort((partners, np.repeat(np.arange(len(sets)), size)))  # stable, so ties stay in hash order
    shingles, met = shingles[order], np.concatenate([[0], np.cumsum(partners[order])])
    shared = -(-percent * size // 100)  # shingles in common with any linked text, at least
    costs = np.full((MOST_NEEDED, len(sets)), np.inf)
    for need in range(1, MOST_NEEDED + 1):
        length = size - shared + need
        fits = need <= shared
        meetings = met[np.where(fits, start + length, start)] - met[start]
        costs[need - 1, fits] = (length + meetings + COMPARISON_COST * meetings / need)[fits]
    needs = costs.argmin(0) + 1
    return needs, [shingles[a:a + n] for a, n in zip(start, size - shared + needs)]


def _prefix_rows(frequent: tuple[np.ndarray, np.ndarray], percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        for texts in row_slices(batch["text"]):
            sets = {set_key(s): s for s in shingle_sets(texts) if len(s)}
            sets = {key: s for key, s in sets.items() if key not in seen}
            if not sets:
                continue
            seen = (seen if len(seen) < 1_000_000 else set()) | sets.keys()  # other copies may come again, which does no harm
            needs, firsts = prefixes(list(sets.values()), frequent, percent)
            yield pa.record_batch({"node": pa.array(sets.keys(), pa.int64()),
                                   "size": pa.array([len(s) for s in sets.values()], pa.int32()),
                                   "need": pa.array(needs, pa.int32()),
                                   "shingles": pa.array([f.view(np.int64) for f in firsts], pa.list_(pa.int64()))})


def _neighbours(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that are next to each other in the list of a prefix shingle; rows come sorted by shingle and node.

    A row without ``b`` names a shingle whose list is too long for all its pairs to be given.
    """
    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        new = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shingle", "node", "size", "need")])
        rows = np.concatenate([held, new], 1)
        repeats = np.concatenate([[False], (rows[:2, 1:] == rows[:2, :-1]).all(0)])
        first_new = held.shape[1] - repeats[:held.shape[1]].sum()
        rows = rows[:, ~repeats]
        for back in range(1, SHORT_LIST + 1):
            at = np.arange(max(first_new, back), rows.shape[1])
            at = at[rows[0, at] == rows[0, at - back]]
            a, b = rows[:, at - back], rows[:, at]
            if back == SHORT_LIST:
                long = np.unique(b[0])
                yield pa.record_batch({"a": long, "b": pa.nulls(len(long), pa.int64()), "need": pa.array(np.ones(len(long)), pa.int32())})
            else:
                fits = 100 * np.minimum(a[2], b[2]) >= percent * np.maximum(a[2], b[2])
                yield pa.record_batch({"a": a[1, fits], "b": b[1, fits],
                                       "need": pa.array(np.minimum(a[3], b[3])[fits], pa.int32())})
        held = rows[:, -SHORT_LIST:]


def bitmap(shingles: np.ndarray) -> bytes:
    """A power of two of bits, at least two for each shingle; each shingle flips one."""
    size = max(LEAST_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & size - 1, minlength=size)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def same_length(maps: list[bytes], length: int) -> np.ndarray:
    """Bitmaps as rows of 64-bit words; longer ones are folded, as if the set had been given fewer bits."""
    rows = np.empty((len(maps), length // 8), np.uint64)
    for row, bits in zip(rows, maps):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, length // 8))
    return rows


def _with_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their set size and bitmap; of repeated rows a task gives one."""
    seen = set()
    for batch in batches:
        fresh = []
        for node in batch["node"].to_pylist():
            fresh.append(node not in seen)
            seen.add(node)
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        at = 0
        for texts in row_slices(batch["text"]):
            sets = shingle_sets(texts)
            yield pa.record_batch({"node": batch["node"].slice(at, len(texts)), "text": texts,
                                   "size": pa.array([len(s) for s in sets], pa.int32()),
                                   "bits": pa.array([bitmap(s) for s in sets], pa.binary())})
            at += len(texts)


def _unlike_bits(percent: int, best: bool, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a list that are in different groups and that the bitmaps don't rule out; with ``best`` the nearest of each text."""
    rows = rows.sort_values("size")
    node, group, size, side = (rows[c].to_numpy() for c in ("node", "root", "size", "side"))
    length = rows["bits"].str.len().to_numpy()
    last = np.searchsorted(size, 100 * size // percent, side="right")  # no larger text can be linked
    found = []
    for bits_length in np.unique(length):
        own = np.flatnonzero(length == bits_length)
        first = own[0]
        bits = same_length(rows["bits"].iloc[first:last[own[-1]]].tolist(), int(bits_length))
        for i in own:
            others = slice(i + 1, last[i])
            differ = np.bitwise_count(bits[i + 1 - first:last[i] - first] ^ bits[i - first]).sum(1, dtype=np.int64)
            both = size[others] + size[i]
            room = both + 2 * (-percent * both // (100 + percent))  # shingles that only one of two linked texts has, at most
            near = np.flatnonzero((differ <= room) & (group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 0)))
            if best and len(near):
                near = near[[np.argmin(differ[near])]]
            found += [(node[i], node[i + 1 + j]) for j in near]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _confirmed(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between a leading text and those that follow it."""
    lead, lead_set = None, None
    for batch in batches:
        at = 0
        for texts in row_slices(batch["text"]):
            links = []
            for a, node, shingles in zip(batch["a"].slice(at, len(texts)).to_pylist(),
                                         batch["node"].slice(at, len(texts)).to_pylist(), shingle_sets(texts)):
                if a == node:
                    lead, lead_set = a, shingles
                elif a == lead:
                    shared = len(np.intersect1d(lead_set, shingles, assume_unique=True))
                    if 100 * shared >= percent * (len(lead_set) + len(shingles) - shared):
                        links.append((a, node))
            at += len(texts)
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (node, text) are linked; a text with many partners is spread over tasks."""
    pairs = stored(pairs.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "pairs")
    led = with_group_values(pairs, "a", F.ceil(F.count("*") / LED_TEXTS).alias("parts")).select(
        "a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.col("b").alias("node"))
    leads = led.select("a", "part", F.col("a").alias("node")).distinct()
    return stored(texts.select("node", "text").join(few(stored(led.unionByName(leads), "sides")), "node").repartition("a", "part")
                  .sortWithinPartitions("a", "part", F.col("a") != F.col("node"))
                  .select("a", "node", "text").mapInArrow(partial(_confirmed, percent), "a long, b long"), "links")


def with_roots(rows: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the root of each of their node ``columns``; a node without links is its own."""
    for column in columns:
        root = "root" if column == "node" else f"root_{column}"
        rows = rows.join(groups.select(F.col("node").alias(column), F.col("root").alias(root)), column, "left") \
            .withColumn(root, F.coalesce(root, column))
    return rows


def _apart(lists: DataFrame, groups: DataFrame, texts: DataFrame, percent: int, best: bool) -> DataFrame:
    """Candidate pairs of the long ``lists`` (shingle, node) whose texts aren't all in one group yet."""
    rows = stored(with_roots(lists, groups, "node"), "lists")
    open_lists = with_group_values(rows, "shingle", F.min("root").alias("low"), F.max("root").alias("high"),
                                   F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts")).where("low <> high")
    own = "struct(least(part, other) AS low, greatest(part, other) AS high, " \
          "CASE WHEN part = other THEN 0 WHEN part < other THEN 1 ELSE 2 END AS side)"
    dealt = (open_lists.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .select("shingle", "node", "root", F.expr(f"inline(transform(sequence(0, parts - 1), other -> {own}))")))
    return (dealt.join(texts.select("node", "size", "bits"), "node").groupBy("shingle", "low", "high")
            .applyInPandas(lambda key, rows: _unlike_bits(percent, best, key, rows), "a long, b long"))


def linked_documents(texts: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """(id, n_shingles, component) for each row of ``texts`` (id: long, text: string).

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    ``component`` is the smallest id reachable over links, the row's own
    included. Null, empty and blank texts have no shingles and no links. Rows
    with a null id take part, but never name a component unless all its ids are null.
    """
    texts = (texts.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
             .withColumn("row_key", F.xxhash64("id", "text")))
    described = stored(texts.mapInArrow(_described, "id long, row_key long, n_shingles long, node long, "
                                                    "shingles array<long>, counts array<long>"), "sets")
    rows = described.where("n_shingles IS NOT NULL").select("id", "row_key", "n_shingles", "node")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first_id"), F.min("row_key").alias("row_key"))

    first = stored(texts.select("text").mapInArrow(partial(_prefix_rows, frequent_shingles(described), percent),
                                                   "node long, size int, need int, shingles array<long>"), "prefixes")
    cells = first.select(F.explode("shingles").alias("shingle"), "node", "size", "need")
    met = stored(cells.repartition("shingle").sortWithinPartitions("shingle", "node")
                 .mapInArrow(partial(_neighbours, percent), "a long, b long, need int")
                 .groupBy("a", "b", "need").agg(F.count("*").alias("n")).where("n >= need"), "candidates")
    pairs = met.where("b IS NOT NULL").select("a", "b", "n")
    long = met.where("b IS NULL").select(F.col("a").alias("shingle")).distinct()
    lists = stored(cells.select("shingle", "node").join(few(long), "shingle").distinct(), "long-lists")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(lists.select("node")).distinct()
    chosen = stored(nodes.join(wanted, "node").select("node", "row_key"), "chosen")
    pool = stored(texts.join(few(chosen), "row_key").select("node", "text")
                  .mapInArrow(_with_bitmaps, "node long, text string, size int, bits binary"), "texts")

    nearest = pairs.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a"))
    links = confirmed(nearest.select("a", "b"), pool, percent)
    for best in (True, False):
        groups = stored(connected(links), "groups")
        apart = _apart(lists, groups, pool, percent, best)
        if best:
            apart = apart.union(with_roots(pairs, groups, "a", "b").where("root_a <> root_b").select("a", "b"))
        links = links.union(confirmed(apart, pool, percent))
    groups = stored(nodes.join(connected(links), "node").select("node", "root", "first_id"), "groups")
    smallest = with_group_values(groups, "root", F.min("first_id").alias("component")).select("node", "component")
    component = stored(nodes.join(smallest, "node", "left")
                       .select("node", F.coalesce("component", "first_id").alias("component")), "components")
    return (rows.select("id", "n_shingles", "node").join(component, "node", "left")
            .select("id", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id that its links lead to."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return linked_documents(docs).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
