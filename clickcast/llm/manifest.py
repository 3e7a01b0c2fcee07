"""A Merkle manifest of a table: one digest for each row, each group and the whole, and a proof for each row.

Rows become leaves, ordered within their group. Every three consecutive nodes
become one until a group has one node, its subroot; the subroots form a tree
of the same kind. Digests move through the trees by time-forward processing:
each node posts its digest to its parent in a queue ordered by node label,
lower levels first, so a parent is reached when all its children have
reported. Spark's sort holds the part of the queue that crosses tasks: nodes
are dealt into blocks of ``BLOCK`` neighbours, and a block's root is a leaf of
the next sweep. Then the sweeps run backwards, and each parent hands its
children their siblings' digests and the rest of the way to the root.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.tables import crc_remainder, read_table, with_group_values
from clickcast.operators.ranking import numbered
from clickcast.session import stored

ARITY = 3
BLOCK = ARITY ** 6  # neighbours that one sweep joins into one node
OWN = "*"           # a node's own place among its siblings' digests


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


class Sweep:
    """The nodes above some neighbouring nodes of one or more trees, lowest level first.

    ``nodes`` are (tree, place, size, digest), where ``size`` counts all nodes
    of the tree on this level. A tree of at most BLOCK nodes is joined up to its
    root, a larger one by as many levels as turn a whole block into one node.
    """

    def __init__(self, nodes: list[tuple[int, int, int, str]]):
        self.visited: list[tuple[tuple, list[int], list[str]]] = []
        self.tops: dict[tuple[int, int], str] = {}
        queue = []
        height = {size: _height(size) for _, _, size, _ in nodes}
        for tree, place, size, digest in nodes:
            if height[size]:
                queue.append((1, tree, place // ARITY, place, height[size], digest))
            else:
                self.tops[tree, place] = digest
        heapify(queue)
        while queue:
            level, tree, place, child, top, digest = heappop(queue)
            children, digests = [child], [digest]
            while queue and queue[0][:3] == (level, tree, place):
                _, _, _, child, _, digest = heappop(queue)
                children.append(child)
                digests.append(digest)
            digest = sha256("".join(digests).encode()).hexdigest()
            self.visited.append(((level, tree, place), children, digests))
            if level < top:
                heappush(queue, (level + 1, tree, place // ARITY, place, top, digest))
            else:
                self.tops[tree, place] = digest

    def proofs(self, above: dict[tuple[int, int], list[str]]) -> dict[tuple[int, int], list[str]]:
        """The proof of each of the given nodes, from the proofs ``above`` of the top nodes."""
        waiting = {}
        for (level, tree, place), children, digests in reversed(self.visited):
            rest = waiting.pop((level, tree, place), None)
            if rest is None:
                rest = above[tree, place]
            for i, child in enumerate(children):
                step = "".join([*digests[:i], OWN, *digests[i + 1:]])
                waiting[level - 1, tree, child] = [step, *rest]
        return above | {(tree, place): proof for (_, tree, place), proof in waiting.items()}


def _height(size: int) -> int:
    """Levels that turn ``size`` nodes, or a block of a larger tree, into one."""
    height = 0
    while ARITY ** height < min(size, BLOCK):
        height += 1
    return height


def _nodes(table: pa.Table) -> list[tuple[int, int, int, str]]:
    return list(zip(*(table[c].to_pylist() for c in ("tree", "place", "size", "digest"))))


def _raised(nodes: pa.Table) -> pa.Table:
    rows = _nodes(nodes)
    sizes = {tree: size for tree, _, size, _ in rows}
    tops = Sweep(rows).tops
    return pa.table({"tree": pa.array([t for t, _ in tops], pa.int64()),
                     "place": pa.array([p for _, p in tops], pa.int64()),
                     "size": pa.array([-(-sizes[t] // BLOCK) for t, _ in tops], pa.int64()),
                     "digest": pa.array(tops.values(), pa.string())})


def _proven(nodes: pa.Table, above: pa.Table) -> pa.Table:
    rows = _nodes(nodes)
    ends = {(r["tree"], r["place"]): r for r in above.to_pylist()}
    proofs = Sweep(rows).proofs({top: end["proof"] for top, end in ends.items()})
    at = [ends[tree, place // BLOCK] for tree, place, _, _ in rows]
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "row": nodes["row"],
                     "subroot": pa.array([end["subroot"] for end in at], pa.string()),
                     "root": pa.array([end["root"] for end in at], pa.string()),
                     "proof": pa.array([proofs[tree, place] for tree, place, _, _ in rows], pa.list_(pa.string()))})


def _task(nodes: int, block: str) -> Column:
    """Deals whole blocks to tasks; a task gets several small trees, or hardly ever more than one full block."""
    return F.pmod(F.expr(f"xxhash64(tree, {block})"), F.lit(8 * nodes // BLOCK + 1)).alias("task")


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The levels (tree, place, size, digest) above ``nodes``, each BLOCK times smaller; a tree ends where its size is 1."""
    levels = []
    while not levels or not nodes.isEmpty():
        tasks = nodes.select("tree", "place", "size", "digest").groupBy(_task(nodes.count(), f"place div {BLOCK}"))
        levels.append(stored(tasks.applyInArrow(_raised, "tree long, place long, size long, digest string"), "level"))
        nodes = levels[-1].where("size > 1")
    return levels


def with_ways(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Each row of ``nodes`` (tree, place, size, digest, row) with its subroot, root and proof.

    ``roots`` has (tree, place: 0, subroot, root, proof) for each tree.
    """
    above = roots.join(levels[0].where("size = 1").select("tree"), "tree", "left_semi")
    if levels[1:]:
        higher = levels[0].where("size > 1").withColumn("row", F.struct("tree"))
        above = above.unionByName(with_ways(higher, levels[1:], roots).drop("row"))
    count = nodes.count()
    row = nodes.schema["row"].dataType.simpleString()
    return (nodes.groupBy(_task(count, f"place div {BLOCK}")).cogroup(above.groupBy(_task(count, "place")))
            .applyInArrow(_proven, f"tree long, place long, row {row}, subroot string, root string, proof array<string>"))


def with_proofs(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``; their column ``leaf`` holds each row's digest.

    Leaves are ordered by ``order`` within their ``group``, then by digest, and
    subroots by group; nulls come first, text in UTF-8 byte order. ``proof`` has
    one text for each level up to the root: the digests of three siblings (or
    fewer at the end of a level) with ``*`` for the node's own. Equal rows keep
    a leaf each; a table without rows has no root. Columns of ``rows`` that have
    the names of the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
                         F.struct("*").alias("row"))
    places = numbered(leaves, F.col(f"row.{group}").asc_nulls_first(), *[F.col(f"row.{c}").asc_nulls_first() for c in order],
                      F.col("row.leaf"), name="at")
    nodes = with_group_values(places, "group", F.min("at").alias("tree"), F.count("*").alias("size")).select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "size", F.col("row.leaf").alias("digest"), "row")
    levels = levels_above(nodes)
    subroots = reduce(DataFrame.unionByName, levels).where("size = 1").select("tree", "digest")
    groups = numbered(subroots, F.col("tree"), name="place")
    tops = groups.select(F.lit(-1).cast("long").alias("tree"), "place", F.lit(groups.count()).cast("long").alias("size"),
                         "digest", F.struct("tree", "digest").alias("row"))
    top_levels = levels_above(tops)
    root = top_levels[-1].select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                 F.array().cast("array<string>").alias("proof"))
    roots = with_ways(tops, top_levels, root).select(
        "row.tree", F.lit(0).cast("long").alias("place"), F.col("row.digest").alias("subroot"), "root", "proof")
    return with_ways(nodes, levels, stored(roots, "roots")).select("row.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest and proof, and what a check finds after line breaks were deleted from half of the texts."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    joined = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    changed = (crc_remainder("doc_id", 2) == 0) & F.contains(F.col("text"), F.lit("\n"))
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "source", row_digest(*values, F.col("text")).alias("leaf"),
        F.when(changed, row_digest(*values, joined)).alias("changed_leaf"))
    return (with_proofs(stored(leaves, "leaves"), "source", "doc_id")
            .withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
