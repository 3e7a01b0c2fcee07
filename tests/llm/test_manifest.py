import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickcast.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests):
    """The root of a list of digests and each one's siblings, level by level."""
    ways, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    ways[member].append(([digests[j] for j in run if j < i], [digests[j] for j in run if j > i]))
        groups = [[m for i in run for m in groups[i]] for run in runs]
        digests = [h(*[digests[i] for i in run]) for run in runs]
    return digests[0], ways


def expected(rows):
    """Everything the manifest says of (doc_id, source, lang, n_chars, text) rows, one after another."""
    sources, result = {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r) for r in sources[s]]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    for s, top in zip(order, tops):
        for row, way in zip(sources[s], trees[s][1]):
            way = way + top
            text = row[4]
            if text and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(*row[:4], text)
            for left, right in way:
                folded = h(*left, folded, *right)
            result[row[0]] = (leaf(*row), trees[s][0], root, h(*[d for a, b in way for d in a + b]), folded, folded == root)
    return result


@pytest.mark.parametrize("block", [3, 9, manifest.BLOCK])
def test_manifest_matches_plain_trees(spark, tmp_path, monkeypatch, block):
    """Made-up documents of one large source, some small ones, one of a single row and one without a name."""
    monkeypatch.setattr(manifest, "BLOCK", block)
    rng = random.Random(block)
    rows = [(i, rng.choice(["web", "web", "web", "ünï", "Z", None, "b"]), rng.choice([None, "en"]), rng.choice([None, i]),
             rng.choice([None, "", "a\nb", "é x\n", "plain"])) for i in rng.sample(range(-50, 900), 300)] + [(1000, "one", "de", 1, "x")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string") \
        .withColumn("leaf", F.lit(1)).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = odd_documents.select("*", F.lit(5).alias("proof_note"), manifest.row_digest(F.col("text")).alias("leaf"))
    found = manifest.with_proofs(rows, "lang", "doc_id")
    assert found.columns == [*rows.columns, "subroot", "root", "proof"]
    assert found.count() == rows.count()
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == rows.count()
    assert manifest.with_proofs(rows.where(F.lit(False)), "lang", "doc_id").count() == 0
    assert manifest.with_proofs(rows.limit(1), "lang").select("root", "leaf").distinct().where("root = leaf").count() == 1
