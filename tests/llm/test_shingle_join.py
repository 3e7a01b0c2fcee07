import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows, percent=85):
    """Components by comparing all pairs."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (doc, _), g in zip(rows, group):
        low[g] = min(doc, low.get(g, doc))
    return {doc: (len(s), low[g]) for (doc, _), s, g in zip(rows, sets, group)}


def made_up(seed):
    """Made-up documents: chains of edits, one large group of near copies, and a long passage in texts of their own."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeXY.", k=rng.randint(2, 7)))
    rows = []
    for length in (3, 20, 40, 90, 200):
        text = [word() for _ in range(length)]
        for _ in range(15):
            rows.append(" ".join(text))
            for _ in range(rng.randint(0, 1 + length // 40)):
                text[rng.randrange(len(text))] = word()
    base, passage = [word() for _ in range(70)], [word() for _ in range(60)]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(70)] = word()
        rows.append(" ".join(copy))
        rows.append(" ".join([*passage, *(word() for _ in range(rng.randint(1, 9)))]))
    rng.shuffle(rows)
    return list(enumerate(rows + ["", " \n", None, rows[0], rows[0].upper()]))


@pytest.mark.parametrize("seed, percent", [(1, 85), (2, 85), (3, 70)])
def test_components_match_all_pairs(spark, monkeypatch, seed, percent):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", 5)
    monkeypatch.setattr(shingle_join, "LIST_PART", 25)
    monkeypatch.setattr(shingle_join, "LED_TEXTS", 7)
    monkeypatch.setattr(shingle_join, "COUNTED_SHINGLES", 3000)
    monkeypatch.setattr(shingle_join, "FREQUENT_SHINGLES", 200 if seed == 2 else 10_000)
    rows = made_up(seed)
    frame = spark.createDataFrame(rows, "id long, text string").repartition(3)
    found = {r.id: (r.n_shingles, r.component) for r in shingle_join.linked_documents(frame, percent).collect()}
    assert found == expected(rows, percent)


def test_linked_sets_share_enough_of_their_prefixes():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 1 << 63, 3000, dtype=np.uint64))
    frequent = pool[::7], rng.integers(4, 90, len(pool[::7]))
    for _ in range(300):
        size = int(rng.integers(1, 120))
        a = rng.choice(pool, size, replace=False)
        b = np.concatenate([a[int(rng.integers(0, 1 + size // 8)):], rng.choice(pool, int(rng.integers(0, 1 + size // 8)))])
        sets = [np.unique(a), np.unique(b)]
        if not len(sets[1]) or 100 * len(np.intersect1d(*sets)) < 85 * len(np.union1d(*sets)):
            continue
        needs, firsts = shingle_join.prefixes(sets, frequent, 85)
        assert len(np.intersect1d(*firsts)) >= min(needs)
        maps = [shingle_join.bitmap(s) for s in sets]
        differ = int(np.bitwise_count(np.bitwise_xor(*shingle_join.same_length(maps, min(map(len, maps))))).sum())
        assert differ <= len(np.setxor1d(*sets))


def test_odd_rows_and_empty_table(spark, odd_documents):
    texts = odd_documents.select(F.col("doc_id").alias("id"), "text")
    found = shingle_join.linked_documents(texts)
    assert found.count() == texts.count()
    assert {r.component for r in found.where("id IN (5, 8)").collect()} == {5}  # equal shingles
    assert {(r.id, r.component) for r in found.where("id IN (1, 2, 4)").collect()} == {(1, 1), (2, 2), (4, 4)}
    assert shingle_join.linked_documents(texts.where(F.lit(False))).count() == 0
