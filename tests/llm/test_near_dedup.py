import random
import re

from pyspark.sql import functions as F

from clickcast.llm import near_dedup


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    """Components by comparing all pairs."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {r[0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i, r in enumerate(rows)}


def copies(seed=1):
    """Made-up documents: edited and exact copies of a few bases, chains of edits, and unrelated texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeXY.", k=rng.randint(2, 7)))
    rows = []
    for _ in range(12):
        text = [word() for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(12):
            rows.append(" ".join(text))
            if rng.random() < 0.7:
                text[rng.randrange(len(text))] = word()
    rng.shuffle(rows)
    return list(enumerate(rows + ["", " \n"]))


def test_components_match_all_pairs(spark, monkeypatch):
    rows = copies()
    want = brute_force(rows)
    frame = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(frame).collect()}
    assert found == want
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 3)  # blocks are dealt into parts
    found = {r.id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(frame).collect()}
    assert found == want


def test_training_texts_lose_copies_from_80_percent_on(spark):
    """Made-up texts of 50 words; one changed word leaves 41 of 51 shingles shared."""
    rng = random.Random(2)
    rows = []
    for _ in range(40):
        text = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
        rows += [" ".join(text), " ".join([*text[:20], "changed", *text[21:]])]
    rows = list(enumerate(rows))
    frame = spark.createDataFrame(rows, "id long, text string")
    for percent, groups in ((80, 40), (85, 80)):
        found = {r.id: (r.n_shingles, r.component) for r in near_dedup.near_duplicates(frame, percent).collect()}
        assert found == brute_force(rows, percent)
        assert len({c for _, c in found.values()}) == groups
    assert near_dedup.without_near_duplicates(frame).count() == 40


def test_estimate_follows_similarity():
    import numpy as np
    rng = np.random.default_rng(0)
    for shared in (700, 850, 950):
        a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
        b = np.concatenate([a[:shared], rng.integers(0, 1 << 63, 1000 - shared, dtype=np.uint64)])
        sketches = near_dedup.odd_sketches(near_dedup.minhashes([np.unique(a), np.unique(b)]))
        found = near_dedup.estimated_similarity(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        assert abs(found - shared / (2000 - shared)) < near_dedup.ESTIMATE_SLACK


def test_odd_rows_and_empty_table(odd_documents):
    kept = near_dedup.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id = 5 OR doc_id = 8").count() == 1  # equal shingles
    assert kept.count() == odd_documents.count() - 2
    assert near_dedup.without_near_duplicates(odd_documents.where(F.lit(False))).count() == 0
