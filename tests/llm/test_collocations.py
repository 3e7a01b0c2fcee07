import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcast.llm import collocations


def expected(rows, least=30, percent=80, top=2000):
    """The same table from plain counts of every phrase."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        rows = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if 100 * around[p] < percent * a:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def made_up(seed, count=700):
    """Made-up texts of a few words, one of which makes up a third, with clause ends, odd blanks and long runs."""
    rng = random.Random(seed)
    vocabulary = ["x"] * 8 + ["The", "cat", "sat", "Ä", "ä", "on\x01", "on", "b\xa0c", "...", "St", "john"] + [f"w{i}" for i in range(9)]
    gaps = [" "] * 12 + ["\t ", ". ", ",", "\n", "\x0b", "  "]
    rows = [(rng.choice(["en", "en", "de", None, "und"]),
             "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))) for _ in range(count)]
    return rows + [("en", None), (None, ""), ("fr", " . "), ("xx", "x " * 5000)]


@pytest.mark.parametrize("burst, windows", [(100_000, 1_000_000), (300, 2000), (1, 50)])
def test_phrases_match_plain_counts(spark, monkeypatch, burst, windows):
    rows = made_up(burst)
    monkeypatch.setattr(collocations, "BURST_OCCURRENCES", burst)
    monkeypatch.setattr(collocations, "TRIE_WINDOWS", windows)
    monkeypatch.setattr(collocations, "TRIE_WORDS", 25 if burst == 1 else 1000)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 200_000 if burst > 300 else 70)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3000)
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, collocations.collocations(frame).collect())) == expected(rows)
    few = collocations.collocations(frame, least=5, contained_percent=50, top=7)
    assert sorted(map(tuple, few.collect())) == expected(rows, 5, 50, 7)


def test_burst_words_are_the_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BURST_OCCURRENCES", 200)
    frame = spark.createDataFrame([("a b a " * 100,), ("c a\n" * 150,), (None,)], "text string")
    assert len(collocations.burst_words(frame)) == 1
    assert collocations.burst_words(frame.limit(0)).dtype == np.uint64


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = [(r.lang, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, collocations.collocations(odd_documents).collect())) == expected(rows)
    assert collocations.collocations(odd_documents.limit(0)).count() == 0
