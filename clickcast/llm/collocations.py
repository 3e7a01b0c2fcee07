"""Phrases whose words belong together, counted over all texts of each language.

Every word starts a window of up to four words, which ends early with its
clause. Tasks count windows in a trie: task-wide word ids lead to hash
containers that hold the rest of each window. A word with very many
occurrences has no container of its own; its node is burst into one for each
next word, so that no container grows with the table. When a trie is full, its
largest subtrees leave it as sorted runs. Spark brings the runs of each prefix
together, where merging them gives the count of every phrase that starts there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.llm.tables import read_table
from clickcast.llm.words import byte_kinds, hashed_words, row_slices, text_bytes, word_spans
from clickcast.session import stored

LONGEST = 4               # words of a phrase
LEAST = 30                # occurrences of a phrase
CONTAINED_PERCENT = 80    # a phrase goes if a longer one around it occurs this often, in percent of it
TOP = 2000                # phrases of each language
NO_LANGUAGE = "und"

BURST_OCCURRENCES = 100_000  # of a word whose node is burst, at least
BURST_WORDS = 4_000_000      # and at most so many words
TRIE_WINDOWS = 600_000       # distinct windows that a task holds
TRIE_WORDS = 300_000         # distinct words that a task holds
BLOCK_WORDS = 200_000        # words that are counted at once; TRIE_WORDS and as many more have ids
SLICE_BYTES = 2 << 20

_BITS = 19  # of a word id in a window of 63 bits, which has only the lowest of its first word
_MASK = (1 << _BITS) - 1
_LOW_BITS = 6
_LOW = (1 << _LOW_BITS) - 1
_ENDS = b".,;:!?\n\v\f\r"  # of a clause

_WORDS = byte_kinds(fold_case=True)
_WORDS[0][:] = 1
_WORDS[0][list(_ENDS + b" \t")] = 0
_IS_END = np.isin(np.arange(256), list(_ENDS))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_RUNS = "lang string, prefix string, whole boolean, rests string, counts array<int>"
_PARTS = "lang string, phrase string, words int, n long"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in row_slices(batch["text"], SLICE_BYTES):
            word, n = np.unique(hashed_words(texts, _WORDS)[0], return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "n": n})


def burst_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words whose nodes are burst."""
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")).where(f"n > {BURST_OCCURRENCES // 100}"), "words")
    limit = max(BURST_OCCURRENCES, (counts.agg(F.sum("n")).first()[0] or 0) // BURST_WORDS)
    found = counts.where(F.col("n") > limit).select("word").toArrow()["word"]
    return np.sort(found.to_numpy().view(np.uint64))


def _words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, lower-cased, and the clause that each lies in."""
    data, rows = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64)
    starts, ends = word_spans(data, rows, _WORDS[0])
    clause = np.searchsorted(np.flatnonzero(_IS_END[data]), starts) + np.searchsorted(rows, starts, side="right")
    at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = _LOWER[data[_WORDS[0][data] > 0]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)), clause


class PhraseTrie:
    """Counts of the windows of a task's texts.

    A container holds the windows of 64 words with neighbouring ids. A burst
    word has containers of its own instead, one for each 64 next words.
    """

    def __init__(self, burst: np.ndarray):
        self.burst = burst
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, int] = {}
        self.is_burst = np.zeros(1, bool)
        self.containers: dict[str, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))
        self.size = 0

    def _ids(self, words: pa.Array) -> np.ndarray:
        words, known = words.dictionary_encode(), len(self.ids)
        ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words.dictionary.to_pylist()], np.int64)
        fresh = words.dictionary.filter(pa.array(ids > known))
        self.is_burst = np.append(self.is_burst, np.isin(hashed_words(fresh, _WORDS)[0], self.burst))
        return ids[words.indices.to_numpy()]

    def add(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Counts a window from each word on, and gives off runs when the trie is full."""
        words, clause = _words_of(texts)
        for at in range(0, len(words), BLOCK_WORDS):
            end = at + BLOCK_WORDS
            self._count(lang, words[at:end + LONGEST - 1], clause[at:end + LONGEST - 1], BLOCK_WORDS)
            if len(self.ids) > TRIE_WORDS:
                yield from self.runs()
                self.clear()
            elif self.size > TRIE_WINDOWS:
                yield from self.runs(keep=TRIE_WINDOWS // 2)

    def _count(self, lang: str, words: pa.Array, clause: np.ndarray, windows: int) -> None:
        """Counts the first ``windows`` windows; those at the end need the words that follow."""
        first = self._ids(words)
        window = (first & _LOW) << 3 * _BITS
        for k in range(1, LONGEST):
            window[:-k] |= np.where(clause[k:] == clause[:-k], first[k:], 0) << (3 - k) * _BITS
        container = np.where(self.is_burst[first], 1 << 60 | first << _BITS | (window >> 2 * _BITS & _MASK) >> _LOW_BITS,
                             first >> _LOW_BITS)
        order = np.argsort(container[:windows], kind="stable")
        container, window = container[order], window[order].tolist()
        starts = np.flatnonzero(np.diff(container, prepend=-1))
        containers = self.containers[lang]
        for key, a, b in zip(container[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(window)]):
            counts = containers[key]
            self.size -= len(counts)
            counts.update(window[a:b])
            self.size += len(counts)

    def runs(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Takes subtrees out as sorted runs, largest first, until at most ``keep`` windows are left."""
        sizes = sorted(((len(c), lang, key) for lang, part in self.containers.items() for key, c in part.items()),
                       reverse=True)
        names = pa.array(["", *self.ids], pa.string())
        rank = np.zeros(len(names), np.int64)
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        leaving = defaultdict(list)
        for size, lang, key in sizes:
            if self.size <= keep:
                break
            leaving[lang].append(key)
            self.size -= size
        for lang, keys in leaving.items():
            yield self._run(lang, keys, names, rank)

    def _run(self, lang: str, keys: list[int], names: pa.Array, rank: np.ndarray) -> pa.RecordBatch:
        containers = [self.containers[lang].pop(key) for key in keys]
        sizes = [len(c) for c in containers]
        window = np.fromiter(chain.from_iterable(containers), np.int64, sum(sizes))
        count = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int32, sum(sizes))
        high = np.repeat([key >> _BITS + _LOW_BITS & _MASK >> _LOW_BITS if key >> 60 else key for key in keys], sizes)
        words = np.stack([high << _LOW_BITS | window >> 3 * _BITS, *(window >> k * _BITS & _MASK for k in (2, 1, 0))])
        order = np.lexsort((rank[words[2]] << _BITS | rank[words[3]], rank[words[0]] << _BITS | rank[words[1]]))
        words, count = words[:, order], count[order]

        second = self.is_burst[words[0]] & (words[1] > 0)  # the prefix is the first word, longer while words are burst
        third = second & self.is_burst[words[1]] & (words[2] > 0)
        depth = 1 + second + third
        prefix = np.where(np.arange(3)[:, None] < depth, words[:3], 0)
        starts = np.flatnonzero((np.diff(prefix, prepend=-1) != 0).any(0))
        rest = [np.where(depth > k, 0, words[k]) for k in range(1, LONGEST)]
        ends = pa.array(np.append(starts, len(count)), pa.int32())
        last = prefix[depth[starts] - 1, starts]
        return pa.record_batch({
            "lang": pa.array([lang] * len(starts)), "prefix": _joined(names, prefix[:, starts]),
            "whole": pa.array(~self.is_burst[last] | third[starts]),
            "rests": pc.binary_join(pa.ListArray.from_arrays(ends, _joined(names, rest)), "\n"),
            "counts": pa.ListArray.from_arrays(ends, pa.array(count))})


def _joined(names: pa.Array, words: Iterable[np.ndarray]) -> pa.Array:
    """The texts of words given by number, with one blank between them; number 0 is no word."""
    joined = pc.binary_join_element_wise(*[names.take(pa.array(w)) for w in words], " ")
    return pc.utf8_trim(joined, characters=" ")


def _merged(rows: pa.Table, least: int) -> pa.Table:
    """Counts of the phrases that begin with the prefixes of ``rows``, given all runs of each prefix.

    Other tasks may hold more of a phrase that ends within a prefix, or with one
    that isn't whole; its count is a part and comes however small. The empty
    phrase counts all windows, that is all words.
    """
    rows = rows.combine_chunks()
    column = {name: rows[name].combine_chunks() for name in rows.column_names}
    rests = pc.split_pattern(column["rests"], "\n")
    of = np.repeat(np.arange(len(rows)), pc.list_value_length(rests).to_numpy())
    count = pc.list_flatten(column["counts"]).to_numpy().astype(np.int64)
    langs = column["lang"].dictionary_encode()
    lang = langs.indices.to_numpy().astype(np.int64)[of]
    totals = np.bincount(lang, count, len(langs.dictionary)).astype(np.int64)

    prefix, rest = column["prefix"].take(pa.array(of)), pc.list_flatten(rests)
    texts = pc.if_else(pc.equal(rest, ""), prefix, pc.binary_join_element_wise(prefix, rest, " "))
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy()
    words = pc.list_flatten(split).dictionary_encode()
    window = np.zeros((len(of), LONGEST), np.int64)
    window[np.arange(LONGEST) < sizes[:, None]] = words.indices.to_numpy() + 1
    parts_to = (pc.count_substring(column["prefix"], " ").to_numpy()
                + np.where(column["whole"].to_numpy(zero_copy_only=False), 0, 1))[of]

    low, high = window[:, 2] << 32 | window[:, 3], window[:, 0] << 32 | window[:, 1]
    order = np.lexsort((low, high, lang))
    window, lang, count, parts_to = window[order], lang[order], count[order], parts_to[order]
    names = pa.concat_arrays([pa.array([""], words.dictionary.type), words.dictionary])
    found = [pa.table({"lang": langs.dictionary, "phrase": pa.array([""] * len(totals)),
                       "words": pa.array([0] * len(totals), pa.int32()), "n": pa.array(totals)})]
    changed = np.diff(lang, prepend=-1) != 0
    for k in range(LONGEST):
        changed = changed | (np.diff(window[:, k], prepend=-1) != 0)
        starts = np.flatnonzero(changed)
        starts = starts[window[starts, k] > 0]  # a shorter window sorts before those that go on
        if not len(starts):
            continue
        ends = np.searchsorted(np.flatnonzero(changed), starts, side="right")
        ends = np.append(np.flatnonzero(changed), len(count))[ends]
        sums = np.concatenate([[0], np.cumsum(count)])
        n = sums[ends] - sums[starts]
        kept = (n >= least) | (k < parts_to[starts])
        at = starts[kept]
        found.append(pa.table({"lang": langs.dictionary.take(pa.array(lang[at])),
                               "phrase": _joined(names, list(window[at, :k + 1].T)),
                               "words": pa.array(np.full(len(at), k + 1), pa.int32()), "n": pa.array(n[kept])}))
    return pa.concat_tables(found)


def phrase_counts(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to four words that occur ``least`` times or more in a language.

    ``texts`` has lang and text. A-Z are lower-cased, phrases end with their
    clause, and overlapping occurrences count. The phrase of no words counts all
    words of the language. Null texts have no words; null languages are ``und``.
    """
    texts = texts.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                         F.col("text").cast("string").alias("text"))
    burst = burst_words(texts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(burst)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for part in row_slices(batch["text"].filter(pc.equal(batch["lang"], lang)), SLICE_BYTES):
                    yield from trie.add(lang, part)
        yield from trie.runs()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            key = [pc.equal(rows[c], rows[c][-1]) for c in ("lang", "prefix")]
            cut = len(rows) - pc.sum(pc.and_(*key)).as_py()  # runs of the last prefix may go on
            if cut:
                yield from _merged(rows.slice(0, cut), least).to_batches()
            held = rows.slice(cut)
        if held:
            yield from _merged(held, least).to_batches()

    parts = (texts.mapInArrow(counted, _RUNS).repartition("lang", "prefix").sortWithinPartitions("lang", "prefix")
             .mapInArrow(merged, _PARTS))
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"n >= {least} OR words = 0")


def collocations(texts: DataFrame, least: int = LEAST, contained_percent: int = CONTAINED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language (lang, rank, phrase, a, l, r, n, score).

    A phrase is cut where its parts, with ``l`` and ``r`` occurrences, make the
    lowest score floor(2,000,000 a / (l + r)); the earliest such cut counts. A
    phrase is left out if a longer one around it has ``contained_percent`` of
    its occurrences ``a``. Ties in score go to the more frequent phrase, then to
    the first in byte order. Sums and products are exact beyond 64 bits.
    """
    counts = stored(phrase_counts(texts, least), "phrases")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = (phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .selectExpr("*", "substring_index(phrase, ' ', k) AS left", "substring_index(phrase, ' ', k - words) AS right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("words > 0").selectExpr("lang", f"phrase AS {side}", f"n AS {n}"), ["lang", side])
    scored = (cuts.withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.where("words > 2")
             .selectExpr("lang", "a AS longer", "words", "split(phrase, ' ') AS w", "explode(sequence(2, words - 1)) AS size")
             .selectExpr("lang", "longer", "size", "w", "explode(sequence(1, words - size + 1)) AS at")
             .selectExpr("lang", "array_join(slice(w, at, size), ' ') AS phrase", "longer")
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    contained = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {contained_percent} * CAST(a AS DECIMAL(20, 0))")
    left = (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~contained)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for groups in (["lang", "part"], ["lang"]):  # the best of each part first, so that no task sorts a whole language
        left = left.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best)))
        left = left.where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return left.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
