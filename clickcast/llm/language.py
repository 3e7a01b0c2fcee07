"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each run of letters byte by byte in both directions and
labels every byte with a probability for each language; a document's
probabilities are the mean over its bytes. As no state crosses from one word to
the next, a word that occurs many times in a batch is read once and counted
as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from clickcast.llm.linear import row_sums
from clickcast.llm.tables import crc_remainder, read_table, with_texts
from clickcast.llm.words import byte_kinds, row_slices, span_hashes, text_bytes, word_spans

TRAINING_ROWS = 3000    # documents a fit learns from, at most, unless LANGUAGE_ROWS of each language are more
LANGUAGE_ROWS = 15      # documents that any language may have among them
TRAINING_STEPS = 900
BATCH_WORDS = 512
UNITS = 16              # of each direction
LONGEST_WORD = 32       # bytes; longer runs of letters are read in stretches
SLICE_BYTES = 8 << 20
HELD_OUT = (4, 2)       # documents whose id's CRC-32 modulo 4 is 2 never train the model
UNKNOWN = "und"

_KINDS, _CODES = byte_kinds(split_symbols=True, fold_case=True)
_KINDS = np.where(_KINDS == 1, _KINDS, 0)  # runs of letters alone are words
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

Weights = dict[str, np.ndarray]


def new_weights(languages: int, units: int = UNITS, seed: int = 1) -> Weights:
    """``in``: what a byte adds to the gates; ``state``: what the state adds; a pair of each for both directions."""
    rng = np.random.default_rng(seed)
    shapes = {"in0": (256, 3 * units), "in1": (256, 3 * units), "state0": (units, 3 * units),
              "state1": (units, 3 * units), "out": (2 * units, languages), "bias": (1, languages)}
    return {k: (rng.standard_normal(s) * (0.0 if k == "bias" else 0.3)).astype(np.float32) for k, s in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(byte_gates: np.ndarray, state_gates: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of words of one length (length, words, units), and what learning needs of each step."""
    units = len(state_gates)
    state, states, steps = np.zeros((len(words), units), state_gates.dtype), [], []
    for column in words.T:
        given, held = byte_gates[column], state @ state_gates
        gates = _sigmoid(given[:, :2 * units] + held[:, :2 * units])
        keep, reset = gates[:, :units], gates[:, units:]
        fresh = np.tanh(given[:, 2 * units:] + reset * held[:, 2 * units:])
        steps.append((state, keep, reset, fresh, held[:, 2 * units:]))
        state = fresh + keep * (state - fresh)
        states.append(state)
    return np.stack(states), steps


def byte_probabilities(w: Weights, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Probabilities (length, words, languages) for every byte, with the states and steps that gave them."""
    ahead, steps0 = _read(w["in0"], w["state0"], words)
    back, steps1 = _read(w["in1"], w["state1"], words[:, ::-1])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    scores = states @ w["out"] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states, [steps0, steps1]


def gradients(w: Weights, words: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean log-loss over all bytes and its gradient, by backpropagation through time."""
    likely, states, steps = byte_probabilities(w, words)
    length, rows, _ = likely.shape
    loss = -float(np.log(likely[:, np.arange(rows), labels] + 1e-30).mean())
    error = likely.copy()
    error[:, np.arange(rows), labels] -= 1
    error /= length * rows
    flat = error.reshape(length * rows, -1)
    out = {"out": states.reshape(length * rows, -1).T @ flat, "bias": flat.sum(0, keepdims=True)}
    to_states, units = error @ w["out"].T, len(w["state0"])
    for way in (0, 1):
        own = to_states[:, :, way * units:(way + 1) * units]
        own, read = (own[::-1], words[:, ::-1]) if way else (own, words)
        state_gates = w[f"state{way}"]
        by_state, by_byte, later = np.zeros_like(state_gates), [], np.zeros((rows, units), state_gates.dtype)
        for t in range(length - 1, -1, -1):
            before, keep, reset, fresh, held = steps[way][t]
            now = own[t] + later
            d_fresh = now * (1 - keep) * (1 - fresh ** 2)
            d_keep = now * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * held * reset * (1 - reset)
            d_held = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            by_state += before.T @ d_held
            later = now * keep + d_held @ state_gates.T
            by_byte.append(np.concatenate([d_keep, d_reset, d_fresh], axis=1))
        shown = np.eye(256, dtype=state_gates.dtype)[read.T[::-1].ravel()]
        out |= {f"state{way}": by_state, f"in{way}": shown.T @ np.concatenate(by_byte)}
    return loss, out


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all rows, where words begin and end, and the index of each row's first word."""
    data, rows = text_bytes(texts)
    starts, ends = word_spans(data, rows, _KINDS, LONGEST_WORD) if len(data) else (rows[:0], rows[:0])
    return data, starts, ends, np.searchsorted(starts, rows)


def fit_languages(texts: pa.Array, labels: np.ndarray, languages: int, steps: int = TRAINING_STEPS) -> Weights:
    """Weights learned by Adam from words drawn in proportion to their number; languages weigh the same."""
    words: dict[int, list] = {}
    at = 0
    for part in row_slices(texts):
        data, starts, ends, first = _spans(part)
        owner = np.repeat(labels[at:at + len(part)], np.diff(first))
        for length in np.unique(ends - starts):
            of = np.flatnonzero(ends - starts == length)
            words.setdefault(int(length), []).append((_LOWER[data[starts[of, None] + np.arange(length)]], owner[of]))
        at += len(part)
    w = new_weights(languages)
    if not words:
        return w
    lengths = sorted(words)
    groups = [tuple(map(np.concatenate, zip(*words[k]))) for k in lengths]
    share = np.bincount(np.concatenate([g[1] for g in groups]), minlength=languages)
    draws = [np.cumsum(1.0 / share[g[1]]) for g in groups]
    of_length = np.array([d[-1] for d in draws]) * lengths
    rng, mean, square = np.random.default_rng(2), {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        g = rng.choice(len(groups), p=of_length / of_length.sum())
        rows = np.minimum(np.searchsorted(draws[g], rng.random(BATCH_WORDS) * draws[g][-1]), len(draws[g]) - 1)
        _, slope = gradients(w, groups[g][0][rows], groups[g][1][rows])
        rate = 0.02 * (1 - step / (steps + 1))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
            square[k] = 0.99 * square[k] + 0.01 * slope[k] ** 2
            w[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype("f4")
    return w


def language_probabilities(w: Weights, texts: pa.Array) -> np.ndarray:
    """A row of probabilities for each text: the mean over the bytes of its words; zeros without words."""
    data, starts, ends, first = _spans(texts)
    if not len(starts):
        return np.zeros((len(texts), w["bias"].shape[1]), np.float32)
    _, example, word = np.unique(span_hashes(data, _CODES, starts, ends)[0], return_index=True, return_inverse=True)
    begin, length = starts[example], (ends - starts)[example]
    total = np.zeros((len(example), w["bias"].shape[1]))
    for size in np.unique(length):
        of = np.flatnonzero(length == size)
        for some in np.array_split(of, -(-len(of) // 4096)):
            total[some] = byte_probabilities(w, _LOWER[data[begin[some, None] + np.arange(size)]])[0].sum(0)
    n_bytes = np.maximum(1, row_sums(ends - starts, first))
    return np.stack([row_sums(total[word, k], first) / n_bytes for k in range(total.shape[1])], 1)


def rows_of_each(sizes: Iterable[int], rows: int) -> int:
    """The most rows that each group may give, if it has them, so that all give ``rows`` at most."""
    sizes = sorted(sizes)
    for i, size in enumerate(sizes):
        share = rows // (len(sizes) - i)
        if size > share:
            return share
        rows -= size
    return sizes[-1] if sizes else 0


def training_sample(known: DataFrame) -> tuple[list[str], DataFrame]:
    """All languages of ``known``, and (doc_id, text, label) of the first documents of each by a hash of doc_id.

    ``label`` is the language's index. Rows without id or language take no part;
    of repeated ids the largest language and text count.
    """
    ids = known.where("doc_id IS NOT NULL AND lang IS NOT NULL").groupBy("doc_id").agg(F.max("lang").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in ids.groupBy("lang").count().collect()}
    names, most = sorted(sizes), max(LANGUAGE_ROWS, rows_of_each(sizes.values(), TRAINING_ROWS))
    # Hashes are spread evenly, so the first ones lie below a bound; only rows below it are sorted.
    reach = {k: min(1.0, (most + 10 * most ** 0.5 + 50) / n) for k, n in sizes.items()}
    bounds = known.sparkSession.createDataFrame(
        [(k, i, min((1 << 63) - 1, int(reach[k] * (1 << 64)) - (1 << 63))) for i, k in enumerate(names)],
        "lang string, label int, bound long")
    first = Window.partitionBy("label").orderBy("hash", "doc_id")
    drawn = (ids.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(bounds), "lang").where("hash <= bound")
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= most).select("doc_id", "label"))
    return names, with_texts(known, drawn)


def languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``known`` (doc_id, text, lang).

    A null text or one without letters gets ``und`` and score 0, as does every
    text if nothing could be learned.
    """
    names, sample = training_sample(known)
    sample = sample.toArrow().sort_by("doc_id")
    w = fit_languages(sample["text"].combine_chunks(), sample["label"].to_numpy(), max(1, len(names)))

    @F.arrow_udf(ArrayType(FloatType()))
    def chances(texts: pa.Array) -> pa.Array:
        def rows() -> Iterator[np.ndarray]:
            for part in row_slices(texts, SLICE_BYTES):
                yield language_probabilities(w, part)
        values = np.concatenate(list(rows())).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))
    best = F.array_max("_chances")
    winner = F.element_at(F.array(*map(F.lit, names or [UNKNOWN])), F.array_position("_chances", best).cast("int"))
    return (docs.withColumn("_chances", chances(F.col("text").cast("string")))
            .withColumn("lang_pred", F.when(has_letter, winner).otherwise(UNKNOWN))
            .withColumn("score", F.when(has_letter, F.least(best.cast("double"), F.lit(1.0))).otherwise(0.0))
            .drop("_chances"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = crc_remainder("doc_id", HELD_OUT[0]) == HELD_OUT[1]
    return (languages(docs.select("doc_id", "text"), docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
