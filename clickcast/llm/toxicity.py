"""Toxicity by a chain of linear classifiers over kinds of toxic text.

Labels only say whether a text is toxic. Its kinds are taken from the labelled
texts: the word or word beginning that marks the most toxic texts defines the
first kind, the one that marks the most of the others the second, and so on.
Each kind's model sees the words of a text and the probabilities of the kinds
before it; the last model predicts the label itself. While training, those
probabilities come from models that did not see the row, so later models learn
how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickcast.llm.linear import fit_logistic, probability, row_sums
from clickcast.llm.tables import read_table, with_texts
from clickcast.llm.words import byte_kinds, hashed_words, row_slices, sliced

TOXIC_ROWS, OTHER_ROWS = 2_000, 6_000   # labelled documents of either kind that a fit learns from, at most
WORD_FEATURES = 1 << 20
FOLDS = 2
PASSES = 2
KINDS = 3               # kinds of toxic text before the label itself
BEGINNINGS = (4, 5, 6)  # characters; they catch stems under endings that training never showed
EVIDENCE = 20.0         # log-likelihood ratio from which a feature tells toxic texts from others
FALSE_ALARMS = 0.005    # of the texts labelled clean, the share that may score as toxic when unseen
RARE_SHARE = 0.15       # rows of a rarer label are shown to its model again, up to this share of all
MOST_REPEATS = 20
LOWEST_SCORE = 0.2      # no text below it counts as toxic

_WORDS = byte_kinds(split_symbols=True, fold_case=True)


class Chain(NamedTuple):
    """Weights of each model in order, and the last one's score from which a text counts as toxic."""

    weights: list[np.ndarray]
    toxic_score: float


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each row's distinct words and word beginnings, and the index of each row's first."""
    words, first = hashed_words(texts, _WORDS, BEGINNINGS)
    rows = [np.unique(words[a:b] % np.uint64(WORD_FEATURES)).astype(np.int64) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.cumsum([0] + [len(r) for r in rows])


def row_counts(rows: Sequence[np.ndarray], of: np.ndarray) -> np.ndarray:
    """For each feature the number of rows it is in, among the rows marked in ``of``."""
    return np.bincount(np.concatenate([np.zeros(0, np.int64), *(rows[i] for i in np.flatnonzero(of))]),
                       minlength=WORD_FEATURES)


def telling_features(rows: Sequence[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """Which features are so much more (or less) common where ``truth`` holds that chance can't explain it.

    Long texts have thousands of words that say nothing; their small weights would add up to more than a few clear ones.
    """
    def likelihood(hits: np.ndarray, n: int) -> np.ndarray:
        share = np.clip(hits / max(n, 1), 1e-12, 1 - 1e-12)
        return hits * np.log(share) + (n - hits) * np.log(1 - share)

    true, false = row_counts(rows, truth), row_counts(rows, ~truth)
    ratio = (likelihood(true, truth.sum()) + likelihood(false, (~truth).sum()) - likelihood(true + false, len(truth)))
    return 2 * ratio >= EVIDENCE


def toxic_kinds(rows: Sequence[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """For each of KINDS kinds, which rows are toxic and have its marker.

    A marker is the feature whose share of the toxic rows not yet of an
    earlier kind exceeds its share of the other rows most.
    """
    clean = row_counts(rows, ~toxic) / max((~toxic).sum(), 1)
    left, kinds = toxic.copy(), []
    for _ in range(KINDS):
        marker = int(np.argmax(row_counts(rows, left) / max(left.sum(), 1) - clean))
        kinds.append(toxic & np.array([marker in r for r in rows], bool))
        left &= ~kinds[-1]
    return kinds


def fit_chain(texts: pa.Array, toxic: np.ndarray) -> Chain:
    """Learns the kinds of toxic text, then ``toxic`` itself.

    Features: the words, then the bias, then one for each earlier kind.
    """
    rows = []
    for part in row_slices(texts):
        features, first = word_features(part)
        rows += [features[a:b] for a, b in zip(first[:-1], first[1:])]
    toxic = np.asarray(toxic, bool)
    fold = np.zeros(len(toxic), int)
    for side in (toxic, ~toxic):  # few toxic rows are spread over all folds
        fold[side] = np.random.default_rng(5).permutation(side.sum()) % FOLDS
    labels = [*toxic_kinds(rows, toxic), toxic]
    size, earlier, chain = WORD_FEATURES + 1 + len(labels), np.ones((len(toxic), 1)), []

    def fitted(learn: np.ndarray, truth: np.ndarray) -> np.ndarray:
        told = telling_features([rows[i] for i in learn], truth[learn])
        extra = WORD_FEATURES + np.arange(earlier.shape[1])
        true = learn[truth[learn]]
        repeats = int(np.clip(RARE_SHARE * len(learn) / max(len(true), 1), 1, MOST_REPEATS))
        learn, sparse = np.concatenate([learn, np.repeat(true, repeats - 1)]), []
        for i in learn:
            words = rows[i][told[rows[i]]]
            sparse.append((np.append(words, extra), np.append(np.ones(len(words)), earlier[i])))
        return fit_logistic(sparse, truth[learn], size, PASSES)

    for truth in labels:
        unseen = np.zeros(len(toxic))
        for k in range(FOLDS):
            weights = fitted(np.flatnonzero(fold != k), truth)
            for i in np.flatnonzero(fold == k):
                unseen[i] = probability(weights[rows[i]].sum() + weights[WORD_FEATURES:][:earlier.shape[1]] @ earlier[i])
        chain.append(fitted(np.arange(len(toxic)), truth))
        earlier = np.column_stack([earlier, unseen])
    clean = earlier[~toxic, -1]
    limit = float(np.quantile(clean, 1 - FALSE_ALARMS, method="higher")) if len(clean) else 0.5
    return Chain(chain, min(max(limit, LOWEST_SCORE), 0.5))


def chain_scores(chain: Sequence[np.ndarray], texts: pa.Array) -> np.ndarray:
    """A row of probabilities for each text, one for each category."""
    features, first = word_features(texts)
    scores = np.ones((len(texts), 1))
    for weights in chain:
        extra = weights[WORD_FEATURES:WORD_FEATURES + scores.shape[1]]
        scores = np.column_stack([scores, probability(row_sums(weights[features], first) + scores @ extra)])
    return scores[:, 1:]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, label) of at most TOXIC_ROWS toxic and OTHER_ROWS other documents, drawn by a hash of doc_id.

    Drawing each label apart keeps rare toxic texts in the sample. Of repeated
    ids the largest label and text count; rows without id or label take no part.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg((F.max("toxic") > 0).cast("int").alias("label")))
    toxic, other = (known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                    for label, rows in ((1, TOXIC_ROWS), (0, OTHER_ROWS)))
    return with_texts(docs, toxic.unionAll(other))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, kind_1, kind_2, ..., toxicity, toxic) for each document.

    ``toxicity`` and the kinds are probabilities, learned from ``labels``
    (doc_id, toxic: 0 or 1). ``toxic`` says whether a text scores higher than
    nearly all clean texts did when unseen. Null and empty texts have no words
    and get the probability of such a text; without any labelled toxic text
    no document is toxic.
    """
    sample = labelled_sample(docs, labels).toArrow().sort_by("doc_id")
    chain = fit_chain(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)
    weights = [w.astype(np.float32) for w in chain.weights]

    def score(part: pa.Array) -> pa.Array:
        scores = chain_scores(weights, part)
        return pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * scores.shape[1], scores.ravel())

    @F.arrow_udf(ArrayType(DoubleType()))
    def chained(column: pa.Array) -> pa.Array:
        return sliced(column, score)

    names = [*(f"kind_{k + 1}" for k in range(KINDS)), "toxicity"]
    return (docs.select("doc_id", chained("text").alias("scores"))
            .select("doc_id", *[F.col("scores")[i].alias(n) for i, n in enumerate(names)])
            .withColumn("toxic", F.col("toxicity") > chain.toxic_score))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
