"""Text quality as a logistic regression on hashed word n-grams.

The model learns from a bounded sample of labelled documents and scores any
number of texts as sparse dot products with its weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickcast.llm.linear import fit_logistic, probability, row_sums
from clickcast.llm.tables import crc_remainder, labelled_texts, read_table
from clickcast.llm.words import byte_kinds, hashed_words, row_slices, sliced, windows

TRAINING_ROWS = 12_000  # labelled documents a fit learns from, at most
FEATURES = 1 << 20
KEEP_SCORE = 0.3
HELD_OUT = 5            # a fifth of the documents, by CRC-32 of their id, never trains the model

_WORDS = byte_kinds(split_symbols=True, fold_case=True)
_REPEAT = np.uint64(1)  # stands for any word that repeats the one before it


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words and word pairs of each row, and the index of each row's first word.

    Each word has one entry for itself and one for the pair it begins (the
    last word of a row pairs with the row's end), so the array has two columns.
    Feature 0 is the bias and never stands for a word.
    """
    words, first = hashed_words(texts, _WORDS)
    if len(words):
        same = np.concatenate([[False], words[1:] == words[:-1]])
        same[first[:-1][first[:-1] < len(words)]] = False
        words = np.where(same, _REPEAT, words)
    ended = np.insert(words, first[1:], np.uint64(0))  # a row of n words has n pairs
    pairs, _ = windows(ended, first + np.arange(len(first)), 2, short_rows=False)
    return (np.stack([words, pairs], 1) % np.uint64(FEATURES - 1) + np.uint64(1)).astype(np.int64), first


def fit_quality(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of all features; a document's features share a length of 1, so long texts weigh no more."""
    rows = []
    for part in row_slices(texts):
        features, first = ngram_features(part)
        for a, b in zip(first[:-1], first[1:]):
            found, count = np.unique(features[a:b], return_counts=True)
            rows.append((np.append(found, 0), np.append(count / np.sqrt(max(1, 2 * (b - a))), 1.0)))
    return fit_logistic(rows, labels, FEATURES)


def quality_score(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the probability that a text is good, from 0 to 1; null and empty texts get the bias alone."""

    def score(texts: pa.Array) -> pa.Array:
        features, first = ngram_features(texts)
        total = row_sums(weights[features].sum(1), first) / np.sqrt(np.maximum(1, 2 * np.diff(first)))
        return pa.array(probability(total + weights[0]), pa.float64())

    @F.arrow_udf(DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        return sliced(texts, score)

    return quality


def trained_quality_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """The score learned from ``labels.quality`` of documents outside the held-out fifth."""
    sample = labelled_texts(docs, labels, F.col("quality"), crc_remainder("doc_id", HELD_OUT) != 0,
                            TRAINING_ROWS).toArrow().sort_by("doc_id")
    return quality_score(fit_quality(sample["text"].combine_chunks(), sample["label"].to_numpy()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    score = trained_quality_score(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", (crc_remainder("doc_id", HELD_OUT) == 0).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, all_docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the score, learned from ``all_docs``, accepts."""
    return docs.where(trained_quality_score(all_docs, labels)(F.col("text")) >= KEEP_SCORE)
