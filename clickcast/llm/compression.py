"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Ordinary prose shrinks by a factor that depends mostly on its length. Text that
shrinks much more repeats itself; text that hardly shrinks is random. Both
the whole text and each chunk of fixed size must stay within limits; the last
chunk ends with the text, so no part of a long text goes unchecked.

The limits of whole texts are learned: a curve follows the ratios of texts
labelled good over their length, and quantiles of the distances from it say how
far a text may be off. Scripts of one, two and three bytes a character have
curves of their own. Wide fixed limits hold for chunks, for scripts with few
labelled texts and for lengths that no labelled text has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from clickcast.llm.linear import row_sums
from clickcast.llm.tables import read_table, stored
from clickcast.llm.words import WHITE_SPACE, byte_kinds, hashed_words, sliced, text_bytes, windows

#: (bytes from which the limits hold, lowest ratio, highest ratio for one byte a character) of whole texts.
RATIO_LIMITS = ((0, 0.0, 2.6), (256, 1.1, 2.6), (1024, 1.35, 2.8), (4096, 1.5, 3.2), (16384, 1.6, 4.0))
CHUNK_BYTES = 4096
CHUNK_LIMITS = (1.45, 3.2)
LEVEL = 3
BAND_TEXTS = 150             # good texts of similar length, at least, that set the limits around that length
BAND_GROUPS = 60             # groups of similar length in each script, at most
ACCURACY = 100_000           # quantiles are off by less than one in so many texts
OUTLIERS = 0.002             # share of them, on either side, that doesn't count
SLACK = 1.3                  # limits lie so many times as far from the curve as the other good texts
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORDS = byte_kinds()
_SPACE = WHITE_SPACE.decode()
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = StructType()
for _name in _COUNTS:
    _RESULT.add(_name, LongType())
_RESULT.add("base_failed", BooleanType()).add("ratio", DoubleType()).add("kept", BooleanType())
# What the limits of a whole text depend on, and whether its chunks lie within theirs.
_MEASURED = StructType([*_RESULT]).add("size", LongType()).add("width", LongType()).add("chunks_within", BooleanType())


class Band(NamedTuple):
    """Expected ratio over the binary logarithm of a text's bytes, and how far below and above it good texts lie."""

    shortest: float
    longest: float
    curve: np.ndarray
    lengths: np.ndarray
    below: np.ndarray
    above: np.ndarray


Bands = dict[int, Band]  # by bytes a character


def ratio_limits(size: int, width: int, bands: Bands) -> tuple[float, float]:
    """Lowest and highest ratio of a text of ``size`` bytes with about ``width`` bytes a character."""
    band, length = bands.get(width), np.log2(max(size, 1))
    if band and band.shortest <= length <= band.longest:
        expected = np.polyval(band.curve, length)
        return (expected + np.interp(length, band.lengths, band.below),
                expected + np.interp(length, band.lengths, band.above))
    low, high = next(limits[1:] for limits in reversed(RATIO_LIMITS) if size >= limits[0])
    return low, high * width


def repeated_words(windows_of_row: np.ndarray) -> int:
    """Words in those three-word windows that a row has twice or more."""
    if len(windows_of_row) < 2:
        return 0
    _, at, count = np.unique(windows_of_row, return_inverse=True, return_counts=True)
    inside = np.zeros(len(windows_of_row) + 2, bool)
    for k in range(3):
        inside[k:k + len(at)] |= count[at] > 1
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def text_within(size: int, width: int, ratio: float, bands: Bands) -> bool:
    """Whether the ratio of a whole text lies within its limits."""
    low, high = ratio_limits(size, width, bands)
    return bool(low <= ratio <= high)


def chunks_within(data: bytes, compressor: zstandard.ZstdCompressor, width: int) -> bool:
    """Whether the ratio of every chunk lies within the limits of chunks."""
    last = len(data) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    return all(
        CHUNK_LIMITS[0] <= CHUNK_BYTES / len(compressor.compress(data[at:at + CHUNK_BYTES])) <= CHUNK_LIMITS[1] * width
        for at in starts)


def compression_verdict(data: bytes, compressor: zstandard.ZstdCompressor, width: int = 1,
                        bands: Bands | None = None) -> tuple[float, bool]:
    """The whole text's ratio, and whether it and every chunk lie within their limits."""
    ratio = len(data) / len(compressor.compress(data))
    return ratio, text_within(len(data), width, ratio, bands or {}) and chunks_within(data, compressor, width)


def _measured(texts: pa.Array, bands: Bands) -> pa.Array:
    data, rows = text_bytes(texts)
    words, first = hashed_words(texts, _WORDS)
    runs, at = windows(words, first, 3, short_rows=False)
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    char = np.ones(256, np.int64)
    char[list(WHITE_SPACE)] = 0
    char[0x80:0xC0] = 0  # bytes that continue a character
    n_words = np.diff(first)
    repeats = np.array([repeated_words(runs[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64)
    lines = np.array([repeated_lines(t) if t else 0 for t in texts.to_pylist()], np.int64)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    compressor, raw = zstandard.ZstdCompressor(level=LEVEL), data.tobytes()
    chars = row_sums((data & 0xC0) != 0x80, rows)
    widths = np.rint(np.diff(rows) / np.maximum(chars, 1)).astype(int).clip(1)
    sizes = np.diff(rows).astype(np.int64)
    parts = [(raw[a:b], width) for a, b, width in zip(rows[:-1], rows[1:], widths.tolist())]
    ratios = [len(part) / len(compressor.compress(part)) for part, _ in parts]
    chunks = np.array([chunks_within(part, compressor, width) for part, width in parts], bool)
    within = [text_within(len(part), width, ratio, bands) for (part, width), ratio in zip(parts, ratios)]
    counts = [n_words, row_sums(char[data], rows).astype(np.int64), row_sums(symbol[data], rows).astype(np.int64),
              lines, repeats]
    return pa.StructArray.from_arrays([*map(pa.array, counts), pa.array(failed), pa.array(ratios, pa.float64()),
                                       pa.array(~failed & chunks & np.array(within, bool)), pa.array(sizes),
                                       pa.array(widths.astype(np.int64)), pa.array(chunks)], _MEASURED.names)


def text_rules(text: Column, bands: Bands | None = None) -> Column:
    """A struct of all counts, the compression ratio, both verdicts and what they rest on.

    A null text counts as empty and fails. Without ``bands`` the wide limits hold for all texts.
    """
    @F.arrow_udf(_MEASURED)
    def rules(texts: pa.Array) -> pa.Array:
        return sliced(texts, lambda part: _measured(part, bands or {}))

    return rules(text)


def measured_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of :func:`text_rules` under the wide limits, written once; each text is read once."""
    return stored(docs.select("doc_id", text_rules(F.col("text")).alias("rules")).select("doc_id", "rules.*"), "measured-texts")


def learned_bands(docs: DataFrame, labels: DataFrame) -> Bands:
    """Bands from all documents with ``labels.quality`` 1 that pass the rules on words and the wide limits."""
    return bands_of(measured_texts(docs), labels)


def bands_of(measured: DataFrame, labels: DataFrame) -> Bands:
    """Bands from the measured texts with ``labels.quality`` 1 that were kept; only their measures meet the labels.

    Only sums and quantiles reach the driver: the curve of each script, and of up to BAND_GROUPS groups of similar length.
    """
    good = stored(measured.where("kept").select("doc_id", "size", "width", "ratio")
                  .join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
                  .selectExpr("CAST(width AS INT) AS width", "log2(size) AS x", "ratio AS y"), "ratios")
    shares = [k / BAND_GROUPS for k in range(1, BAND_GROUPS)]
    scripts = good.groupBy("width").agg(
        F.count("*").alias("n"), F.min("x").alias("shortest"), F.max("x").alias("longest"),
        F.percentile_approx("x", shares, ACCURACY).alias("ends"),
        F.array(*[F.avg(F.col("x") ** k) for k in range(5)]).alias("powers"),
        F.array(*[F.avg(F.col("x") ** k * F.col("y")) for k in range(3)]).alias("products")
    ).where(F.col("n") >= BAND_TEXTS).where("shortest < longest").collect()
    if not scripts:
        return {}
    curves, ends = {}, []
    for of in scripts:
        moments = np.array([of["powers"][k:k + 3] for k in range(3)])
        curves[of["width"]] = np.linalg.lstsq(moments, np.array(of["products"]))[0][::-1]
        groups = min(of["n"] // BAND_TEXTS, BAND_GROUPS)
        ends.append((of["width"], [of["ends"][k * BAND_GROUPS // groups - 1] for k in range(1, groups)],
                     curves[of["width"]].tolist()))
    limits = measured.sparkSession.createDataFrame(ends, "width int, ends array<double>, curve array<double>")
    off = F.col("y") - ((F.col("curve")[0] * F.col("x") + F.col("curve")[1]) * F.col("x") + F.col("curve")[2])
    found = (good.join(F.broadcast(limits), "width")
             .groupBy("width", F.size(F.filter("ends", lambda end: end < F.col("x"))).alias("part"))
             .agg(F.avg("x").alias("length"), F.percentile_approx(off, [OUTLIERS, 1 - OUTLIERS], ACCURACY).alias("off"))
             .orderBy("width", "part").collect())
    bands = {}
    for of in scripts:
        mine = [r for r in found if r["width"] == of["width"]]
        below, above = SLACK * np.array([r["off"] for r in mine]).T
        bands[of["width"]] = Band(of["shortest"], of["longest"], curves[of["width"]],
                                  np.array([r["length"] for r in mine]), below, above)
    return bands


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and verdicts of every document, within limits learned from the labelled ones."""
    measured = measured_texts(read_table(spark, folder, "documents"))
    bands = bands_of(measured, read_table(spark, folder, "labels"))

    @F.arrow_udf(BooleanType())
    def within(sizes: pa.Array, widths: pa.Array, ratios: pa.Array) -> pa.Array:
        return pa.array([text_within(*of, bands) for of in zip(*(x.to_pylist() for x in (sizes, widths, ratios)))], pa.bool_())

    kept = ~F.col("base_failed") & F.col("chunks_within") & within("size", "width", "ratio")
    return measured.withColumn("kept", kept).select("doc_id", *_RESULT.names)


def documents_within_rules(docs: DataFrame, bands: Bands | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules."""
    return docs.where(text_rules(F.col("text"), bands)["kept"])
