"""Packing tokenised documents into sequences of a fixed length by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces and a rest. Every
piece then goes where the squared counts of open sequences with each remaining
gap become smallest, which keeps gaps of all sizes in stock and few of each.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickcast.llm.tables import read_table, stored
from clickcast.llm.words import row_slices

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END = b"\0\0\0\0"       # id 0 closes each document
GROUP_PIECES = 20_000   # pieces that one task packs together, on average
CACHED_WORDS = 600_000  # whose ids a task remembers

#: Characters that Python splits at and the tokenizer doesn't, one whose lower case depends on its
#: neighbours, and the first characters of special tokens. Texts with any are tokenised as a whole.
_WHOLE = re.compile("[\x1c-\x1fΣİ]|<\\|")

#: The vocabulary writes bytes that aren't visible Latin-1 characters as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class TokenIds(dict):
    """Token ids of words as little-endian 32-bit values; the tokenizer never joins words across white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encoded_letters(self, word: str) -> bytes:
        """The same for one word of lower-case letters, which needs neither the normaliser nor the splitter."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(word)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha():
            ids = self.encoded_letters(word)
        elif word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _WHOLE.search(text):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's pieces of at most ``length`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids = TokenIds(tokenizer_path)
        for batch in batches:
            rows, at = [], 0
            for texts in row_slices(batch["text"]):
                for doc_id, text in zip(batch["doc_id"].slice(at, len(texts)).to_pylist(), texts.to_pylist()):
                    tokens = ids.of_text(text) + END
                    for start in range(0, len(tokens), 4 * length):
                        part = tokens[start:start + 4 * length]
                        rows.append((doc_id, start // 4 // length, start // 4, len(part) // 4, zlib.crc32(part)))
                at += len(texts)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, taken largest first.

    An item of size s may open a bin or go where a gap g >= s is left. Each
    choice changes the counts n of two gaps; the one with the smallest sum of
    n(g)**2 wins, where filled bins no longer count. Of equal choices the
    smallest gap wins.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    count, open_bins, made = np.zeros(capacity + 1, np.int64), [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        left = count[:capacity + 1 - size]        # gaps that remain after placing it in gaps from size on
        cost = 2 * (left - count[size:]) + 2
        cost[0] -= 1                              # a filled bin adds nothing
        cost[count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(np.argmin(cost))
        if not count[gap]:
            gap, target, used = capacity, made, 0
            made += 1
        else:
            target, used = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = target, used
        if gap > size:
            open_bins[gap - size].append((target, used + size))
            count[gap - size] += 1
    return bins, offsets


def packed(parts: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``: no sequence holds more than ``length`` tokens, none has gaps."""
    parts = stored(parts.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(parts.count() / GROUP_PIECES))
    grouped = parts.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        bins, offsets = sum_of_squares_bins(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=rows["_group"] * (1 << 32) + bins, offset=offsets).drop(columns=["_row", "_group"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema if f.name != "_row")
    return grouped.groupBy("_group").applyInPandas(pack, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences; the tokenizer's folder defaults to the variable TOKENIZER_DIR."""
    return packed_texts(read_table(spark, folder, "documents"), tokenizer_dir)


def packed_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences; a null text is empty and takes one token."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(pieces(docs, os.path.join(folder, TOKENIZER_FILE)))
