"""Words and word n-grams of whole text columns as 64-bit hashes.

Everything works on Arrow arrays at once, so a task spends a few nanoseconds
on each byte. Null texts count as empty and have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 2 << 20  # of text that is worked on at once; a longer text is worked on alone

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64


def byte_kinds(split_symbols: bool = False, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each byte its kind (0: white space) and its code; a word is a run of one kind.

    ``split_symbols`` sets letters, digits and symbols apart, so ``end!!`` is
    two words; bytes beyond ASCII count as letters. ``fold_case`` gives A-Z
    the codes of a-z.
    """
    kinds = np.ones(256, np.uint8)
    if split_symbols:
        kinds[:128] = 3
        kinds[[b for b in range(128) if chr(b).isalpha()]] = 1
        kinds[[b for b in range(128) if chr(b).isdigit()]] = 2
    kinds[list(WHITE_SPACE)] = 0
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return kinds, codes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits; no two values become equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, from 0 on."""
    tables = np.empty((2, size), np.uint64)
    tables[:] = [[_STEP], [pow(_STEP, -1, 1 << 64)]]
    tables[:, 0] = 1
    return tuple(np.cumprod(tables, axis=1, out=tables))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row begins (and the last ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(ends) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, rows: np.ndarray, kinds: np.ndarray,
               longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; with ``longest``, longer words are cut into stretches of so many bytes."""
    kind = kinds[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[rows[rows < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    is_word = kind[starts] > 0
    starts, ends = starts[is_word], ends[is_word]
    if longest:
        parts = -(-(ends - starts) // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * longest, np.repeat(ends, parts)
        ends = np.minimum(starts + longest, ends)
    return starts, ends


def span_hashes(data: np.ndarray, codes: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to each of the given ends."""
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up, out=total[1:])
    return [mixed((total[stop] - total[starts]) * down[starts]) for stop in ends]


def hashed_words(texts: pa.Array, table: tuple[np.ndarray, np.ndarray],
                 beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows in order, and the index of each row's first word (and one past the last).

    With ``beginnings`` the hashes have a column for the whole words and one
    for each given number of characters that words begin with.
    """
    data, rows = text_bytes(texts)
    if not len(data):
        return np.zeros((0, 1 + len(beginnings)) if beginnings else 0, np.uint64), np.zeros(len(rows), np.int64)
    starts, ends = word_spans(data, rows, table[0])
    at = np.searchsorted(starts, rows)
    if not beginnings:
        return span_hashes(data, table[1], starts, ends)[0], at
    chars = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
    nth = np.searchsorted(chars, starts)
    chars = np.append(chars, np.full(max(beginnings), len(data)))
    parts = span_hashes(data, table[1], starts, ends, *(np.minimum(chars[nth + b], ends) for b in beginnings))
    return np.stack(parts, 1), at


def windows(words: np.ndarray, first: np.ndarray, size: int,
            short_rows: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each row's first run (and one past the last).

    With ``short_rows`` a row of fewer words has one run: all its words.
    """
    count = np.diff(first)
    runs = np.maximum(count - size + 1, np.minimum(count, 1) if short_rows else 0)
    at = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    left = np.repeat(first[1:], runs) - start
    code = np.zeros(at[-1], np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        word = padded[start + k]
        if short_rows:
            word = np.where(left > k, word, np.uint64(0))
        code = mixed(code * _GOLDEN + word + np.uint64(1))
    return code, at


def sliced(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` on successive rows of about ``SLICE_BYTES`` at a time; it returns one value for each row."""
    return pa.concat_arrays([work(part) for part in row_slices(texts)])


def row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Successive rows of at most ``size`` bytes of text together, or one longer text."""
    rows, at = text_bytes(texts)[1], 0
    while at < len(texts) or not at:
        end = max(at + 1, int(np.searchsorted(rows, rows[at] + size, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end
