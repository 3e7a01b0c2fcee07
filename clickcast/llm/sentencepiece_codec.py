"""Encoding and decoding text with a SentencePiece vocabulary as a weighted finite-state transducer.

Three machines are compiled from the model file: a normaliser that turns spaces
into marks and sets one before the text, a transducer that reads characters and
writes pieces, with bytes for characters the vocabulary lacks, and an acceptor
of piece pairs. It gives a pair the weight 0 if merging its characters ends with
just these pieces, else infinity. The encoding is the shortest path through the
composition of all three with a text in the tropical semiring, where weights
add up along a path and the smallest sum wins. In a byte-pair vocabulary a
sequence of pieces is what merging yields exactly if each neighbouring pair is,
so one path has a finite weight: the model's own encoding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import sentencepiece_model_pb2

from clickcast.llm.tables import read_table
from clickcast.llm.words import byte_kinds, row_slices, span_hashes, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"         # stands for a space inside pieces
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1000        # of ids that are decoded at once
CACHED_STRETCHES = 250_000
CACHED_PAIRS = 200_000

NEVER = float("inf")

_CODES = byte_kinds()[1]


class PieceTransducer(dict):
    """The compiled machines; as a dictionary it remembers the ids of stretches of text as 32-bit values."""

    def __init__(self, path: str):
        spec = read_model(path)
        rules, kinds = spec.normalizer_spec, spec.SentencePiece
        self.text_of = [piece.piece if piece.type == kinds.NORMAL else "" for piece in spec.pieces]
        self.id_of = {piece: i for i, piece in enumerate(self.text_of) if piece}
        self.byte_ids = {int(piece.piece[1:-1], 16): i for i, piece in enumerate(spec.pieces) if piece.type == kinds.BYTE}
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or spec.trainer_spec.model_type != spec.trainer_spec.BPE or len(self.byte_ids) < 256 or self.text_of[0]
                or any("\n" in p or SPACE in p.lstrip(SPACE) or not self.id_of.keys() >= set(p) for p in self.id_of)):
            raise ValueError("only byte-pair models that keep all characters and don't join words are supported")
        #: Pieces of two and more characters by the order in which they merge.
        self.order = {p: -spec.pieces[i].score for p, i in self.id_of.items() if len(p) > 1}
        self.longest = max(map(len, self.id_of))
        #: A state's arcs: the next state by character, and under "" the longest piece read so far.
        self.start: dict = {"": 0}
        self.shorter = [0] * len(self.text_of)  # the longest piece that a piece begins with
        for piece in sorted(self.id_of, key=len):
            state = self.start
            for character in piece:
                longest = state[""]
                state = state.setdefault(character, {"": longest})
            self.shorter[self.id_of[piece]], state[""] = longest, self.id_of[piece]
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[int, bool] = {}

    def parts(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that merge into this one at last; none if merging its characters ends otherwise."""
        known = self.halves.get(piece, ())
        if known == ():
            parts, known = list(self.text_of[piece]), None
            while len(parts) > 1:
                options = [self.order.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                if (best := min(options)) == NEVER:
                    break
                at = options.index(best)
                if len(parts) == 2:
                    known = self.id_of[parts[0]], self.id_of[parts[1]]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = known
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces ends with just these pieces."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        allowed = self.pairs[left * len(self.text_of) + right] = self.stay_apart(left, right)
        return allowed

    def stay_apart(self, left: int, right: int) -> bool:
        """Undoes the merges inside both pieces, latest first; the symbols that then meet must not merge before."""
        text_of, order, limit = self.text_of, self.order, NEVER
        if len(text_of[right]) > 1 and not self.parts(right):
            return False
        while left:
            if order.get(text_of[left] + text_of[right], NEVER) < limit:
                return False
            before = order[text_of[left]] if len(text_of[left]) > 1 else -1
            after = order[text_of[right]] if len(text_of[right]) > 1 else -1
            if before == after == -1:
                break
            if before > after:
                limit, left = before, self.parts(left)[1]
            else:  # of equal merges the left one comes first
                limit, right = after + 1, self.parts(right)[0]
        return True

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the path of weight 0 through the composition with a normalised text.

        States are composed as the search reaches them, longest pieces first.
        A place from which no path leads on is left for good: only one piece
        can end there.
        """
        start, pairs, shorter, text_of = self.start, self.pairs, self.shorter, self.text_of
        size, length, at, piece = len(text_of), len(text), 0, -1
        ids, dead = [0], set()
        while at < length:
            if piece < 0:  # arrived at a new place
                state = start
                for character in text[at:at + self.longest]:
                    following = state.get(character)
                    if following is None:
                        break
                    state = following
                piece = state[""]
                if not piece:  # a character that the vocabulary lacks; no piece reaches across it
                    ids += [self.byte_ids[b] for b in text[at].encode()] + [0]
                    at, piece = at + 1, -1
                    continue
            last = ids[-1]
            while piece:
                if at + len(text_of[piece]) not in dead:
                    allowed = pairs.get(last * size + piece)
                    if self.may_follow(last, piece) if allowed is None else allowed:
                        break
                piece = shorter[piece]
            if piece:
                ids.append(piece)
                at += len(text_of[piece])
                piece = -1
            else:
                dead.add(at)
                piece = ids.pop()
                at -= len(text_of[piece])
                piece = shorter[piece]
        return [i for i in ids if i]

    def __missing__(self, stretch: bytes) -> bytes:
        if len(self) >= CACHED_STRETCHES:
            self.clear()
        ids = None
        if stretch[-1] in b".,!" and len(stretch) > 2:  # the path of the word before leads on if the pair is allowed
            word, mark = self[stretch[:-1]], self.id_of.get(chr(stretch[-1]), 0)
            last = int.from_bytes(word[-4:], "little")
            if mark and self.text_of[last] and self.may_follow(last, mark):
                ids = word + mark.to_bytes(4, "little")
        ids = self[stretch] = ids or array("i", self.shortest_path(stretch.decode().replace(" ", SPACE))).tobytes()
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none.

        Pieces never reach into the spaces before a word nor across a line
        break, so texts are encoded in stretches, each distinct one once.
        """
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, rows = text_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        line, space = data == 10, data == 32
        begins = line | space
        begins[1:] &= ~(space[1:] & space[:-1])
        begins[1:] |= line[:-1]
        begins[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        _, example, which = np.unique(span_hashes(data, _CODES, starts, ends)[0], return_index=True, return_inverse=True)
        raw = data.tobytes()
        known = [self[raw[a:b]] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        size = np.array([len(k) for k in known]) // 4
        count = size[which]
        to = np.concatenate([[0], np.cumsum(count)])
        ids = np.frombuffer(b"".join(known), np.int32)
        source = np.repeat((np.cumsum(size) - size)[which] - to[:-1], count) + np.arange(to[-1])
        return pa.ListArray.from_arrays(to[np.searchsorted(starts, rows)].astype(np.int32), ids[source])


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    spec = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        spec.ParseFromString(file.read())
    return spec


def piece_bytes(path: str) -> pa.Array:
    """What each piece writes when it is read backwards, then the same for pieces that begin a text."""
    spec = read_model(path)
    kinds = spec.SentencePiece
    written = [piece.piece.replace(SPACE, " ").encode() if piece.type == kinds.NORMAL else
               bytes([int(piece.piece[1:-1], 16)]) if piece.type == kinds.BYTE else b"" for piece in spec.pieces]
    return pa.array(written + [w.removeprefix(b" ") for w in written], pa.large_binary())


def decode_ids(written: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text that each sequence of ids stands for; bytes that aren't UTF-8 become U+FFFD."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    pieces = ids.flatten().to_numpy().copy()
    pieces[ends[:-1][sizes > 0]] += len(written) // 2
    texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, written.take(pa.array(pieces))),
                           pa.scalar(b"", pa.large_binary()))
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def encoded(text: Column, model_path: str) -> Column:
    """The ids of each text, as the model's own library gives them; null and empty texts have none."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = PieceTransducer(model_path)
        for texts in columns:
            yield pa.concat_arrays([machine.encode(part) for part in row_slices(texts, SLICE_BYTES)])

    return encode(text.cast("string"))


def decoded(ids: Column, model_path: str) -> Column:
    """The text of each sequence of ids; null counts as empty."""

    @F.arrow_udf(StringType())
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        written = piece_bytes(model_path)
        for rows in columns:
            parts = [decode_ids(written, rows.slice(at, SLICE_ROWS)) for at in range(0, max(1, len(rows)), SLICE_ROWS)]
            yield pa.concat_arrays(parts)

    return decode(ids)


def encoded_and_restored(text: Column, model_path: str) -> Column:
    """A struct of each text's ids and whether decoding them gives the text again; null counts as empty.

    Both ways in one pass over the texts: a task needs one Python worker, and ids don't travel back to it.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine, written = PieceTransducer(model_path), piece_bytes(model_path)
        for texts in columns:
            parts = []
            for part in row_slices(texts, SLICE_BYTES):
                ids = machine.encode(part)
                same = pc.equal(decode_ids(written, ids), part.cast(pa.string()).fill_null(""))
                parts.append(pa.StructArray.from_arrays([ids, same], ["ids", "restored"]))
            yield pa.concat_arrays(parts)

    return both(text.cast("string"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text exactly.

    The tokenizer's folder defaults to the variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encoded_and_restored(F.col("text"), path).alias("coded")
    return (read_table(spark, folder, "documents").select("doc_id", coded)
            .select("doc_id", F.size("coded.ids").cast("long").alias("n_ids"), "coded.ids", "coded.restored"))
