import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickcast.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_word_ids_equal_the_tokenizer(path):
    whole, ids = Tokenizer.from_file(path), packing.TokenIds(path)
    for text in ["Hello, WORLD... it's 12,5 o'clock!!", "naïve café ÀÉ́ éa. ñ,", "a\x1cb c\x85d　e", "ΟΔΟΣ ΑΣ. İx",
                 "<|endoftext|> x<|ENDOFTEXT|>", "日本語 テキスト。 ß ẞ", "  \n ", "don'T we'LL 'tis x's."]:
        want = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert ids.of_text(text) == want, text


def test_pieces_and_sequences(spark, odd_documents, path):
    rows = packing.packed(packing.pieces(odd_documents, path)).collect()
    places, whole = defaultdict(list), Tokenizer.from_file(path)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    text = next(r.text for r in odd_documents.collect() if r.doc_id == 8)
    ids = np.array(whole.encode(text, add_special_tokens=False).ids + [0], "<u4")
    parts = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.piece)
    assert [r.start for r in parts] == list(range(0, len(ids), 2048))
    assert [r.ids_crc32 for r in parts] == [zlib.crc32(ids[r.start:r.start + 2048].tobytes()) for r in parts]
    assert sum(r.length == 1 for r in rows) == 3  # null, empty and blank texts
    assert packing.packed(packing.pieces(odd_documents.limit(0), path)).count() == 0


def test_few_sequences():
    sizes = np.random.default_rng(1).integers(1, 2000, 5000)
    bins, offsets = packing.sum_of_squares_bins(sizes, 2048)
    used = np.bincount(bins, sizes)
    assert used.max() <= 2048
    assert len(used) <= 1.02 * sizes.sum() / 2048 + 1
