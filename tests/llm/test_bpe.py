"""Encoding by dynamic programming against the tokenizers library, and packing of its ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm import packing
from starforge.llm.bpe import TextEncoder, decode_ids, encode_texts, read_vocabulary
from starforge.llm.packing import fill_bins, pack, token_pieces
from starforge.llm.subwords import encode_bytes

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for these tests: blanks of all kinds, special tokens, case rules, long words, emoji.
ODD = [
    "", "  ", " a", "a ", "a  b", "a   b", "a \n b", "\n x\t y", "it's DON'T", "İ ΣΑΣ ſ K", "é ́x",
    "x <|endoftext|>y <|startoftext|>", "a b 　 c \x1c \x85 q", "ab" * 3000, "１２ ½ 🙂🙂", "the\x00the", " " * 50,
]


def _texts():
    rng = random.Random(3)
    made = ["".join(rng.choice("abethin gersa'sé1!<|\n ") for _ in range(rng.randrange(80))) for _ in range(1500)]
    return ODD + made + ["".join(rng.choice("aab") for _ in range(rng.randrange(40))) for _ in range(500)]


def test_prefix_encoding_equals_the_library():
    encoder, library = TextEncoder(read_vocabulary(WORDS)), Tokenizer.from_file(WORDS)
    for text, want in zip(_texts(), library.encode_batch(_texts(), add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text.encode()), "<i4").tolist() == want.ids, text


@pytest.mark.parametrize("plain", [True, False])
def test_byte_level_encoding_equals_the_library(plain):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = plain
    texts = [*_texts(), " " * 700_000]  # the last one is too long for pattern matching
    got = encode_bytes(read_vocabulary(BYTES), texts, plain)
    for text, ids, want in zip(texts, got, library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids, text[:80]


def test_encode_and_decode_table(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, None, None), (1, ODD[1], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode_ids(encode_texts(df, WORDS), WORDS).collect()
    library = Tokenizer.from_file(WORDS)
    assert len(out) == len(rows)
    for r in out:
        want = library.encode("" if r.doc_id is None else ODD[r.doc_id], add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_texts(df.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("share", [100_000, 40])
def test_packing_keeps_every_token_once(spark, monkeypatch, share):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", share)
    texts = [*_texts()[:300], None]
    schema = "doc_id long, text string, offset int, item int, to string, ahead int"
    df = spark.createDataFrame([(i, t, 7, 8, "own", None) for i, t in enumerate(texts)], schema)
    rows = pack(token_pieces(df, BYTES, 64), 64).collect()
    assert {(r.item, r.to, r.ahead) for r in rows} == {(8, "own", None)}
    library = Tokenizer.from_file(BYTES)
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, zlib.crc32(r.ids), r.ids))
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        got = sorted(pieces[i])
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<i4").tobytes()
        assert b"".join(p[4] for p in got) == ids
        assert [p[0] for p in got] == list(range(len(got)))
        assert all(p[2] == 64 for p in got[1:])
    for spans in bins.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(bins) <= least * 1.05 + 2
    assert pack(token_pieces(df.limit(0), BYTES, 64), 64).count() == 0


def test_bins_are_never_overfull():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    bins, _ = fill_bins(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert len(set(bins)) <= lengths.sum() / 100 * 1.02
