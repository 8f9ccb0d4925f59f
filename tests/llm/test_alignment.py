"""Token alignment against plain loops over the tokens of both libraries."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm import alignment
from starforge.llm.alignment import Rows, align_tokens, product, rate_links, transposed
from starforge.llm.bpe import read_vocabulary
from starforge.llm.subwords import byte_tokens, piece_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for these tests; U+2581 is read back as a space, so that text counts as having no tokens.
TEXTS = [
    "", None, "the tokenizers disagree", "the  tokenizers\n\ndisagree, here.", " ", "a▁b", "é ü 漢字 🙂🙂", "<|endoftext|> <s>x</s>",
    "the tokenizers disagree", "unbelievable antidisestablishmentarianism " * 40, "x\x00\ty\r\n", "0123456789" * 30,
]


def _ends(ids, tokens):
    return np.cumsum([len(tokens[i]) for i in ids]).tolist()


def _expected():
    library, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    with open(PIECES, "rb") as f:
        spelled = byte_tokens(read_vocabulary(BYTES)), piece_tokens(f.read())
    found = []
    for text in TEXTS:
        a, b = ([], []) if not text else (library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text))
        if any(b"".join(s[i] for i in ids) != f" {text}".encode() for ids, s in zip((a, b), spelled)):
            a, b = [], []
        ends = [_ends(ids, s) for ids, s in zip((a, b), spelled)]
        links = [(i, j) for i, x in zip(a, ends[0]) for j, y in zip(b, ends[1]) if x == y]
        starts = [[0, *e[:-1]] for e in ends]
        overlaps = sum(s < y and t < x for s, x in zip(starts[0], ends[0]) for t, y in zip(starts[1], ends[1]))
        groups, last = [], 0
        for border in sorted(set(ends[0]) & set(ends[1])):
            parts = [",".join(str(i) for i, e in zip(ids, es) if last < e <= border) for ids, es in zip((a, b), ends)]
            groups.append("|".join(parts))
            last = border
        found.append((len(a), len(b), links, overlaps, ";".join(groups)))
    counts = Counter(link for f in found for link in f[2])
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (n_a, n_b, len(links), len(links), overlaps, groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for n_a, n_b, links, overlaps, groups in found
    ]


@pytest.mark.parametrize("frequent, stretch", [(1 << 18, 1 << 20), (3, 20)])
def test_alignment_equals_plain_loops(spark, monkeypatch, frequent, stretch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "STRETCH_BYTES", stretch)
    rows = [(i, t, "own", 1) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pair string, n_a int")
    got = {r.doc_id: r for r in rate_links(align_tokens(df, BYTES, PIECES), PIECES).collect()}
    assert len(got) == len(TEXTS)
    for i, want in enumerate(_expected()):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_overlaps, r.groups, r.n_best, r.count_sum) == want, TEXTS[i]
        assert r.pair == "own"


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "the same"), (None, "the same")], "doc_id long, text string")
    assert [r.count_sum for r in rate_links(align_tokens(df, BYTES, PIECES), PIECES).collect()] == [4, 4]
    assert rate_links(align_tokens(df.limit(0), BYTES, PIECES), PIECES).count() == 0


def test_product_of_sparse_matrices_equals_the_dense_one():
    rng = np.random.default_rng(5)
    for _ in range(20):
        a, b = (rng.random((rng.integers(1, 9), 7)) < 0.4 for _ in range(2))
        left, right = (Rows(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (a, b))
        rows, columns, values = product(left, transposed(right, 7))
        dense = np.zeros((len(a), len(b)), int)
        dense[rows, columns] = values
        assert (dense == a.astype(int) @ b.T.astype(int)).all()
