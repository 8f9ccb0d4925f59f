"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank has a property that makes a second way to the same result: the
encoding of a prefix, cut at any of its token borders, is the encoding of the shorter prefix. So one
number a prefix, its last token, describes everything. It is the only token that ends there and may
follow the last token of the prefix before it. Tokens ending at a place come from an automaton over
the reversed vocabulary; whether one token may follow another is tested on their merges alone. The
last tokens, followed back from the end, are the text's ids. The time is linear in the text, however
long a word without blanks is.

Vocabularies are `tokenizers` JSON files of BPE models. Their own normaliser and splitting rules are
applied to each distinct stretch between blanks; the ids of these stretches are kept while a Python
worker lives, since words repeat far more often than not.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import as_bytes, map_texts

#: Stretches whose ids a worker keeps; beyond it the store starts afresh, so its memory is bounded.
KEPT_STRETCHES = 700_000


class PrefixEncoder:
    """Encodes one word, given as a list of symbols, by a BPE vocabulary and its merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        #: Of a merged token: its rank, left part and right part.
        self.made = {vocab[a + b]: (rank, vocab[a], vocab[b]) for rank, (a, b) in enumerate(merges)}
        self.rank = {(left, right): rank for rank, left, right in self.made.values()}
        self.follows: dict[tuple[int, int], bool] = {}
        symbols = {t for t in vocab.values() if t not in self.made}
        names = {i: s for s, i in vocab.items()}
        spelled: dict[int, tuple[int, ...]] = {i: (i,) for i in symbols}
        self.steps: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, tuple[int, int]] = {}
        states = 0
        for token in [*symbols, *self.made]:
            if token in self.made:
                _, left, right = self.made[token]
                if left not in spelled or right not in spelled or not self._joins(left, right, whole=True):
                    continue  # merging never makes this token
                spelled[token] = spelled[left] + spelled[right]
            state = 0
            for symbol in reversed(spelled[token]):
                key = (state, symbol)
                if key not in self.steps:
                    states += 1
                    self.steps[key] = states
                state = self.steps[key]
            self.token_at[state] = (token, len(spelled[token]))
        self.names = names

    def _joins(self, a: int, b: int, whole: bool = False) -> bool:
        """Whether merging the text of `a` then `b` never merges across their border.

        Undoes the merges inside both tokens, latest first. At each moment the parts that touch at
        the border would have merged if their pair ranks before the merges that used them up.
        `whole` leaves out the pair of the two whole tokens.
        """
        end_a = end_b = len(self.rank) + 1
        while True:
            pair = self.rank.get((a, b))
            if pair is not None and not whole and pair < end_a and pair <= end_b:
                return False
            whole = False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                end_a, a = made_a[0], made_a[2]
            else:
                end_b, b = made_b[0], made_b[1]

    def may_follow(self, a: int, b: int) -> bool:
        known = self.follows.get((a, b))
        if known is None:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            known = self.follows[a, b] = self._joins(a, b)
        return known

    def encode(self, symbols: list[int]) -> list[int]:
        """Ids of one word. `last` holds, for each prefix, its last token and that token's length."""
        last: list[tuple[int, int]] = [(-1, 0)]
        steps, token_at = self.steps, self.token_at
        for end in range(1, len(symbols) + 1):
            state, back, found = 0, end, None
            while back:
                back -= 1
                state = steps.get((state, symbols[back]))
                if state is None:
                    break
                token = token_at.get(state)
                if token is not None and (back == 0 or self.may_follow(last[back][0], token[0])):
                    found = token
                    break
            if found is None:
                raise ValueError("the vocabulary lacks a symbol of this text")
            last.append(found)
        ids, end = [], len(symbols)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]


class TextEncoder:
    """Ids of whole texts by a `tokenizers` JSON document, without its special tokens around them."""

    def __init__(self, document: str):
        from tokenizers import Tokenizer

        described = json.loads(document)
        model = described["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only plain BPE vocabularies are supported")
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.words = PrefixEncoder(model["vocab"], pairs)
        self.ending = model.get("end_of_word_suffix") or ""
        self.rules = Tokenizer.from_str(document)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.kept: dict[bytes, bytes] = {}
        self.kept_words: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        """Ids of one word as the rules cut it; many stretches differ in punctuation and capitals only."""
        ids = self.kept_words.get(word)
        if ids is None:
            vocab = self.words.vocab
            ids = self.words.encode([*map(vocab.__getitem__, word[:-1]), vocab[word[-1] + self.ending]])
            if len(word) <= 64:
                if len(self.kept_words) >= KEPT_STRETCHES // 2:
                    self.kept_words.clear()
                self.kept_words[word] = ids
        return ids

    def _stretch(self, stretch: bytes) -> bytes:
        text = stretch.decode("utf-8")
        ids: list[int] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normal = self.rules.normalizer.normalize_str(part) if self.rules.normalizer else part
                for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self._word(word)
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as 32-bit integers. Its rules must drop blanks and never look across them."""
        kept, out = self.kept, []
        for stretch in text.split():
            ids = kept.get(stretch)
            if ids is None:
                ids = self._stretch(stretch)
                if len(stretch) <= 64:
                    if len(kept) >= KEPT_STRETCHES:
                        kept.clear()
                    kept[stretch] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(document: str) -> TextEncoder:
    return TextEncoder(document)


@lru_cache(maxsize=2)
def _names(document: str) -> pa.Array:
    described = json.loads(document)
    names = {i: s for s, i in described["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in described["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def read_vocabulary(path: str) -> str:
    """The JSON document of a vocabulary: a file of fixed size on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`df` with `ids` (array of int) in place of the column `text`; a null or empty text has none.

    `vocabulary` is the path of a BPE vocabulary whose rules drop blanks. A column named like `ids`
    is replaced. Every other column passes through, null or not, and repeated rows stay.
    """
    document = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    others = [c for c in df.columns if c not in (text, ids)]

    def run(batch: pa.RecordBatch) -> list:
        encoder = _encoder(document.value)
        found = [encoder.encode(t) for t in as_bytes(batch.column(text))]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        flat = pa.array(np.frombuffer(b"".join(found), "<i4"))
        return [*(batch.column(c) for c in others), pa.ListArray.from_arrays(pa.array(ends), flat)]

    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others), f"`{ids}` array<int>"])
    return map_texts(df.select(*others, text), text, schema, run)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`df` with one more column `text`: the tokens of `ids`, special ones included, joined by a space.

    This is how a vocabulary without a decoder of its own decodes; one that names a decoder is refused.
    Ids the vocabulary lacks are skipped. No ids or null give an empty text.
    """
    content = read_vocabulary(vocabulary)
    if json.loads(content).get("decoder"):
        raise ValueError("this vocabulary names a decoder")
    document = df.sparkSession.sparkContext.broadcast(content)

    def run(batches):
        for batch in batches:
            names = _names(document.value)
            column = batch.column(ids)
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            start = 0
            while start < len(counts):
                stop = start + max(1, int(np.searchsorted(np.cumsum(counts[start:]), 1 << 20, "right")))
                part = column.slice(start, stop - start)
                ends = np.cumsum([0, *counts[start:stop]], dtype=np.int32)
                flat = part.flatten()
                known = flat.to_numpy()
                tokens = names.take(pa.array(np.where((known >= 0) & (known < len(names)), known, 0)))
                unknown = (known < 0) | (known >= len(names)) | tokens.is_null().to_numpy(zero_copy_only=False)
                if unknown.any():
                    ends = np.concatenate([[0], np.cumsum(~unknown)]).astype(np.int32)[ends]
                    tokens = tokens.filter(pa.array(~unknown))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), " ")
                rest = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [*(rest.column(c) for c in others), texts], [*others, text]
                )
                start = stop

    others = [c for c in df.columns if c != text]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others), f"`{text}` string"])
    return df.select(*others).mapInArrow(run, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 in hex of the ids in decimal, joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
