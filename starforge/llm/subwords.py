"""Token ids of whole texts by public byte-level BPE and sentencepiece vocabularies."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies split texts before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_tokens(document: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary given as a `tokenizers` JSON document, by id."""
    described = json.loads(document)
    byte_of = _byte_of_character()
    special = {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    names = {i: name for name, i in described["model"]["vocab"].items() if i not in special}
    tokens = {i: bytes(map(byte_of.__getitem__, name)) for i, name in names.items()} | special
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=2)
def byte_level_encoding(document: str):
    """A `tiktoken` encoding with the ids of a byte-level vocabulary given as a `tokenizers` JSON document.

    Only vocabularies whose ids rise in the order of their merges are supported; others raise.
    """
    import tiktoken

    described = json.loads(document)
    model, splits = described["model"], described.get("pre_tokenizer") or {}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or described.get("normalizer") or merged != sorted(merged):
        raise ValueError("only plain byte-level vocabularies with ids in the order of their merges are supported")
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {t: i for i, t in enumerate(byte_tokens(document)) if t and i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _backtracking_free(document: str, plain: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(document)
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = plain
    return tokenizer


def encode_bytes(document: str, texts: list[str], plain: bool = True) -> list[np.ndarray]:
    """Ids of each text; names of special tokens inside texts are ordinary text if `plain`, else those tokens."""
    allowed = set() if plain else "all"
    encoding = byte_level_encoding(document)
    found = []
    for text in texts:
        try:
            found.append(encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()))
        except ValueError:  # a run of hundreds of thousands of blanks is too long for its pattern matching
            ids = _backtracking_free(document, plain).encode(text, add_special_tokens=False).ids
            found.append(np.array(ids, np.uint32))
    return found


@lru_cache(maxsize=2)
def piece_model(content: bytes):
    """The model of a `sentencepiece` file, given as its bytes."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


@lru_cache(maxsize=2)
def piece_tokens(content: bytes) -> list[bytes]:
    """The bytes of each piece of a `sentencepiece` vocabulary, by id; U+2581 stands for a space."""
    model = piece_model(content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def encode_pieces(content: bytes, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text, which the model puts a space before."""
    return [np.array(ids, np.uint32) for ids in piece_model(content).encode(texts, num_threads=1)]
