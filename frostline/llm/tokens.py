"""Byte-pair token ids from a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that the byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printed_bytes() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary file writes each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for a tokenizer JSON given as text, with the file's added tokens as special tokens."""
    parts = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    printed = _printed_bytes()
    ranks = {bytes(printed[c] for c in token): rank for token, rank in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once on the driver and sent to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text as little-endian unsigned 32-bit numbers; none for a null or empty text.

    A special token written out in the text is that one token.
    """
    return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4") if text else np.empty(0, dtype="<u4")
