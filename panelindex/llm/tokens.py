"""Encoders for public tokenizers, built in the tasks from files that the driver read."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

#: How the vocabulary of byte_bpe_50k splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteVocabulary(NamedTuple):
    ranks: bytes  # of byte_bpe_50k.tiktoken
    whole: bytes  # of byte_bpe_50k.json


def read_file(folder: str, name: str) -> bytes:
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def byte_vocabulary(folder: str) -> ByteVocabulary:
    return ByteVocabulary(read_file(folder, "byte_bpe_50k.tiktoken"), read_file(folder, "byte_bpe_50k.json"))


def byte_tokens(vocabulary: ByteVocabulary) -> dict[bytes, int]:
    """The id of each token's bytes."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.ranks.splitlines())}


def byte_encoder(vocabulary: ByteVocabulary) -> Callable[[str], np.ndarray]:
    """Gives the unsigned 32-bit ids of a text, in which control strings are ordinary text."""
    import tiktoken

    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=byte_tokens(vocabulary), special_tokens={})
    slow = None

    def encode(text: str) -> np.ndarray:
        nonlocal slow
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)
        except ValueError:  # its pattern can't match some hundred thousand white-space characters in a row
            if slow is None:
                from tokenizers import Tokenizer

                slow = Tokenizer.from_str(vocabulary.whole.decode())
                slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
