"""Token ids of whole texts with a byte-level vocabulary."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from strata.llm.bpe import byte_letters

#: How such vocabularies split a text into the words that are encoded on their own.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Encodes like the tokenizers library with the same JSON description, several times as fast.

    Supported are plain byte-level vocabularies whose ids follow the order of the
    merges; another kind raises ValueError. Nothing is added at the ends of a text,
    and special tokens written out in it keep their own id.
    """

    def __init__(self, description: str):
        self._description = description
        spec = json.loads(description)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        vocab, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or merged != sorted(merged)):
            raise ValueError("not a plain byte-level BPE vocabulary in the order of its merges")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of a text; none for null."""
        words = (text or b"").decode()
        try:
            return self._encoding.encode_to_numpy(words, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # a run of white space too long for the pattern
            return np.array(self._library.encode(words, add_special_tokens=False).ids, "<u4")

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._description)


@lru_cache(maxsize=2)
def encoder(description: str) -> ByteLevelEncoder:
    """The encoder of a description, kept for later tasks of the same worker."""
    return ByteLevelEncoder(description)
