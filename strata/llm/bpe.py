"""Byte-pair encoding and decoding with a published vocabulary.

The words that a worker has not met before are merged together rather than one
by one. An index maps each mergeable pair to all its positions in these words.
The pairs are applied in ascending order of rank, each to all its positions at
once, and only the entries of neighbouring pairs change.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.batches import WordCache, text_column

#: Texts of these characters need no Unicode tables beyond Python's own.
LATIN = regex.compile(r"[!-~¡-ɏ]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes like the tokenizer whose JSON description is given.

    Supported are byte-level BPE vocabularies with a word-end suffix, one split
    pattern, and lower-cased NFC text, without truncation or padding; another
    kind raises ValueError.
    """

    cached_words = 400_000

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (model["type"], steps, [s["type"] for s in splits]) != (
                "BPE", ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or spec["decoder"]:
            raise ValueError("not a lower-casing byte-level BPE vocabulary with word ends")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self._byte_of = {c: b for b, c in enumerate(letters)}
        self._inner = np.array([vocab[c] for c in letters], np.int64)
        self._final = np.array([vocab[c + suffix] for c in letters], np.int64)
        self._base = len(vocab)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        keys = np.array([a * self._base + b for a, b, _ in pairs], np.int64)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._pairs = pairs
        self._pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile(
            "(" + "|".join(regex.escape(s) for s in self._special) + ")") if self._special else None
        self.library = Tokenizer.from_str(description)
        names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self._special.items()}}
        self._names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self._cache = WordCache(self._encode_chunks, self.cached_words)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self._cache.joined(texts)

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids: the vocabulary's tokens, word ends included, joined by spaces."""
        names = self._names
        return b" ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def _words(self, chunk: str) -> list[bytes]:
        """The words of a piece of text, as the bytes that the merges start from."""
        if LATIN.fullmatch(chunk):
            return [w.encode() for w in self._pattern.findall(unicodedata.normalize("NFC", chunk).lower())]
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
        return [bytes(self._byte_of[c] for c in word) for word, _ in found]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk; special tokens inside a chunk keep their own id."""
        parts: list[list[bytes | int]] = []
        for raw in chunks:
            chunk = raw.decode()
            if self._special_split and self._special_split.search(chunk):
                own: list[bytes | int] = []
                for piece in self._special_split.split(chunk):
                    own += [self._special[piece]] if piece in self._special else self._words(piece) if piece else []
                parts.append(own)
            else:
                parts.append(self._words(chunk))
        words = list({w for p in parts for w in p if isinstance(w, bytes)})
        ids = dict(zip(words, self.merge(words)))
        return [b"".join([ids[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in p]) for p in parts]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, all words merged together through the pair index."""
        if not words:
            return []
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        ids = self._inner[raw]
        ids[ends - 1] = self._final[raw[ends - 1]]
        after = np.arange(1, len(raw) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(raw) - 1)
        before[ends[:-1]] = -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the index."""
            keys = ids[places] * self._base + ids[after[places]]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[at] == keys
            places, ranks = places[known], self._ranks[at[known]]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[[0, *cuts]].tolist(), np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(group)

        note(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self._pairs[rank]
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = np.unique(at[ids[at] == left])
            at = at[after[at] >= 0]
            at = at[ids[after[at]] == right]
            if left == right and len(at) > 1:
                at = _without_overlaps(at, after)
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = merged, -1
            after[at] = after[gone]
            more = at[after[at] >= 0]
            before[after[more]] = more
            earlier = before[at]
            note(np.concatenate([earlier[earlier >= 0], more]))

        kept = ids >= 0
        packed = ids[kept].astype("<u4").tobytes()
        stops = (4 * np.cumsum(kept)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol, as in 'aaa', the leftmost ones."""
    kept, taken = [], -1
    for place, following in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            kept.append(place)
            taken = following
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def codec(description: str) -> BpeCodec:
    """The codec of a description, kept for later tasks of the same worker."""
    return BpeCodec(description)


def read_description(path: str) -> str:
    """The JSON text of a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(docs: DataFrame, tokenizer_path: str, text: str = "text",
                  fields: str = "ids binary, decoded string", summarise=None) -> Column:
    """A struct column with each text's ids and their decoded text.

    A null or blank text has no ids and decodes to the empty text. The
    vocabulary travels to the tasks as a broadcast of a few megabytes, so
    executors need no copy of the file. ``summarise(ids, decoded)`` may return
    other ``fields`` instead, where the ids themselves need not leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))
    give = summarise or (lambda ids, decoded: (ids, decoded.decode()))

    def start():
        own = codec(shared.value)

        def work(texts):
            rows = [give(ids, own.decode(ids)) for ids in own.encode(texts)]
            return list(zip(*rows)) if rows else [[] for _ in fields.split(",")]
        return work

    return text_column(F.col(text), fields, start)
