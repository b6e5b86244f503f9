"""Byte-pair encoding and decoding with a given vocabulary, from an index of where each pair occurs.

A partition's texts are cut into pieces by the vocabulary's split pattern. New
pieces are merged together: an index maps every adjacent pair to all its
positions, merges are applied in ascending rank, each to all its positions at
once, and every merge adds the pairs it creates to their lists. Encoded pieces
are remembered, so a piece that returns costs a dictionary lookup.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text whose new pieces are merged together, and remembered pieces at most.
SLICE_BYTES, REMEMBERED = 12 << 20, 600_000


def _printable() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files: itself where printable, else 256 and up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: How byte-level vocabularies cut text before merging: letters, digits, contractions, other signs, white space.
PATTERN = regex.compile(r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same cut, faster, for texts of Latin letters and common signs alone.
LATIN = re.compile(r"[\t-\r -^`-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*")
LATIN_PATTERN = re.compile(r" ?[^\W\d]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?[^\s\w]+|\s+(?!\S)|\s+")


def cut(text: str) -> list[str]:
    """The pieces of a text that merges stay within."""
    return (LATIN_PATTERN if LATIN.fullmatch(text) else PATTERN).findall(text)


class Vocabulary:
    """Tokens and ranked merges of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, to_byte = spec["model"]["vocab"], _printable()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes[i] = bytes(map(to_byte.__getitem__, token)) if i not in self.special.values() else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.of_byte, self.of_last = np.zeros(256, np.int64), np.zeros(256, np.int64)  # inside a piece and at its end
        for char, b in to_byte.items():
            self.of_byte[b], self.of_last[b] = ids[char], ids[char + suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {s: np.int32(i).tobytes() for s, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 for pairs that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes)
        token = self.of_byte[data]
        token[ends - 1] = self.of_last[data[ends - 1]]
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)  # neighbours within a piece; n and -1: none
        after[ends - 1] = n
        before[ends - sizes] = -1
        token = np.append(token, -1)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the lists of their ranks."""
            rank = self.ranks(token[at], token[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            low = 0
            for high, r in zip([*cuts.tolist(), len(at)], rank[np.append(0, cuts)].tolist() if len(at) else ()):
                if r not in where:
                    where[r] = []
                    heapq.heappush(active, r)
                where[r].append(at[low:high])
                low = high

        index(np.flatnonzero(after < n))
        while active:
            r = heapq.heappop(active)
            lists = where.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b = self.left[r], self.right[r]
            if a == b:
                at = np.unique(at)
            at = at[(token[at] == a) & (token[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of equal tokens every other pair merges, from the left
                chained = before[at[1:]] == at[:-1]
                head = np.maximum.accumulate(np.where(np.append(True, ~chained), np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - head) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[r], -1
            after[at] = after[gone]
            linked = after[at] < n
            before[after[at][linked]] = at[linked]
            index(np.concatenate([at[linked], before[at][before[at] >= 0]]))
        alive = token[:n] >= 0
        ids = token[:n][alive].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(alive)[ends - 1]).tolist()
        return [ids[low:high] for low, high in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        pieces_of = []
        for text in texts:
            if self.find_special and any(s in text for s in self.special):
                parts = self.find_special.split(text)
                pieces_of.append([p for i, part in enumerate(parts) for p in ([part] if i % 2 else cut(part))])
            else:
                pieces_of.append(cut(text))
        if len(self._known) > REMEMBERED:
            self._known = {s: np.int32(i).tobytes() for s, i in self.special.items()}
        new = list(set().union(*pieces_of) - self._known.keys())
        if new:
            self._known.update(zip(new, self.merge([p.encode() for p in new])))
        for pieces in pieces_of:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary file at ``path``, read once per process."""
    return Vocabulary(path)


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in turn, in lists of about ``SLICE_BYTES``; a NULL text is empty."""
    now, size = [], 0
    for text in texts:
        now.append(text.as_py() or "")
        size += len(now[-1])
        if size >= SLICE_BYTES:
            yield now
            now, size = [], 0
    yield now


def encode(text: Column, path: str) -> Column:
    """Token ids (``array<int>``) of a text under the vocabulary file at ``path``.

    Special tokens that a text spells out become their ids. NULL and empty
    texts have no tokens. Every worker reads the file once, so ``path`` must
    exist on all of them.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        lists = [x for part in slices(texts) for x in vocabulary(path).encode(part)]
        offsets = np.cumsum([0, *map(len, lists)])
        values = np.concatenate(lists) if lists else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array of token ids; NULL ids or an empty array give the empty text."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        values, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([vocabulary(path).decode(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.string())

    return text(ids)
