"""Packing tokenized documents into windows without padding, by minimum bin slack.

Every window takes the longest piece that is left and then the pieces whose
lengths come closest to filling the rest. A subset-sum table finds them: a
bitset of reachable sums grows by one length at a time, and walking back
through the bitsets gives how many pieces of each length to take. Documents are
cut only where they exceed a window or where no set of pieces fills one.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwatch.llm import bpe

#: Tokens that wait for a window in one task, and words whose tokens a task remembers.
POOL_TOKENS, REMEMBERED = 4 << 20, 1_000_000
#: Separators of ``str.split()`` that vocabularies take for ordinary signs.
SIGNS = "\x1c\x1d\x1e\x1f"
#: Words of Latin letters and common signs alone, and how the vocabulary cuts them once they are in lower case.
LATIN = re.compile(r"[!-~\u00c0-\u00ff\u2010-\u2027]*")
LATIN_PATTERN = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+|\n")
#: Stands for no token.
END = np.int32(-1).tobytes()


def _words(text: str) -> list[str]:
    return text.split(" ") if any(s in text for s in SIGNS) else text.split()


class WordEncoder:
    """Token ids under a vocabulary that drops white space and case.

    No token spans white space, so a text's ids are those of its words in
    order, and a word that returns costs a dictionary lookup. New words of
    Latin letters are merged together; the library encodes all others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = bpe.vocabulary(path)
        self._known: dict[str, bytes] = {}

    def _learn_latin(self, words: list[str]) -> None:
        # One flat list of pieces, with a line feed after each word: lists per word would keep the garbage collector busy.
        cut = LATIN_PATTERN.findall("\n".join([*words, ""]).lower())
        pieces = list(set(cut) - {"\n"})
        ids = dict(zip(pieces, self._merges.merge([p.encode() for p in pieces]))) | {"\n": END}
        joined = b"".join(map(ids.__getitem__, cut))
        ends = (4 * np.flatnonzero(np.frombuffer(joined, "<i4") == -1)).tolist()
        self._known.update((w, joined[a:b]) for w, a, b in zip(words, [0, *(e + 4 for e in ends)], ends))

    def _learn(self, words: list[str]) -> None:
        joined = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, starts = np.array(joined.ids, "<u4"), np.array([a for a, _ in joined.offsets], np.int64)
        cuts = np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in words)])).tolist()
        self._known.update((w, ids[a:b].tobytes()) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new: set[str] = set()
        for text in texts:  # cut again below: the words of all texts at once would not fit the processor's cache
            new |= set(_words(text)).difference(self._known)
        latin = [w for w in new if w and LATIN.fullmatch(w) and not ("<" in w and any(s in w for s in self._merges.special))]
        if latin:
            self._learn_latin(latin)
        if others := list(new.difference(latin)):
            self._learn(others)
        for text in texts:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, _words(text))), "<u4")


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` best without exceeding it.

    ``counts`` has the number of pieces of each length. Longer pieces are
    preferred among equally good sets.
    """
    reach, whole = 1, 1 << room
    before: list[tuple[int, int, int]] = []  # (length, copies taken together, sums reachable without them)
    for length in sorted(counts, reverse=True):
        left, together = min(counts[length], room // length), 1
        while left and not reach & whole:
            copies = min(together, left)
            before.append((length, copies, reach))
            reach |= reach << copies * length & (whole << 1) - 1
            left, together = left - copies, 2 * together
        if reach & whole:
            break
    filled, taken = reach.bit_length() - 1, {}
    for length, copies, without in reversed(before):
        if not without >> filled & 1:
            taken[length] = taken.get(length, 0) + copies
            filled -= copies * length
    return taken


class Pool:
    """Pieces (owner, start, ids, tokens of the document) that wait for a window."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self._waiting: dict[int, list[tuple]] = {}

    def add(self, owner: object, start: int, ids: np.ndarray, whole: int) -> None:
        if len(ids):
            self._waiting.setdefault(len(ids), []).append((owner, start, ids, whole))
            self.tokens += len(ids)

    def _take(self, length: int) -> tuple:
        pieces = self._waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self._waiting[length]
        self.tokens -= length
        return piece

    def window(self) -> list[tuple]:
        """The next full window; the last tokens fill windows of ever smaller powers of two."""
        size = self.capacity if self.tokens >= self.capacity else 1 << self.tokens.bit_length() - 1
        longest = max(self._waiting)
        first = [self._take(longest)] if longest <= size else []
        counts = {length: len(pieces) for length, pieces in self._waiting.items()}
        room = size - sum(len(p[2]) for p in first)
        for length, n in fullest(counts, room).items():
            first += [self._take(length) for _ in range(n)]
            room -= n * length
        if room:  # every piece left is longer than the gap
            owner, start, ids, whole = self._take(min(self._waiting))
            first.append((owner, start, ids[:room], whole))
            self.add(owner, start + room, ids[room:], whole)
        return first


def pack_windows(
    documents: DataFrame, path: str, key: str = "doc_id", text: str = "text", end_id: int = 2, capacity: int = 4096
) -> DataFrame:
    """Pack all documents into windows of ``capacity`` tokens, without padding.

    Tokens come from the vocabulary file at ``path``, which must drop white
    space; special tokens that a text spells out become their ids, and
    ``end_id`` follows every document. Returns a row per piece: (``key``,
    start, length, ids_crc32, doc_tokens, sequence_id, offset). Every window is
    full, except that each partition ends with at most one window of each
    smaller power of two. NULL and empty texts still take one token, rows that
    repeat a key are packed as documents of their own, and an empty table packs
    into nothing.

    Each task packs the documents of its own partition, of which a few million
    tokens wait at a time, so nothing is shuffled or collected. Store documents
    that come from a shuffle first, so that a repeated task meets the same rows.
    """
    kind = documents.select(key).schema.fields[0].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = _encoder(path), Pool(capacity)
        sequence = TaskContext.get().partitionId() << 33

        def windows(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            owners, rows = [], []
            while pool.tokens > keep:
                offset = 0
                for owner, start, ids, whole in pool.window():
                    owners.append(owner)
                    rows.append((start, len(ids), zlib.crc32(ids.tobytes()), whole, sequence, offset))
                    offset += len(ids)
                sequence += 1
            if rows:
                columns = [pa.array(owners, owner_type), *(pa.array(c, pa.int64()) for c in zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=[key, *names])

        for batch in batches:
            owner_type = batch.schema.field(0).type
            encoded = (ids for texts in bpe.slices(batch.column(1)) for ids in encoder.encode(texts))
            for owner, ids in zip(batch.column(0).to_pylist(), encoded):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    pool.add(owner, start, ids[start : start + capacity], len(ids))
                if pool.tokens > POOL_TOKENS:
                    yield from windows(POOL_TOKENS // 2)
        yield from windows(0)

    schema = f"`{key}` {kind}, " + ", ".join(f"{n} bigint" for n in names)
    return documents.select(key, F.col(text).cast("string")).mapInArrow(pack, schema)
