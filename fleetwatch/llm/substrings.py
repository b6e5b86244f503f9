"""Removal of passages that an earlier document already has, found with compressed full-text indexes.

A window of ``window`` words is anchored at its smallest run of five words. Equal
windows have equal anchors, so anchors that only one document has rule out
most of the corpus, and the rest is dealt to shards by anchor: wherever a
passage occurs, its words meet in one shard. Each shard holds an FM-index of its
passages (a Burrows-Wheeler transform in a wavelet matrix of packed bits) and
streams the documents' passages through it by backward search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm import keys, words
from fleetwatch.llm.storage import stored, text_blocks

BLOCK_BYTES = 8 << 20
ANCHOR = 5


class FMIndex:
    """Backward search over sequences of symbols, for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        order, rank, span = None, text.astype(np.int64), 1
        while order is None or span < depth:  # sort suffixes by their first 1, 2, 4, ... symbols
            if order is not None:
                rank = rank * (n + 1) + np.append(rank[span:] + 1, np.zeros(min(span, n), np.int64))[:n]
                span *= 2
            order = np.argsort(rank)
            step = np.append(0, np.cumsum(np.diff(rank[order]) != 0))
            rank = np.empty(n, np.int64)
            rank[order] = step
        self.order, self.bits = order, max(1, int(text.max(initial=0)).bit_length())
        column = text[order - 1]  # the symbol before each suffix
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=1 << self.bits)))
        self.planes = []
        for bit in reversed(range(self.bits)):
            ones = column >> bit & 1 == 1
            packed = np.zeros(n // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (n + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.planes.append((packed, before, n - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        # where the symbols' stretches begin in the last plane, taken off the count of symbols before them
        symbol = np.arange(1 << self.bits)
        self.shift = self.first[:-1] - self._descend(symbol, np.zeros_like(symbol))

    def _ones(self, plane: tuple, at: np.ndarray) -> np.ndarray:
        packed, before, _ = plane
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, plane in enumerate(self.planes):
            ones = self._ones(plane, at)
            at = np.where(symbol >> (self.bits - 1 - level) & 1 == 1, plane[2] + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after putting a symbol before each pattern."""
        return self.shift[symbol] + self._descend(symbol, low), self.shift[symbol] + self._descend(symbol, high)


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest value in each non-empty range."""
    out, size, table = np.empty(len(low), values.dtype), high - low, values
    level = np.frexp(size)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        at = level == k
        out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
    return out


def earliest_owner(words_of: np.ndarray, sizes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For every window of every passage, in order, the smallest owner among all passages that have its words.

    ``words_of`` has the passages' words one after another; each has ``window`` or more.
    """
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int64)  # symbol 0 closes each passage
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.unique(words_of, return_inverse=True)[1] + 1
    index = FMIndex(text, window)
    owners = np.repeat(owner, sizes + 1)
    windows = _ranges(ends - 1 - sizes, sizes - window + 1)
    best = owners[windows]
    active = np.arange(len(windows))
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(text))
    for back in range(window - 1, -1, -1):
        low, high = index.extend(text[windows[active] + back], low, high)
        more = high - low > 1  # else the passage itself is the only match
        active, low, high = active[more], low[more], high[more]
    best[active] = _range_minimum(owners[index.order], low, high)
    return best


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _distinct(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Among passages of word codes: the first of each distinct one, and which one each passage is."""
    h = words.hashes(codes.view(np.uint8), 4 * starts, 4 * (starts + sizes))
    return np.unique(h, return_index=True, return_inverse=True)[1:]


class _Block:
    """Words of a block of documents and the anchor of each window that lies within one document."""

    def __init__(self, table: pa.Table, window: int):
        self.data, offsets = words.text_buffer(table["text"])
        self.starts, self.ends, self.first = words.spans(self.data, offsets)
        self.hash = words.hashes(self.data, self.starts, self.ends)
        self.doc = np.repeat(np.arange(len(table)), np.diff(self.first))
        anchors = words.runs(self.hash, min(ANCHOR, window)) >> np.uint64(64 - keys.KEY_BITS)
        n = max(0, len(self.hash) - window + 1)
        least = anchors[:n].copy()
        for i in range(1, window - min(ANCHOR, window) + 1):
            np.minimum(least, anchors[i : i + n], out=least)
        self.at = np.flatnonzero(self.doc[:n] == self.doc[window - 1 :]) if n else np.zeros(0, np.int64)
        self.anchor = least[self.at]


def drop_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts in a document with a smaller key.

    Returns (``key``, text, n_words, n_removed); text has the words that stay,
    joined by single spaces. Windows are judged on the input, not on what is
    left. Keys are integers; rows that repeat a key count as one document that
    does not precede itself. NULL texts count as empty. Within a shard words
    are compared by 32-bit codes, so all ``window`` codes of a window must meet.
    """
    source = documents.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    docs, blocks = text_blocks(source, "text", "doc", BLOCK_BYTES)
    ranges = 1 << (blocks - 1).bit_length()
    least = -(1 << 63)

    def ask(table: pa.Table) -> pa.Table:
        block = _Block(table, window)
        _, once = np.unique(words.mix(block.anchor + words.mix(block.doc[block.at].astype(np.uint64))), return_index=True)
        distinct, n = np.unique(block.anchor[once], return_counts=True)  # documents that have each anchor
        return keys.as_table(keys.ask(table["block"][0].as_py(), 0, distinct, [n], ranges, keys.KEY_BITS), keys.ASKED)

    def passages(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        distinct, at = np.unique(block.anchor, return_inverse=True)
        shared = keys.read_answers(answers, 0, 1)[0][at] > 1 if len(distinct) else np.zeros(0, bool)
        where, anchor = block.at[shared], block.anchor[shared]
        new = np.append(True, (np.diff(where) != 1) | (np.diff(anchor) != 0))[: len(where)]
        begin = where[new]
        size = np.diff(np.append(np.flatnonzero(new), len(where))) + window - 1
        codes = block.hash.astype(np.uint32)[_ranges(begin, size)]
        one, same = _distinct(codes, np.cumsum(size) - size, size)  # copies within the block travel once
        order = np.argsort(same)
        lists = pa.array(np.append(0, np.cumsum(np.bincount(same, minlength=len(one)))), pa.int32())
        owners, doc = docs["doc"].fill_null(least).to_numpy(), block.doc[begin]
        sent = codes[_ranges((np.cumsum(size) - size)[one], size[one])]
        cuts = pa.array(np.append(0, 4 * np.cumsum(size[one])), pa.int32())
        return pa.table([
            pa.array((anchor[new][one] % np.uint64(blocks)).astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(one), [None, cuts.buffers()[1], pa.py_buffer(sent.tobytes())]),
            pa.ListArray.from_arrays(lists, pa.array(owners[doc][order])),
            pa.ListArray.from_arrays(lists, pa.array((begin - block.first[doc])[order])),
        ], names=["shard", "codes", "docs", "starts"])

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        codes = np.frombuffer(b"".join(shard["codes"].to_pylist()), np.uint32)
        size = pc.binary_length(shard["codes"]).to_numpy().astype(np.int64) // 4
        one, same = _distinct(codes, np.cumsum(size) - size, size)
        row = np.repeat(same, pc.list_value_length(shard["docs"]).to_numpy())  # the passage of each occurrence
        doc, start = (pc.list_flatten(shard[c]).to_numpy() for c in ("docs", "starts"))
        first = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(first, row, doc)
        begins, size = (np.cumsum(size) - size)[one], size[one]
        earliest = earliest_owner(codes[_ranges(begins, size)], size, first, window)
        n = size - window + 1
        late = earliest[_ranges((np.cumsum(n) - n)[row], n[row])] < np.repeat(doc, n[row])
        at, of = _ranges(start, n[row])[late], np.repeat(np.arange(len(row)), n[row])[late]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(of) != 0))[: len(at)]
        last = np.append(new[1:], True)[: len(at)]
        return pa.table([pa.array(doc[of[new]]), pa.array(at[new]), pa.array(at[last] + window)], names=["doc", "begin", "end"])

    def keep(docs: pa.Table, spans: pa.Table) -> pa.Table:
        data, offsets = words.text_buffer(docs["text"])
        starts, ends, first = words.spans(data, offsets)
        change = np.zeros(len(starts) + 1, np.int64)
        owners = docs["doc"].fill_null(least).to_numpy()
        order = np.argsort(owners, kind="stable")
        doc, begin, end = (spans[c].fill_null(least).to_numpy() for c in ("doc", "begin", "end"))
        low, high = (np.searchsorted(owners[order], doc, side) for side in ("left", "right"))
        row = order[_ranges(low, high - low)]  # rows that repeat a key each get its spans, as far as they reach
        begin, end = (np.repeat(x, high - low) + first[row] for x in (begin, end))
        fits = end <= first[row + 1]
        np.add.at(change, begin[fits], 1)
        np.add.at(change, end[fits], -1)
        stays = np.cumsum(change[:-1]) == 0
        size = np.where(stays, ends - starts + 1, 0)  # each word brings the byte after it, made a space
        total = np.append(0, np.cumsum(size))
        source = np.arange(total[-1]) + np.repeat(starts - total[:-1], size)
        joined = np.append(data, np.uint8(32))[source]
        joined[total[1:][stays] - 1] = 32
        kept = [bytes(joined[a : max(a, b - 1)]).decode() for a, b in zip(total[first[:-1]], total[first[1:]])]
        removed = np.diff(np.append(0, np.cumsum(~stays))[first])
        return pa.table(
            [docs["doc"], pa.array(kept, pa.string()), pa.array(np.diff(first)), pa.array(removed)],
            names=[key, "text", "n_words", "n_removed"],
        )

    answers = keys.answer(docs.groupBy("block").applyInArrow(ask, keys.ASKED)).where("block >= 0")
    shards = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        passages, "shard int, codes binary, docs array<bigint>, starts array<bigint>"
    )
    found = shards.groupBy("shard").applyInArrow(search, "doc bigint, begin bigint, end bigint")
    found = found.withColumn("doc", F.when(F.col("doc") != least, F.col("doc")))
    spans = stored(found.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int")), "repeated-passages")
    return docs.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        keep, f"`{key}` bigint, text string, n_words bigint, n_removed bigint"
    )
