"""Corpus-wide totals of hashed keys, asked for by blocks of documents.

Every block of documents holds many keys (words, word pairs, passages) and
needs each key's total over the corpus. A row per key and occurrence would be
several times the size of the text. Here a block adds up its own keys first and
sends them sorted, as differences, to the tasks that own ranges of the key
space; the owners answer each block with totals in the order it asked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Key bits that are sent. With 10^13 distinct keys, one in a thousand still meets another.
KEY_BITS = 54


def pack(values: np.ndarray) -> bytes:
    """Integers as eight planes of bytes; the planes of high bytes are mostly zero, so shuffles compress them away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def ask(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, ranges: int, bits: int) -> list[tuple]:
    """Rows (kind, range, block, keys, counts) for sorted distinct keys of ``bits`` bits; counts has a row per measure."""
    cuts = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) << np.uint64(bits - ranges.bit_length() + 1))
    cuts = [0, *cuts.tolist(), len(keys)]
    return [
        (kind, r, block, pack(np.diff(keys[a:b], prepend=np.uint64(0))), [pack(c[a:b]) for c in counts])
        for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
    ]


ASKED = "kind int, range int, block int, keys binary, counts array<binary>"
ANSWERED = "kind int, range int, block int, totals array<binary>"


def as_table(rows: list[tuple], kind: str) -> pa.Table:
    names = [c.split(" ")[0] for c in kind.split(", ")]
    types = {"int": pa.int32(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, types[t.split(" ")[1]]) for c, t in zip(columns, kind.split(", "))], names=names)


def answer(asked: DataFrame) -> DataFrame:
    """Totals for every asking block, and per (kind, range) one row with block -1.

    That row holds each measure's sum and then the number of keys with any
    count. The answering tasks' memory depends on the number of ranges, which
    callers choose in proportion to the input.
    """

    def total(group: pa.Table) -> pa.Table:
        kind, r = group["kind"][0].as_py(), group["range"][0].as_py()
        asked_keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in group["keys"]]
        keys, at = np.unique(np.concatenate(asked_keys), return_inverse=True)
        counts = group["counts"].to_pylist()
        sums = [
            np.bincount(at, np.concatenate([unpack(c[m]) for c in counts]), len(keys)).astype(np.uint64)
            for m in range(len(counts[0]))
        ]
        rows = [(kind, r, -1, [pack(np.array([*(s.sum() for s in sums), (sum(sums) > 0).sum()]))])]
        low = 0
        for block, mine in zip(group["block"].to_pylist(), asked_keys):
            where = at[low : low + len(mine)]
            rows.append((kind, r, block, [pack(s[where]) for s in sums]))
            low += len(mine)
        return as_table(rows, ANSWERED)

    return asked.groupBy("kind", "range").applyInArrow(total, ANSWERED)


def read_answers(answers: pa.Table, kind: int, measures: int) -> list[np.ndarray]:
    """A block's totals for one kind of key, in the order of its sorted distinct keys."""
    mine = sorted((r, t) for k, r, t in zip(*(answers[c].to_pylist() for c in ("kind", "range", "totals"))) if k == kind)
    return [np.concatenate([unpack(t[m]) for _, t in mine] or [np.zeros(0, np.uint64)]) for m in range(measures)]
