"""Packing tokenized documents into training sequences of a fixed length, wasting little space.

Best fit in supersteps: documents are sorted by length, and in every superstep
each length looks up the tightest gap that still holds it (its successor among
the gaps), equal claims are settled by rank, and the gaps shrink by what they
took. Documents of one length are interchangeable, as are gaps of one size, so
a superstep handles runs of ranks instead of single documents: its state has at
most one entry per length, whatever the size of the corpus. Tokenizing, ranking
and placing the documents is what Spark distributes.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.bpe import vocabulary
from fleetwatch.llm.storage import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast encoder cannot split at once, in characters.
BLANK = 50_000
LONG_BLANK = re.compile(rf"\s{{{BLANK}}}")
PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


@cache
def _encoder(path: str) -> tiktoken.Encoding:
    v = vocabulary(path)
    special = set(v.special.values())
    ranks = {b: i for i, b in enumerate(v.bytes) if b and i not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=v.special)


def token_pieces(documents: DataFrame, key: str, text: str, path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``: (key, piece, start, length, ids_crc32).

    ``end_id`` ends every document. A long document's first piece takes the
    odd rest, the others are full.
    """
    kind = documents.select(key).schema.fields[0].dataType
    schema = f"`{key}` {kind.simpleString()}, {PIECE}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            owner, rows = [], []
            for i, value in enumerate(batch.column(1)):
                value = value.as_py() or ""
                if len(value) >= BLANK and LONG_BLANK.search(value):
                    ids = next(vocabulary(path).encode([value]))
                else:
                    ids = encoder.encode_to_numpy(value, allowed_special="all")
                ids = np.append(ids, end_id).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    owner.append(i)
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(key, F.col(text).cast("string")).mapInArrow(cut, schema)


def fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place runs of equally long pieces: (length, first rank, pieces, first sequence, offset).

    ``counts`` has the number of pieces of each length. Piece ``rank`` of a run
    goes to sequence ``first sequence + rank - first rank`` at ``offset``.
    Lengths claim gaps from the longest down; a length takes the tightest gaps
    first and opens new sequences for what no gap holds.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by free space: runs (first sequence, number)
    sizes: list[int] = []
    opened = 0

    def release(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in gaps:
                bisect.insort(sizes, free)
            gaps.setdefault(free, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                free = sizes[at]
                first, n = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            take = min(n, left)
            placed.append((length, rank, take, first, capacity - free))
            release(free - length, first, take)
            release(free, first + take, n - take)
            rank, left = rank + take, left - take
    return placed


def pack(
    documents: DataFrame, path: str, key: str = "doc_id", text: str = "text", end_id: int = 2, capacity: int = 1024
) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Tokens come from the vocabulary file at ``path``; special tokens that a
    text spells out become their ids, and ``end_id`` follows every document.
    Returns a row per piece: (``key``, piece, start, length, ids_crc32,
    sequence_id, offset). Only documents over ``capacity`` are cut. NULL and
    empty texts still take one token; an empty table packs into nothing.
    """
    pieces = stored(token_pieces(documents, key, text, path, end_id, capacity), "token-pieces")
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(key, "piece"), F.lit(max(1, pieces.count() // 100_000))))
    parts = stored(pieces.groupBy("length", "_part").count(), "length-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = documents.sparkSession.createDataFrame(
        fit(counts, capacity), "length bigint, _first bigint, _n bigint, _sequence bigint, offset bigint"
    )
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(key, "piece", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    return ranked.join(F.broadcast(runs), "length").where("_rank >= _first and _rank < _first + _n").select(
        key, "piece", "start", "length", "ids_crc32",
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset",
    )
