"""Scores of documents under a word-pair language model with deleted interpolation.

A word's probability mixes its relative frequency after the previous word, its
relative frequency overall and a uniform share for the unseen. How much each
counts depends on how often the previous word was seen. Those weights are
learned by expectation-maximisation: part of the training documents is deleted
from the counts, and the weights are chosen that predict it best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm import keys, words
from fleetwatch.llm.storage import free_finished_steps, stored, text_blocks

#: Text per block of documents and per range of keys.
BLOCK_BYTES = 4 << 20
WORD, PAIR = 1, 2
HELD_OUT, COUNTED, DELETED = 0, 1, 2
#: The token that ends each text and, as context, begins the next.
END = np.uint64(0x5BD1E995)
STEPS = 4  # per doubling, when probabilities are binned to learn weights


class _Tokens:
    """The tokens of a block: hashes of words and ends, of the word before each, and each token's document."""

    def __init__(self, table: pa.Table):
        data, offsets = words.text_buffer(table["text"])
        data = words.LOWER[data]
        starts, ends, first = words.spans(data, offsets)
        n = len(offsets) - 1
        self.doc = np.repeat(np.arange(n), np.diff(first) + 1)
        self.word = np.full(len(self.doc), END)
        self.ends = np.cumsum(np.diff(first) + 1) - 1
        inside = np.ones(len(self.doc), bool)
        inside[self.ends] = False
        self.word[inside] = words.hashes(data, starts, ends)
        self.role = table["role"].to_numpy()[self.doc]
        before = np.append(END, self.word[:-1])
        self.pair = words.mix(before * np.uint64(0x9E3779B97F4A7C15) + self.word) >> np.uint64(64 - keys.KEY_BITS)

    def distinct(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Distinct words, then distinct pairs, so that only one kind is held at a time."""
        for kind, bits, h in ((WORD, 64, self.word), (PAIR, keys.KEY_BITS, self.pair)):
            yield kind, bits, *np.unique(h, return_inverse=True)


def _looked_up(tokens: _Tokens, answers: pa.Table, deleted: bool) -> tuple[np.ndarray, ...]:
    """For each token: counts of the pair, of the word before and of the word; ``deleted`` leaves the deleted part out."""
    out = {}
    for kind, _, _, at in tokens.distinct():
        counted, gone = keys.read_answers(answers, kind, 2)
        out[kind] = (counted if deleted else counted + gone)[at].astype(np.float64)
    word = out[WORD]
    return out[PAIR], np.append(word[tokens.ends[0]], word[:-1]), word


def _bin(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.rint(STEPS * -np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)


def _context(before: np.ndarray) -> np.ndarray:
    return np.where(before > 0, 1 + np.floor(np.log2(np.maximum(before, 1))), 0).astype(np.int32)


def learn_weights(cells: list[tuple[int, int, int, int]], unseen: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, unseen) for each class of context frequency, by expectation-maximisation.

    ``cells`` count deleted tokens by (context class, binned pair probability,
    binned word probability, tokens); -1 stands for a probability of zero.
    """
    weights = np.full((64, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)  # an unknown context has no pairs
    if not cells:
        return weights
    context, pair, word, n = np.array(cells, np.float64).T
    context = context.astype(int)
    p = np.stack([*(np.where(x < 0, 0.0, 2.0 ** (-x / STEPS)) for x in (pair, word)), np.full(len(n), unseen)], 1)
    for _ in range(rounds):
        share = weights[context] * p
        share *= (n / share.sum(1))[:, None]
        total = (weights > 0) * 0.5
        np.add.at(total, context, share)
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_documents(documents: DataFrame, key: str, text: str, trained_on: Column) -> DataFrame:
    """Score every document under a model of those where ``trained_on`` holds.

    Returns (``key``, held_out, n_tokens, n_known, train_tokens, base_score,
    score). Texts are lower-cased (A-Z), cut into words at white space and
    closed by an end token. base_score is the log10 probability under add-half
    smoothed word frequencies, score that of the interpolated model. Every
    tenth training document is deleted from the counts to learn the weights,
    and counts again in the scores. NULL and empty texts have the end token
    only. Without any training document all words are unseen.
    """
    trained_on = F.coalesce(trained_on, F.lit(False))
    role = F.when(~trained_on, HELD_OUT).when(F.pmod(F.xxhash64(F.lit(7), key), F.lit(10)) == 0, DELETED).otherwise(COUNTED)
    docs, blocks = text_blocks(documents.select(key, F.col(text).alias("text"), role.alias("role")), "text", key, BLOCK_BYTES)
    # deleted documents fill blocks of their own, so weights are learned from those blocks alone
    docs = docs.withColumn("block", F.when(F.col("role") == DELETED, blocks + F.floor(F.col("block") / 10)).otherwise(F.col("block")).cast("int"))
    ranges = 1 << (blocks - 1).bit_length()

    def ask(table: pa.Table) -> pa.Table:
        tokens, block, rows = _Tokens(table), table["block"][0].as_py(), []
        for kind, bits, distinct, at in tokens.distinct():
            counts = [np.bincount(at[tokens.role == r], minlength=len(distinct)) for r in (COUNTED, DELETED)]
            rows += keys.ask(block, kind, distinct, counts, ranges, bits)
        return keys.as_table(rows, keys.ASKED)

    answers = stored(keys.answer(docs.groupBy("block").applyInArrow(ask, keys.ASKED)), "ngram-totals")
    sums = np.zeros(3)
    for row in answers.where(f"block < 0 and kind = {WORD}").select("totals").toLocalIterator():
        sums += keys.unpack(bytes(row[0][0]))
    n_counted, n_all, known = sums[0], sums[0] + sums[1], sums[2]
    unseen = 1 / (known + 1)

    def probabilities(tokens: _Tokens, answers: pa.Table, deleted: bool) -> tuple[np.ndarray, ...]:
        pair, before, word = _looked_up(tokens, answers, deleted)
        return _context(before), pair / np.maximum(before, 1), word / max(n_counted if deleted else n_all, 1), word

    def bins(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(docs)
        context, pair, word, _ = probabilities(tokens, answers, deleted=True)
        cells, n = np.unique(context.astype(np.int64) << 40 | (_bin(pair) + 1) << 20 | (_bin(word) + 1), return_counts=True)
        columns = (cells >> 40, (cells >> 20 & 0xFFFFF) - 1, (cells & 0xFFFFF) - 1)
        return pa.table([*(pa.array(c.astype(np.int32)) for c in columns), pa.array(n)], names=["context", "pair", "word", "n"])

    def binned() -> list[tuple[int, int, int, int]]:
        held_back = docs.where(F.col("role") == DELETED).groupBy("block").cogroup(answers.where(f"block >= {blocks}").groupBy("block"))
        cells = held_back.applyInArrow(bins, "context int, pair int, word int, n bigint").groupBy("context", "pair", "word")
        return [tuple(r) for r in cells.agg(F.sum("n")).collect()]

    weights = learn_weights(binned(), unseen)
    free_finished_steps(documents.sparkSession)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(docs)
        context, pair, word, count = probabilities(tokens, answers, deleted=False)
        mixed = (weights[context] * np.stack([pair, word, np.full(len(word), unseen)], 1)).sum(1)
        base = np.log10((count + 0.5) / (n_all + 0.5 * (known + 1)))
        per_doc = [np.bincount(tokens.doc, x, len(docs)) for x in (np.ones(len(count)), count > 0, base, np.log10(mixed))]
        return pa.table(
            [docs[key], pa.array(tokens.role[tokens.ends] == HELD_OUT), *(pa.array(x.astype(np.int64)) for x in per_doc[:2]),
             pa.array(np.full(len(docs), int(n_all))), *map(pa.array, per_doc[2:])], names=names,
        )

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = dict(documents.dtypes)[key]
    schema = f"`{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(score, schema)
