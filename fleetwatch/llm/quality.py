"""Document quality scores from random-indexing word vectors and a small network.

Every token has a fixed sparse random index vector; a token's word vector is the
sum of its neighbours' index vectors over the whole corpus. A document is the
mean and spread of its tokens' vectors. A two-layer network, trained on labelled
documents, turns that into a probability, and a temperature fitted on documents
kept from training makes it match the observed frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm import words
from fleetwatch.llm.storage import stored

#: Tokens share this many vectors, so the table of vectors has a fixed size of 1 MB.
CLASSES, DIMENSIONS, NONZERO = 8192, 32, 4
#: Kinds of characters; a token is a run of one kind. Signs keep their own kind each.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3

_random = np.random.default_rng(17)
_AT = _random.integers(0, DIMENSIONS, (CLASSES, NONZERO))
_SIGN = _random.choice([-1.0, 1.0], (CLASSES, NONZERO))


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vector class and text of each token, in slices of whole texts, with the texts' range."""
    data, offsets = words.text_buffer(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + (4 << 20), "right")) - 1)
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        kind = _KIND[part]
        new = np.append(True, kind[1:] != kind[:-1])[: len(part)]
        new[at[at < len(part)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(part))[: len(starts)]
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
        h = words.hashes(words.LOWER[part], starts, ends) + kind[starts]
        yield (words.mix(h) % np.uint64(CLASSES)).astype(np.int64), np.searchsorted(at, starts, "right") - 1, np.array([low, high])
        low = high


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors over a partition, one row per 1024 classes."""
    table = np.zeros(CLASSES * DIMENSIONS)
    for batch in batches:
        for token, doc, _ in _tokens(batch["text"]):
            together = doc[1:] == doc[:-1]
            a, b = token[:-1][together], token[1:][together]
            for here, there in ((a, b), (b, a)):
                for j in range(NONZERO):
                    table += np.bincount(here * DIMENSIONS + _AT[there, j], _SIGN[there, j], len(table))
    parts = [part.astype("<f4").tobytes() for part in np.split(table, CLASSES // 1024)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])


def _added(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), "<f4").astype(np.float64) for x in group["sums"])
    return pa.table([group["part"][:1], pa.array([total.astype("<f4").tobytes()], pa.binary())], names=["part", "sums"])


def word_vectors(documents: DataFrame, text: str) -> np.ndarray:
    """Unit word vectors of all token classes, learned from every document."""
    schema = "part int, sums binary"
    sums = documents.select(F.col(text).alias("text")).mapInArrow(_neighbours, schema)
    rows = sorted(sums.groupBy("part").applyInArrow(_added, schema).collect())
    table = np.frombuffer(b"".join(bytes(r["sums"]) for r in rows), "<f4") if rows else np.zeros(CLASSES * DIMENSIONS)
    table = table.reshape(CLASSES, DIMENSIONS).astype(np.float64)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and root mean square of each text's word vectors; zeros without tokens."""
    out = np.zeros((len(texts), 2 * DIMENSIONS))
    for token, doc, (low, high) in _tokens(texts):
        n = np.maximum(np.bincount(doc, minlength=high - low), 1)
        for d in range(DIMENSIONS):
            v = vectors[:, d][token]
            out[low:high, d] = np.bincount(doc, v, high - low) / n
            out[low:high, DIMENSIONS + d] = np.sqrt(np.bincount(doc, v * v, high - low) / n)
    return out


class Network:
    """Two layers: tanh units, then a logistic unit divided by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5):
        random = np.random.default_rng(seed)
        self.mean, self.scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        self.w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        self.temperature = 1.0
        order = random.permutation(len(x))
        held, train = order[: len(x) // 5], order[len(x) // 5 :]
        moment = [[np.zeros_like(w) for w in self.w] for _ in range(2)]
        step = 0
        for _ in range(epochs if len(x) else 0):
            random.shuffle(train)
            for at in np.array_split(train, max(1, len(train) // 128)):
                step += 1
                z = (x[at] - self.mean) / self.scale
                h = np.tanh(z @ self.w[0] + self.w[1])
                error = (1 / (1 + np.exp(-(h @ self.w[2] + self.w[3]))) - y[at]) / len(at)
                back = error[:, None] * self.w[2] * (1 - h * h)
                for w, g, m, v in zip(self.w, (z.T @ back + 1e-4 * self.w[0], back.sum(0), h.T @ error, error.sum(keepdims=True)), *moment):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logit, grid = self._logit(x[held]), np.geomspace(0.25, 8, 61)
            loss = [np.logaddexp(0, np.where(y[held] > 0, -logit, logit) / t).mean() for t in grid]
            self.temperature = float(grid[int(np.argmin(loss))])

    def _logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logit(x) / self.temperature, -500, 500)))


def score_quality(
    documents: DataFrame, labels: DataFrame, learned_from: Column, key: str = "doc_id", text: str = "text",
    label: str = "quality", most_labels: int = 20_000, row: str | None = None,
) -> DataFrame:
    """Score every whole text: the documents' key and ``score``, the probability of label 1.

    ``labels`` has (``key``, ``label``); only rows where ``learned_from``, a
    condition on the key, holds are learned from, at most ``most_labels`` of
    them, chosen by a hash of the key. Word vectors come from all documents.
    NULL and empty texts have the score of a text without words. Documents
    without labels to learn from all score 0.5. NULL labels are ignored.
    ``row`` names a column that tells rows with equal or NULL keys apart; it is
    returned in place of the key.
    """
    vectors = word_vectors(documents, text)
    row = row or key
    features = documents.select(F.col(key).alias("key"), F.col(row).alias("row"), F.col(text).alias("text"))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _pooled(batch["text"], vectors).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["row"], lists], ["key", "row", "features"])

    kinds = dict(documents.dtypes)
    features = stored(features.mapInArrow(pooled, f"key {kinds[key]}, row {kinds[row]}, features array<float>"), "document-vectors")
    marked = labels.where(learned_from).select(F.col(key).alias("key"), F.col(label).alias("label")).where("label is not null").distinct()
    # Few more than most_labels can be among the chosen hashes, so only those are sent to the driver.
    share = 1.1 * most_labels / max(1, marked.count())
    if share < 1:
        marked = marked.where(F.xxhash64("key") < int((share - 0.5) * 2**64))
    sample = features.join(marked, "key").orderBy(F.xxhash64("key"), "key", "label").limit(most_labels).collect()
    x = np.array([r["features"] for r in sample], np.float64).reshape(len(sample), 2 * DIMENSIONS)
    network = Network(x, np.array([float(r["label"]) for r in sample]))

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return pa.array(network(values.reshape(len(lists), -1) if len(lists) else np.zeros((0, 2 * DIMENSIONS))))

    return features.select(F.col("row").alias(row), score("features").alias("score"))
