"""Grouping of spelling variants: words one edit apart, each led to the form that is far more common.

Neighbours are found by dynamic programming over sorted word lists. Words that
share a prefix share the rows of their edit matrices, so each distinct prefix
gets one row, of which only the three cells next to the diagonal can stay
within one edit; a range of words whose shared prefix already exceeds one edit
is skipped. One edit leaves either the first or the second half of a word as it
is, so every word only asks the words that begin, or end, with the same half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.storage import stored

#: Words per task, and asking words whose matrix rows a task holds at once.
LIST_WORDS, ASKING = 200_000, 4_000
#: Edits that count as too many.
FAR = 2


def word_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in the texts, with A-Z lower-cased: (``key``, word). NULL texts have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col(text), upper, upper.lower())
    runs = F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return documents.select(key, F.explode(runs).alias("word"))


class SortedWords:
    """A sorted word list with the length of the prefix that each word shares with the one before.

    ``groups`` gives each word's group; words of different groups share nothing.
    """

    def __init__(self, words: list[str], groups: np.ndarray):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.shared = np.full(len(words), -1, np.int64)
        alike, depth = np.flatnonzero(groups[1:] == groups[:-1]) + 1, 0
        self.shared[alike] = 0
        while len(alike):
            alike = alike[(self.size[alike] > depth) & (self.size[alike - 1] > depth)]
            alike = alike[self.codes[self.start[alike] + depth] == self.codes[self.start[alike - 1] + depth]]
            depth += 1
            self.shared[alike] = depth

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The letter of each word at a place, or 0 outside the word."""
        inside = (at >= 0) & (at < self.size[word])
        return np.where(inside, self.codes[np.where(inside, self.start[word] + at, 0)], 0)

    def neighbours(self, asking: np.ndarray, first: np.ndarray, last: np.ndarray, kept: np.ndarray) -> tuple:
        """Pairs (asking word, word one edit away), as two arrays of places in the list.

        Each asking word searches the range ``first`` to ``last`` (exclusive),
        whose words all begin with its first ``kept`` letters.
        """
        found: list[tuple[np.ndarray, np.ndarray]] = []
        depth, long = int(kept.min(initial=0)), np.arange(len(self.size))
        word = low = high = np.zeros(0, np.int64)
        row = np.zeros((3, 0), np.int8)  # edits from the prefix to the asking word's first depth - 1, depth, depth + 1 letters
        while len(word) or (kept >= depth).any():
            new = kept == depth
            if new.any():
                word, low, high = (np.concatenate(x) for x in ((word, asking[new]), (low, first[new]), (high, last[new])))
                row = np.hstack([row, np.repeat(np.array([[1], [0], [1]], np.int8), new.sum(), axis=1)])
            ends = self.size[low] == depth
            cell = self.size[word] - depth + 1
            hit = np.flatnonzero(ends & (cell >= 0) & (cell <= 2))
            hit = hit[row[cell[hit], hit] == 1]
            found.append((word[hit], low[hit]))

            long = long[self.size[long] > depth]
            heads = long[self.shared[long] <= depth]  # where prefixes of depth + 1 letters begin
            a, b = np.searchsorted(heads, low), np.searchsorted(heads, high)
            each = b - a
            state = np.repeat(np.arange(len(word)), each)
            head = np.arange(len(state)) - np.repeat(np.cumsum(each) - each - a, each)
            word, low, high = word[state], heads[head], np.append(heads, len(self.size))[head + 1]
            letter, (before, on, after) = self.codes[self.start[low] + depth], row[:, state]
            left = self.size[word] - depth
            new_before = np.minimum(before + (letter != self.letter(word, np.full(len(word), depth - 1))), on + 1)
            new_on = np.minimum(np.minimum(on + (letter != self.letter(word, np.full(len(word), depth))), after + 1), new_before + 1)
            new_after = np.minimum(after + (letter != self.letter(word, np.full(len(word), depth + 1))), new_on + 1)
            row = np.stack([np.where(left >= 0, new_before, FAR), np.where(left >= 1, new_on, FAR), np.where(left >= 2, new_after, FAR)])
            near = row.min(axis=0) < FAR
            word, low, high, row = word[near], low[near], high[near], np.minimum(row[:, near], FAR).astype(np.int8)
            depth += 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, low)


def _halves(vocabulary: DataFrame) -> DataFrame:
    """The lists that each word belongs to: (backward, half, word, n, asks), words of backward lists reversed.

    A word asks the list of its own half, and is also in the lists that words
    one letter shorter or longer ask.
    """
    def listed(backward: bool) -> Column:
        size, text = F.length("word"), F.reverse("word") if backward else F.col("word")
        half = F.floor((size + 1) / 2 if backward else size / 2).cast("int")
        others = F.array_distinct(F.array(half, *(F.floor((size + 1 + d) / 2 if backward else (size + d) / 2).cast("int") for d in (-1, 1))))
        return F.transform(others, lambda k: F.struct(
            F.lit(backward).alias("backward"), F.substring(text, F.lit(1), k).alias("half"), text.alias("word"), (k == half).alias("asks")
        ))

    lists = F.explode(F.concat(listed(False), listed(True)))
    return vocabulary.select("n", lists.alias("l")).select("l.backward", "l.half", "l.word", "n", "l.asks")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary(word, n)`` with near words: their number and the most frequent, (word, n_near, best).

    ``best`` is a struct (n, word); of equally frequent words it is the first in code-point order.
    """
    rows = stored(_halves(vocabulary), "half-lists")
    parts = max(1, rows.count() // LIST_WORDS)
    # A list longer than a task's share is split; its askers then visit every part of it.
    large = rows.groupBy("backward", "half").count().where(f"count > {LIST_WORDS}")
    large = large.select("backward", "half", F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("cuts"))
    rows = rows.join(F.broadcast(large), ["backward", "half"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "cuts").cast("int")
    visits = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("cuts") - 1)).otherwise(F.array(own))
    rows = rows.select("backward", "half", "word", "n", "asks", own.alias("own"), F.explode(visits).alias("cut"))
    rows = rows.withColumn("task", F.pmod(F.xxhash64("backward", "half", "cut"), F.lit(parts)).cast("int"))

    def search(group: pa.Table) -> pa.Table:
        columns = group.select(["backward", "half", "word", "n", "asks", "own", "cut"]).to_pydict()
        items = sorted(zip(*(columns[c] for c in ("backward", "half", "cut", "word", "n", "asks", "own"))))
        heads = [x[:3] for x in items]
        words, n = [x[3] for x in items], np.array([x[4] for x in items])
        changed = np.array([True] + [a != b for a, b in zip(heads[1:], heads)])
        groups = np.cumsum(changed) - 1
        begins = np.append(np.flatnonzero(changed), len(items))
        sorted_words = SortedWords(words, groups)
        there = np.array([x[2] == x[6] for x in items])  # a visitor is not part of the list's cut
        asking = np.flatnonzero([x[5] for x in items])
        kept = np.array([len(x[1]) for x in items])
        out: dict[str, tuple[int, int, str]] = {}
        for at in range(0, len(asking), ASKING):
            some = asking[at : at + ASKING]
            pairs = sorted_words.neighbours(some, begins[groups[some]], begins[groups[some] + 1], kept[some])
            for a, b in zip(*(x[there[pairs[1]]].tolist() for x in pairs)):
                mine, near = words[a], words[b]
                if items[a][0]:
                    mine, near = mine[::-1], near[::-1]
                    half = len(mine) // 2
                    if mine[:half] == near[:half]:
                        continue  # found from the front
                count, most, form = out.get(mine, (0, 0, ""))
                better = (-n[b], near) < (-most, form)
                out[mine] = (count + 1, int(n[b]), near) if better else (count + 1, most, form)
        rows = [(w, c, m, f) for w, (c, m, f) in out.items()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "most", "form"])

    found = rows.groupBy("task").applyInArrow(search, "word string, n_near bigint, most bigint, form string")
    first = F.min(F.struct((-F.col("most")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("f")).select(
        "word", "n_near", F.struct((-F.col("f.order")).alias("n"), F.col("f.form").alias("word")).alias("best")
    )


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead each word to the common form it is probably a variant of.

    ``words`` has a row per occurrence. Words of at least ``min_length`` letters
    and ``min_count`` occurrences take part. Two are near if one letter more,
    less or other tells them apart. A word's form is its most frequent near
    word (of equals the first in code-point order) if that has at least
    ``ratio`` times its occurrences, which must be over 1; its root is where the
    forms lead in the end. Returns (word, form, root, n, n_near, form_n), with
    NULL forms for words that have none and themselves as root. NULL and short
    words are left out; an empty table gives an empty one.
    """
    vocabulary = words.where(F.length(word) >= max(1, min_length)).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stored(vocabulary.where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary)
    formed = F.col("best.n") >= ratio * F.col("n")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, F.col("best.n")).alias("form_n"),
    ), "forms")
    # Occurrences grow by the ratio with every step, so chains are short; each round doubles the steps taken.
    steps = int(np.log(max(2, vocabulary.agg(F.max("n")).first()[0] or 2)) / np.log(ratio)) + 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
