"""Removal of repeated and nearly repeated lines by an exact set-similarity join, in Spark SQL functions only.

A line is the set of its words, ordered by rarity. Each word that only one of
two sets has breaks at most two of the other words' neighbourhoods, so two sets
of Jaccard similarity ``t`` must have a pair of neighbouring words in common
within short prefixes of both. Such pairs are rare: most lines share none and
are done after one grouping. Lines that share one are compared from the
earliest on, and only until nothing earlier can be similar. Before that, parity
sketches exclude those that differ in too many words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import free_finished_steps, passing_tables, stored

#: Words are counted in this many hash classes, so the order of rarity has a fixed size.
RARITY_CLASSES = 1 << 16
#: Lines are grouped by their keys in this many turns, each for its share of the keys, which lowers the disk they take.
TURNS = 2
#: Parts of a parity sketch: bit b of part p tells whether an odd number of the set's words fall there.
PARITY = ("p0", "p1")
#: How many times as many of a key's earliest lines each round of comparing covers.
WIDENING = 8


def _words(text: Column) -> Column:
    """Words between spaces; runs of spaces leave empty ones."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.split(text, " ")


def _word_set(line: str) -> Column:
    """64-bit hashes of a line's different words."""
    hashed = F.transform(_words(F.col(line)), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(hashed, F.xxhash64(F.lit(""))))


def _rarity(documents: DataFrame, text: str) -> Column:
    """A constant array: for each hash class of words, how common it is, from 1 (rarest) to 127."""
    words = documents.select(F.explode(_words(F.col(text))).alias("w"))
    counted = words.groupBy(F.xxhash64("w").bitwiseAND(RARITY_CLASSES - 1).alias("c")).count()
    levels = [1] * RARITY_CLASSES
    for c, n in counted.toLocalIterator():
        levels[c] = min(127, 4 * n.bit_length() + (n << 2 >> n.bit_length() - 1 & 3))
    return F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<bigint>")


def _n_keys(similarity: float) -> str:
    """SQL for how many keys a set of ``n`` words needs, so that every similar set has one of them too."""
    # A similar set lacks up to (1 - similarity) * n of the words; each of them breaks two pairs or one single word.
    return f"cast(floor({(2 if similarity > 0.5 else 1) * (1 - similarity)}D * n + 1e-9D) as int) + 1"


def line_sets(documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """One row per line: its position, an identity of its word set, its size, rarest words and parity sketch."""
    levels = _rarity(documents, text)

    def by_rarity(h: Column) -> Column:
        level = F.get(levels, h.bitwiseAND(RARITY_CLASSES - 1).cast("int"))
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    lines = documents.select(F.col(key).alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "content"))
    odd = "aggregate(s, 0L, (p, x) -> p ^ shiftleft(cast((x & 64) = {} as bigint), cast(x & 63 as int)))"
    sets = lines.select("doc", "line", F.sort_array(F.transform(_word_set("content"), by_rarity)).alias("s")).withColumn("n", F.size("s"))
    return sets.select(
        "doc", "line", F.xxhash64("s").alias("id"), F.hash("s").alias("id2"), "n",
        F.expr(f"transform(slice(s, 1, {_n_keys(similarity)} + 1), x -> cast(x & 2147483647 as int))").alias("prefix"),
        *(F.expr(odd.format(i << 6)).alias(c) for i, c in enumerate(PARITY)),
    )


def _shared_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """The keys that several sets have: (key, at, n, i, rank), with the key's place in the set and the set's among the key's."""
    following = "slice(prefix, 2, size(prefix))" if similarity > 0.5 else "array()"  # after the last word comes nothing
    keys = f"zip_with(prefix, {following}, (x, y) -> shiftleft(cast(x as bigint), 31) | coalesce(cast(y as bigint), 0L))"
    keyed = sets.select("at", "n", F.expr(f"posexplode(slice({keys}, 1, {_n_keys(similarity)}))").alias("i", "key"))
    order = Window.partitionBy("key").orderBy("at")
    ranked = [
        stored(
            keyed.where(F.pmod("key", F.lit(TURNS)) == turn)
            .select("*", F.row_number().over(order).alias("rank"), F.lead("at").over(order).alias("next"))
            .where("rank > 1 or next is not null").drop("next"),
            "shared-keys",
        )
        for turn in range(TURNS)
    ]
    return reduce(DataFrame.unionByName, ranked)


def _few_differences(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (at, of) whose parity sketches differ in no more bits than similar sets may differ in words."""
    a, b = (sets.select(F.col("at").alias(c), F.struct("n", *PARITY).alias(side)) for c, side in (("at", "a"), ("of", "b")))
    differing = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in PARITY)
    few = f"{1 + similarity}D * ({differing}) <= {1 - similarity}D * (a.n + b.n) + 1e-6D"
    return pairs.join(a, "at").join(b, "of").where(few).select("at", "of")


def _asked_words(documents: DataFrame, key: str, text: str, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The word sets (at, words) that pairs of sets name."""
    asked = pairs.select(F.explode(F.array("at", "of")).alias("at")).distinct()
    asked = asked.join(sets.select("at", "doc", "line"), "at").groupBy("doc").agg(F.collect_list(F.struct("at", "line")).alias("wanted"))
    asked = stored(asked, "asked-lines")  # its size is known from here on, so a small one is broadcast
    texts = documents.select(F.col(key).alias("key"), F.split(text, "\n").alias("lines"))
    found = texts.join(asked, F.col("key").eqNullSafe(F.col("doc"))).select("lines", F.explode("wanted").alias("w"))
    found = found.select("w.at", F.get("lines", F.col("w.line")).alias("content"))
    return stored(found.select("at", _word_set("content").alias("words")), "line-words")


def _similar(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The earliest truly similar set of each ``at``, by all their words."""
    both = pairs.join(words.withColumnRenamed("words", "a"), "at").join(words.select(F.col("at").alias("of"), F.col("words").alias("b")), "of")
    shared = F.size(F.array_intersect("a", "b"))
    near = both.where(shared * (1 + similarity) >= similarity * (F.size("a") + F.size("b")) - 1e-9)
    return stored(near.groupBy("at").agg(F.min("of").alias("of")), "similar-lines")


def _earliest_similar(documents: DataFrame, key: str, text: str, sets: DataFrame, similarity: float) -> DataFrame:
    """For each set with a similar earlier one, the earliest: (at, of).

    Every set first meets the earliest set of each of its keys, then those up
    to the eighth, and so on. A similar one that is found is a bound: from then
    on only still earlier sets matter. In a large group of like lines nearly all
    are settled by the first one, so the group never becomes pairs.
    """
    shared = _shared_keys(sets, similarity)
    waiting = shared.where("rank > 1").select("key", "at", "n", "i", F.col("at").alias("bound"))
    found, low, high = [], 0, 1
    while True:
        pairs = waiting.alias("a").join(shared.where(f"rank > {low} and rank <= {high}").alias("b"), F.expr(f"""
            a.key = b.key and b.at < a.bound and least(a.n, b.n) >= {similarity}D * greatest(a.n, b.n) - 1e-9D
            and {1 + similarity}D * (least(a.i, b.i) + least(a.n - a.i, b.n - b.i)) >= {similarity}D * (a.n + b.n) - 1e-9D
        """)).select("a.at", F.col("b.at").alias("of"))
        pairs = stored(pairs.distinct(), "line-pairs")
        pairs = stored(_few_differences(pairs, sets, similarity), "like-lines")
        found.append(_similar(pairs, _asked_words(documents, key, text, pairs, sets), similarity))
        # A key stays open for a set while its next member is earlier than what the set has found.
        following = shared.where(f"rank = {high + 1}").select("key", F.col("at").alias("next"))
        waiting = waiting.join(following, "key").where("next < bound").join(found[-1], "at", "left")
        waiting = waiting.withColumn("bound", F.coalesce("of", "bound")).where("next < bound").drop("next", "of")
        waiting = stored(waiting, "open-lines")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found).groupBy("at").agg(F.min("of").alias("of"))
        low, high = high, high * WIDENING


def similar_lines(documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Each line that an earlier one repeats or nearly repeats: (doc, line, of_doc, of_line)."""
    lines = stored(line_sets(documents, key, text, similarity), "lines").where("n > 0")
    identity = ["id", "id2", "n"]
    sets = stored(lines.groupBy(*identity).agg(
        F.min(F.struct("doc", "line", "prefix", *PARITY)).alias("first"), F.count("*").alias("copies"),
    ).select(*identity, "copies", "first.*"), "line-sets")
    # Numbers in the order of the sets' first lines stand for them from here on.
    sets = stored(sets.orderBy("doc", "line").withColumn("at", F.monotonically_increasing_id()), "line-sets")
    earlier = _earliest_similar(documents, key, text, sets, similarity)

    places = sets.select(F.col("at").alias("of"), F.struct("doc", "line").alias("place"))
    matched = sets.join(earlier, "at", "left").where("copies > 1 or of is not null")
    matched = matched.select(*identity, F.coalesce("of", "at").alias("of")).join(places, "of")
    return lines.select("doc", "line", *identity).join(matched, identity).where(F.struct("doc", "line") > F.col("place")).select(
        "doc", "line", F.col("place.doc").alias("of_doc"), F.col("place.line").alias("of_line")
    )


def drop_similar_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """Remove every line whose word set an earlier line has with Jaccard similarity ``similarity`` or more.

    Returns the documents with ``text`` reduced to the lines that stay and two
    more columns: n_lines, and removed, a list of (line, of_doc, of_line) that
    names the earliest similar line for each removed one. Lines are ordered by
    document key, then by position, counted from 0, and are judged on the
    input: a removed line still counts as an earlier one. Lines without words
    always stay. A NULL text stays NULL with no lines. Rows that repeat a key
    count as one document whose lines do not precede each other.
    """
    with passing_tables(documents.sparkSession):
        dropped = stored(similar_lines(documents, key, text, similarity).distinct(), "dropped-lines")
    free_finished_steps(documents.sparkSession)
    dropped = dropped.groupBy(F.col("doc").alias("_doc")).agg(
        F.sort_array(F.collect_list(F.struct("line", "of_doc", "of_line"))).alias("_removed")
    )
    lines = F.split(F.col(text), "\n")
    gone = F.transform("_removed", lambda r: r["line"])
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(gone, i)), "\n")
    none = F.array().cast("array<struct<line:int,of_doc:" + dict(documents.dtypes)[key] + ",of_line:int>>")
    joined = documents.join(dropped, F.col(key).eqNullSafe(F.col("_doc")), "left")
    return joined.select(
        *[F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else documents[c] for c in documents.columns],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("_removed", none).alias("removed"),
    )
