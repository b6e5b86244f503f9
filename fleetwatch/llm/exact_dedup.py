"""Exact document deduplication that no oversized group of copies can slow down.

Copies are combined in three steps, each comparing whole texts: within each
input partition (Spark's partial aggregation), then among the rows that share a
text and one of a number of random salts, and last among the salts' winners. A
text that fills a third of the table therefore meets as at most ``salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """For every document, which copy of its text stays: the one with the largest key.

    Returns (``key``, keep_id, group_size, kept, text_sha256), a row per input
    row. Texts are equal when identical byte for byte; NULL counts as the
    empty text. Rows that repeat a key stay separate rows of one group.
    An empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.withColumn("_digest", F.unhex(F.sha2("_text", 256)))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("_key"), F.lit(salts)).cast("int"))
    salted = rows.groupBy("_digest", "_text", "_salt").agg(
        F.max("_key").alias("_keep"), F.count("*").alias("_n")
    )
    groups = salted.groupBy("_digest", "_text").agg(F.max("_keep").alias("_keep"), F.sum("_n").alias("_n"))
    # The result goes back to each salt, so that the copies of one text also leave in several tasks.
    shared = groups.where("_n > 1").select("_digest", "_keep", "_n", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    return rows.drop("_text").join(shared, ["_digest", "_salt"], "left").select(
        F.col("_key").alias(key),
        F.coalesce("_keep", "_key").alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_keep") == F.col("_key"), F.lit(True)).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
