"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import line_dedup, near_dedup, packing, personal_data, quality
from fleetwatch.llm.queries import byte_level_vocabulary
from fleetwatch.llm.storage import stored, table


ROW = "_row"


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and a column that tells their rows apart, in the order of doc_id.

    That is doc_id itself, unless rows share one or have none: only then are
    the texts sorted and stored once more, with a number per row.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    ordered = docs.orderBy("doc_id", F.xxhash64("text"))
    return stored(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered"), ROW


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more, learned from all labels."""
    rows, row = told_apart(docs)
    scores = quality.score_quality(rows, table(spark, sf_dir, "labels"), F.lit(True), row=row)
    return rows.join(scores.where("score >= 0.5"), row, "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that earlier lines repeat or nearly repeat; ``n_chars`` follows the text."""
    rows, row = told_apart(docs)
    left = line_dedup.drop_similar_lines(rows, key=row).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows, row = told_apart(docs)
    kept = near_dedup.near_duplicates(rows, key=row).where("kept")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    rows, row = told_apart(docs)
    found = personal_data.find_personal_data(rows, key=row).select(row, "spans").where("size(spans) > 0")
    joined = rows.join(found, row, "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(personal_data.redact("text", "spans"))
    return joined.withColumn("text", text).select(docs.columns).withColumn(
        "n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return packing.pack(docs, byte_level_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
