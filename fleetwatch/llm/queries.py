"""The corpus operators applied to the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import bpe, embeddings, exact_dedup, language_model, line_dedup, near_dedup, packing
from fleetwatch.llm import personal_data, quality, substrings, window_packing
from fleetwatch.llm.storage import table


def byte_level_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_vocabulary() -> str:
    """The vocabulary file without white space in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier lines repeat, and which lines went."""
    return line_dedup.drop_similar_lines(table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    path = byte_level_vocabulary()
    ids = table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of four fifths of them."""
    return language_model.score_documents(table(spark, folder, "documents"), "doc_id", "text", _fold(5) != 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents have in passages of 13 or more, and a digest of the rest."""
    kept = substrings.drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), byte_level_vocabulary())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one that stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    scores = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), _fold(4) != 2)
    return scores.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each document's text stays, and how many copies there are."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [
        F.expr(f"cast(size(filter(fixed, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind in personal_data.KINDS[: personal_data.FIXED]
    ]
    return found.select("doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 4096 tokens without padding."""
    return window_packing.pack_windows(table(spark, folder, "documents"), word_vocabulary())
