"""Pipeline stages on rows that share a doc_id or have none. All texts and addresses are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def texts_after(spark, stage, rows, folder=""):
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], COLUMNS)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


@pytest.mark.parametrize("key", [1, None])
def test_stages_tell_rows_with_one_doc_id_apart(spark, key):
    one, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    assert texts_after(spark, pipeline.drop_near_duplicates, [(key, one), (key, one), (key, other)]) == [(key, one), (key, other)]
    left = texts_after(spark, pipeline.drop_repeated_lines, [(0, one), (key, one + "\nx y"), (key, other)])
    assert sorted(line for _, text in left for line in text.split("\n") if line) == sorted([one, "x y", other])
    redacted = texts_after(spark, pipeline.redact_personal_data, [(key, "to a.b@example.com now"), (key, "nothing private in here")])
    assert redacted == [(key, "nothing private in here"), (key, "to [EMAIL] now")]


def test_quality_scores_rows_without_a_doc_id(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, "some words"), (None, "other words"), (3, "more words"), (3, "yet more words")]
    # without labels every text scores 0.5 and stays
    assert len(texts_after(spark, pipeline.drop_low_quality, rows, str(tmp_path))) == 4


def test_documents_with_ids_of_their_own_are_not_stored_again(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "stored", lambda df, purpose: pytest.fail(f"stored once more as {purpose}"))
    one, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, one), (2, one), (3, other)]
    assert texts_after(spark, pipeline.drop_near_duplicates, rows) == [(1, one), (3, other)]
    assert texts_after(spark, pipeline.redact_personal_data, rows) == rows
