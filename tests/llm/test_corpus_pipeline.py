"""Stages of the corpus pipeline on rows that are repeated or lack an id."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlake.llm import embedding_duplicates, fingerprints, near_duplicates, repeated_passages

# Made-up texts without a common passage.
TEXTS = {i: " ".join(f"{word}{i}" for word in ("river", "stone", "night", "glass", "seven", "under")) for i in range(4)}


def documents(spark, ids):
    rows = [(i, TEXTS[i or 0], "en", "web", len(TEXTS[i or 0])) for i in ids]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("stage, copies", [(corpus_pipeline.keep_one_of_each_group, 1), (corpus_pipeline.cut_repeated_passages, 5)])
def test_repeated_rows_do_not_multiply(spark, stage, copies):
    docs = documents(spark, [0, 1, 2, 3, 3, 3, 3, 3])
    got = stage(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == {(i, t): copies if i == 3 else 1 for i, t in TEXTS.items()}


def test_rows_without_an_id_stay_in_every_stage(spark):
    docs = documents(spark, [0, 1, None, None])
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        got = stage(spark, docs, "").collect()
        assert Counter((r.doc_id, r.text) for r in got) == {(0, TEXTS[0]): 1, (1, TEXTS[1]): 1, (None, TEXTS[0]): 2}


def test_the_mix_takes_documents_without_an_id_one_by_one(spark):
    # Made-up sources: the smaller enters the mix twice, the larger one and a third times.
    docs = spark.range(400).select(
        F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 300, "b").otherwise("a").alias("source"), F.lit(8).cast("long").alias("n_chars"))
    taken = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert taken.columns == docs.columns and taken.where("doc_id is not null").isEmpty()
    assert abs(taken.count() - 600) <= 2


def test_rows_without_an_id_link_with_nothing(spark, scratch):
    docs = documents(spark, [0, None, None])
    near = Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect())
    assert near == {(0, 0, 0): 1, (None, None, 0): 2}
    left = Counter((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in repeated_passages.remove_repeats(docs, 20).collect())
    assert left == {(0, TEXTS[0], 0): 1, (None, TEXTS[0], 0): 2}
    vectors = spark.createDataFrame([(1, "x", [1.0, 2.0]), (None, "x", [1.0, 2.0])], "vec_id long, label string, embedding array<double>")
    linked = embedding_duplicates.near_duplicates(vectors).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {tuple(r) for r in linked} == {(1, 0, 1, True), (None, 0, None, True)}
    docs.write.parquet(f"{scratch}/documents.parquet")
    printed = fingerprints.edited_fingerprints(spark, scratch).collect()
    assert Counter(r.doc_id for r in printed) == {0: 1, None: 2} and len({r.fingerprint for r in printed}) == 1


def test_stages_leave_other_columns_alone(spark):
    names = ("score", "lang_pred", "left", "left_text", "given_id", "doc", "copies", "hash", "id", "bucket")
    docs = documents(spark, [0, 1, 2, None]).withColumns({name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(9))) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        rows = got.collect()
        assert rows and all(r[name] == f"{name}{9 if r.doc_id is None else r.doc_id}" for r in rows for name in names)


def test_stages_take_an_empty_table(spark):
    none = documents(spark, [0]).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").isEmpty(), name
