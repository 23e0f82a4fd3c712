"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_unlabelled_documents_stay(spark, odd_docs):
    too_long = odd_docs.where("length(text) > 20000 or lang is null")  # the model learns from shorter texts only
    for docs in (odd_docs.withColumn("lang", F.lit(None).cast("string")), too_long):
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        expected = docs.where("text rlike '[a-z]'")
        assert kept.columns == docs.columns and expected.count() > 1
        assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    text, other, third = (" ".join(f"{name}{i}" for i in range(300)) for name in ("a", "b", "c"))
    rows = [(1, text), (2, text.upper()), (2, other), (2, other), (None, text + " "), (None, third), (None, third.upper()),
            (None, third), (3, None), (3, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 4 and {(1, text), (2, other)} < {tuple(r) for r in kept}
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept if r.text not in (text, other)) == [(0, third), (3, "")]
