"""The corpus pipeline on the smallest delivered tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Extra columns with names that the stages use themselves.
    docs = docs.withColumns({c: F.lit(7) for c in ("target", "part", "copies", "taken", "source_size", "keep", "removed_lines", "size", "shard")})
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.count() > 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_duplicates_go_by_text_and_not_by_id(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(20)) for w in "abc")
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, b), (4, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (1, b), (None, c), (4, ""), (4, None)]))
