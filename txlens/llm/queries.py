"""Corpus jobs over a folder of tables: each function takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import (
    chat_windows,
    collocations,
    fingerprints,
    license_scan,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    sharded_lloyd,
    sharding,
    vector_search,
)
from txlens.llm import personal_data as pii


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    docs = _documents(spark, folder).select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, beside that of an edited version and of the next document.

    The edited version swaps the second half of the text for the beginning
    of the next document, to show how far a fingerprint follows an edit.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, folder).select("doc_id", text.alias("text"))
    pairs = fingerprints.with_next_row(docs, "doc_id", ["text", "print"], {"print": fingerprints.winnow(F.col("text"))})
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), n_chars - half), F.left(F.col("next.text"), half))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_print", fingerprints.winnow(F.col("edited")))
    return pairs.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next.print")).alias("near_next"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, "doc_id", n_shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_documents(spark, folder)).drop("blocks")


def read_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, each with the corpus's mixture of sources."""
    pieces = packing.pack_documents(_documents(spark, folder), read_tokenizer(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest whole-number inner product for every fiftieth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vector_search.whole_number_vectors(table, "vec_id", "embedding")
    return vector_search.top_k_inner_product(vectors.filter(F.col("id") % 50 == 0), vectors, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a classifier co-trained on the labelled ones, and whether it is worth keeping."""
    docs = _documents(spark, folder)
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs.select("doc_id", "text", "source", "lang"), model).drop("text", "source", "lang")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 50 words or more that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their four-word shingles."""
    return ngram_join.near_duplicate_components(_documents(spark, folder), n_words=4, percent=85)


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers in every document."""
    tagger = pii.train_tagger(pii.labelled_examples(4000))
    found = pii.find_personal_data(_documents(spark, folder), tagger)

    def joined(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(_of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def read_token_ranks(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary of a byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="ascii")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns, learnt text and length of every conversation, read back from its training windows."""
    count = chat_windows.TokenCounter(read_token_ranks())
    return chat_windows.conversation_digests(chat_windows.format_conversations(conversations, count))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words keep company most above chance."""
    return collocations.find_collocations(_documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors of 64 components, with each vector's squared distance and the sums of these."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vector_search.whole_number_vectors(table, "vec_id", "embedding", scale=1024).filter(F.size("vector") == 64)
    found, centroids = sharded_lloyd.cluster_vectors(vectors, sharded_lloyd.first_by_digest(vectors, 8, "3:"), rounds=10)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    # One row per cluster.
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
