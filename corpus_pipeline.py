"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir), works on all documents that the
stage before kept, and returns a DataFrame that is written as Parquet and
read again by the next one.  All but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import line_dedup, mixing, ngram_join, packing, quality
from txlens.llm.queries import read_tokenizer
from txlens.llm.scratch import Scratch
from txlens.operators.keys import assign_surrogate_keys


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _apart(docs: DataFrame) -> DataFrame:
    """What stages read, and all columns but the text as one, so that no extra column meets a name that a stage adds."""
    return docs.select("doc_id", "text", "source", "lang", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_document"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, with the length of the text as it is now."""
    return _with_length(rows.select("_document.*", "text")).select(*[F.col(f"`{c}`") for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects; without labels all stay."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _together(quality.score_quality(_apart(docs), model).filter("keep"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document has; a document that loses all its words goes."""
    cut = line_dedup.remove_repeated_lines(_apart(docs))
    emptied = (F.col("removed_lines") > 0) & (mixing.count_words(F.col("text")) == 0)
    return _together(cut.filter(~emptied), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates; documents without an id come last.

    Rows are told apart by a number of their own, so different texts with equal ids all stay.
    """
    order = {"_no_id": F.col("doc_id").isNull(), "_digest": F.xxhash64("text")}
    numbered = assign_surrogate_keys(docs.withColumns(order), ["_no_id", "doc_id", "_digest"], key="_row")
    rows = Scratch(spark).store(numbered.select("_row", *docs.columns))
    groups = ngram_join.near_duplicate_components(rows, key="_row", n_words=5, percent=80)
    copies = groups.filter("_row != component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words its weight asks for; a document comes as often as it is taken."""
    sized = _apart(docs).withColumn("_words", mixing.count_words(F.col("text")))
    return _together(mixing.materialise_mix(mixing.mix_sources(sized, size="_words")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most 4096 tokens with the sources' mixture."""
    return packing.pack_documents(docs, read_tokenizer(), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
