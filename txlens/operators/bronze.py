"""Raw feed to bronze: stamp, clean and deduplicate, keeping every field as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.operators import quality
from txlens.schemas import FEED_FIELDS


def load_stamp(loaded_at: dt.datetime | Column | None = None) -> Column:
    """The load time shared by every row of one load.

    ``current_timestamp()`` is evaluated once per query, so all rows share
    it; tests pass a fixed instant instead.
    """
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(loaded_at).cast("timestamp")


def stage_bronze(
    feed: DataFrame,
    source_file: str | None = None,
    loaded_at: dt.datetime | Column | None = None,
) -> DataFrame:
    """The 16 fields as text plus ``source_file`` and ``loaded_at``.

    ``source_file`` comes from the frame's own column when present, else
    from the argument.  Rows are neither dropped nor merged.
    """
    if "source_file" in feed.columns and source_file is None:
        file_col = F.col("source_file").cast("string")
    else:
        file_col = F.lit(source_file).cast("string")
    return feed.select(
        *[F.col(f).cast("string").alias(f) for f in FEED_FIELDS],
        file_col.alias("source_file"),
        load_stamp(loaded_at).alias("loaded_at"),
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """The cleaning chain, in order: drop negative or unreadable amounts, incomplete rows, copies."""
    return (
        feed.transform(quality.drop_negative_amounts)
        .transform(quality.drop_incomplete_rows)
        .transform(quality.drop_duplicate_rows)
    )


def bronze_transactions(feed: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Bronze: the cleaned feed, one row per distinct 16-field record, stamped with the load.

    ``source_file`` is the smallest file name among the record's copies, so
    a rerun on the same input picks the same one.
    """
    return stamp_records(feed.select(*FEED_FIELDS, "source_file").transform(clean_feed), loaded_at)


def stamp_records(records: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Bronze rows of cleaned, distinct records."""
    return records.select(*FEED_FIELDS, "source_file", load_stamp(loaded_at).alias("loaded_at"))
