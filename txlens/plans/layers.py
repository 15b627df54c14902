"""The medallion layers of one feed, built lazily from a folder of delivered tables.

``FeedLayers`` reads the feed once per query plan and exposes bronze and the
three silver tables as DataFrames; reports take them as arguments.  In
production the same frames are written once (see ``txlens.plans.jobs``) and
reports read the stored gold snapshot instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import bronze as bronze_ops
from txlens.operators import silver as silver_ops
from txlens.session import materialize
from txlens.sources.feed import raw_feed
from txlens.sources.tables import FEED, read_table


@dataclass
class FeedLayers:
    """Bronze and silver frames derived from one raw feed frame."""

    feed: DataFrame
    loaded_at: dt.datetime | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> "FeedLayers":
        return cls(raw_feed(read_table(spark, folder, FEED)), loaded_at)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze, written once as Parquet in the checkpoint folder.

        Every silver table reads bronze; storing it runs the cleaning
        shuffle once instead of once per reader and hands the optimizer a
        short plan instead of the raw feed's long expression chain.
        """
        return materialize(bronze_ops.bronze_transactions(self.feed, self.loaded_at), "bronze")

    @cached_property
    def typed(self) -> DataFrame:
        return silver_ops.build_transactions(self.bronze)

    @cached_property
    def locations(self) -> DataFrame:
        return silver_ops.build_locations(self.bronze)

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts, stored: Spark splits a busy account's rows in a join only when the other side is no aggregate."""
        return materialize(silver_ops.build_accounts(self.bronze), "accounts")

    @cached_property
    def transactions(self) -> DataFrame:
        return silver_ops.resolve_locations(self.typed, self.bronze, self.locations)
