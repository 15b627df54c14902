"""The raw transaction feed: CSV files by header, or the delivered feed table.

Both paths yield the same raw frame: the 16 CSV fields as text, with
missing-value tokens turned into nulls, plus ``source_file``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.parse import missing_to_null
from txlens.schemas import FEED_FIELDS, FEED_HEADERS

# A line that holds these fields' names is a header; other columns may stand beside them.
REQUIRED_FIELDS = ("transaction_id", "account_id", "transaction_amount")


def header_key(name: str) -> str:
    """Header spelling folded for matching: case, spaces and underscores ignored."""
    return re.sub(r"[\s_]+", "", name).lower()


def _fold(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"[\s_]+", ""))


# Folded spelling of each field's header.  'IP Address', 'IP_Address',
# 'ip_address' and 'IpAddress' all fold to 'ipaddress'.
FIELD_KEYS = {f: header_key(h) for h, f in zip(FEED_HEADERS, FEED_FIELDS)}


def normalize_feed(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in the 16 fields; other columns pass through."""
    return df.withColumns({f: missing_to_null(F.col(f)) for f in FEED_FIELDS})


def raw_feed(feed_table: DataFrame) -> DataFrame:
    """The delivered feed table as the raw feed: 16 fields with missing cells as null, plus its metadata."""
    return normalize_feed(feed_table)


def _csv_width(spark: SparkSession, paths: list[str]) -> int:
    """Columns of the widest header among the files; at least one per field."""
    line = F.regexp_replace(F.lower("value"), r"[\s_]+", "")
    header = F.lit(True)
    for f in REQUIRED_FIELDS:
        header &= line.contains(FIELD_KEYS[f]) | line.contains(header_key(f))
    commas = F.length("value") - F.length(F.replace(F.col("value"), F.lit(",")))
    widest = spark.read.text(paths).filter(header).agg(F.max(commas + 1)).first()[0]
    return max(widest or 0, len(FEED_FIELDS))


def read_feed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headed, quoted CSV files of the export into the 16 raw text fields.

    Every line is read positionally as text, each file's header line is
    recognised by its names (ignoring case, spaces and underscores), and a
    join on the file path maps every record's positions to fields.  Files may
    therefore order their columns differently and carry any number of other
    columns, which are ignored; a short look at the header lines finds the
    widest file.  Doubled quotes escape a quote and quoted fields may
    span lines.  ``source_file`` is the name of the file the record came from.
    """
    paths = [path] if isinstance(path, str) else list(path)
    width = _csv_width(spark, paths)
    positional = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    lines = (
        spark.read.schema(positional)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .select(
            F.array(*[F.col(f"c{i}") for i in range(width)]).alias("cells"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("source_file"),
        )
    )
    folded = F.transform("cells", lambda c: _fold(c))
    is_header = F.lit(True)
    for f in REQUIRED_FIELDS:
        named = F.arrays_overlap(folded, F.array(F.lit(FIELD_KEYS[f]), F.lit(header_key(f))))
        is_header &= F.coalesce(named, F.lit(False))
    headers = (
        lines.filter(is_header)
        .select("file_path", folded.alias("keys"))
        .dropDuplicates(["file_path"])
        .select(
            "file_path",
            *[
                F.greatest(
                    F.array_position("keys", FIELD_KEYS[f]), F.array_position("keys", header_key(f))
                ).alias(f"pos_{f}")
                for f in FEED_FIELDS
            ],
        )
    )
    records = lines.filter(~is_header).join(headers, "file_path", "inner")
    fields = {f: F.get("cells", F.col(f"pos_{f}") - 1) for f in FEED_FIELDS}
    out = records.select(*[fields[f].alias(f) for f in FEED_FIELDS], "source_file")
    return normalize_feed(out)
