"""Column expressions that read the feed's untyped text.

All of them are built-in Spark expressions (no Python per row), and all use
``try_cast`` so a malformed value becomes null instead of failing the job
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a missing cell in the export: the empty string plus the
# default missing-value tokens of the pandas CSV reader.  Matching is exact
# and case-sensitive, without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The only accepted shape of an event time: 'yyyy-MM-dd HH:mm:ss'.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A decimal number of any size, blanks around it aside; below zero it has a minus and a digit other than 0.
NUMBER_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"
BELOW_ZERO_PATTERN = r"^[\x00-\x20]*-[0.]*[1-9]"

INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """The text itself, or null when it is null or a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def read_number(c: str | Column) -> Column:
    """Trimmed text read as an exact decimal number, null when unreadable."""
    return F.trim(_col(c)).try_cast("decimal(38,10)")


def read_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Trimmed text as decimal(precision, scale), rounded half up; null if unreadable or too large."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def read_whole(c: str | Column, low: int | None = None, high: int = INT_MAX) -> Column:
    """Text read as a number rounded half up to a whole, as int; null outside ``low..high``.

    ``1e2`` reads as 100 and ``45.5`` as 46.
    """
    whole = F.trim(_col(c)).try_cast("decimal(38,0)")
    ok = whole <= F.lit(high)
    ok = ok & (whole >= F.lit(low if low is not None else -INT_MAX - 1))
    return F.when(ok, whole.cast("int"))


def read_wallclock(c: str | Column) -> Column:
    """Text as a wall-clock timestamp when it is exactly 'yyyy-MM-dd HH:mm:ss' and a real instant.

    Impossible days such as 02-30 and hours such as 25 give null, as do other
    layouts (slashes, day first, a 'T' separator, date only).
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def is_negative_amount(c: str | Column) -> Column:
    """True when the text reads as a number below zero, whatever its size; never null."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN) & _col(c).rlike(BELOW_ZERO_PATTERN), F.lit(False))


def is_readable_non_negative(c: str | Column) -> Column:
    """True when the text reads as a number at or above zero, whatever its size; never null."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN) & ~_col(c).rlike(BELOW_ZERO_PATTERN), F.lit(False))
