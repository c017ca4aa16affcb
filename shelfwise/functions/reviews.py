"""Column expressions for review ratings, votes and timestamps. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_RATINGS = (1, 2, 3, 4, 5)
SECONDS_PER_DAY = 86_400

# "[a, b]": a of b voters found the review helpful.
VOTES_PATTERN = r"\A\[([0-9]{1,9}), ([0-9]{1,9})\]\z"


def rating(rating_col: str = "overall") -> Column:
    """Return the star rating, or null if it is out of range."""
    return F.when(
        F.col(rating_col).between(STAR_RATINGS[0], STAR_RATINGS[-1]), F.col(rating_col)
    )


def parse_votes(votes_col: str = "helpful") -> tuple[Column, Column]:
    """Parse the helpful and total vote counts. Both are null if the string is malformed or helpful exceeds total."""
    helpful, total = (
        F.regexp_extract(votes_col, VOTES_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    is_valid = helpful <= total
    return F.when(is_valid, helpful), F.when(is_valid, total)


def utc_epoch_day(epoch_seconds: Column | str = "unix_review_time") -> Column:
    """Convert a Unix timestamp to days since the epoch, or null if it is outside the supported date range."""
    return F.floor(F.try_divide(epoch_seconds, F.lit(SECONDS_PER_DAY))).try_cast("int")


def utc_date(epoch_seconds: Column | str = "unix_review_time") -> Column:
    """Return the UTC date of a Unix timestamp in seconds."""
    return F.date_from_unix_date(utc_epoch_day(epoch_seconds))


def utc_year(epoch_seconds: Column | str = "unix_review_time") -> Column:
    """Return the UTC year of a Unix timestamp in seconds."""
    return F.year(utc_date(epoch_seconds))


def format_review_date(date: Column) -> Column:
    """Format a date to match the review data, for example ``03 7, 2019``."""
    month, day, year = (
        extract(date).cast("string") for extract in (F.month, F.dayofmonth, F.year)
    )
    return F.concat(F.lpad(month, 2, "0"), F.lit(" "), day, F.lit(", "), year)
