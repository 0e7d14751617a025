"""Turning typed extraction requests into time bounds, or a reason to reject them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A typed date: four-digit year, one- or two-digit month and day, hyphens only.
TYPED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_typed_date(text: Column) -> Column:
    """The calendar date a request names, or NULL when it is malformed or not a real date."""
    return F.when(text.rlike(TYPED_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def is_last_day_request(front_end: Column, answer: Column) -> Column:
    """The terminal's answer 'y' in any case, or the web form's checked box."""
    cmd = (front_end == F.lit("cmd")) & (F.lower(answer) == F.lit("y"))
    web = (front_end == F.lit("web")) & (answer == F.lit("true"))
    return F.coalesce(cmd | web, F.lit(False))


def request_bounds(requests: DataFrame) -> DataFrame:
    """One row per request: mode, status and, when valid, inclusive UTC-clock bounds.

    Last-day requests span 00:00:00 of the day before the request through
    the request time.  Range requests from the terminal end at 00:00:00 of
    the end date; from the web form, at its last microsecond.
    """
    last_day = is_last_day_request(F.col("front_end"), F.col("last_day"))
    start_d = parse_typed_date(F.col("start_date"))
    end_d = parse_typed_date(F.col("end_date"))
    status = (
        F.when(last_day, F.lit("ok"))
        .when(start_d.isNull() | end_d.isNull(), F.lit("invalid_date"))
        .when(start_d > end_d, F.lit("reversed"))
        .otherwise(F.lit("ok"))
    )
    day_before = F.date_sub(F.to_date("requested_at"), 1).cast("timestamp_ntz")
    range_start = start_d.cast("timestamp_ntz")
    range_end = F.when(
        F.col("front_end") == F.lit("web"),
        F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), end_d.cast("timestamp_ntz")),
    ).otherwise(end_d.cast("timestamp_ntz"))
    ok = status == F.lit("ok")
    return requests.select(
        "run_id",
        "requested_at",
        F.when(last_day, F.lit("last_day")).otherwise(F.lit("range")).alias("mode"),
        status.alias("status"),
        F.when(ok, F.when(last_day, day_before).otherwise(range_start)).alias("start_at"),
        F.when(ok, F.when(last_day, F.col("requested_at")).otherwise(range_end)).alias("end_at"),
    )
