"""Hourly ticket-event counts and point-in-time backlog snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timeops import day_start, event_day, hour_label, micros_between, ntz_literal

COUNTED_STATUSES = ("open", "new")


def filter_through_period_end(events: DataFrame, period_end: str | dt.datetime) -> DataFrame:
    """Events stamped at or before ``period_end``; rows without a time drop out.

    The report's period has no lower bound: events from before its start
    are part of the backlog.  The comparison reaches the Parquet scan.
    """
    return events.where(F.col("created_at") <= ntz_literal(period_end))


def filter_hours(events: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Events whose hour of day is listed."""
    return events.where(F.hour("created_at").isin(*[int(h) for h in hours]))


def hourly_status_counts(events: DataFrame, statuses: Sequence[str] = COUNTED_STATUSES) -> DataFrame:
    """Per (day, hour) with any timed event: event rows in 'open', in 'new', and both.

    Every row counts, repeats and one ticket several times included; an hour
    whose events carry only other statuses gives zeros.  A two-level hash
    aggregate: partial counts per task, one small shuffle of (day, hour) keys.
    """
    open_status, new_status = statuses
    counts = (
        events.where(F.col("created_at").isNotNull())
        .groupBy(event_day("created_at").alias("day"), F.hour("created_at").alias("hour"))
        .agg(
            F.count_if(F.col("value_status") == F.lit(open_status)).alias("Tickets_Open"),
            F.count_if(F.col("value_status") == F.lit(new_status)).alias("Tickets_New"),
        )
    )
    label = F.concat(
        F.col("day").cast("string"), F.lit(" "), F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00:00")
    )
    return counts.select(
        label.alias("Date"),
        "Tickets_Open",
        "Tickets_New",
        (F.col("Tickets_Open") + F.col("Tickets_New")).alias("Total"),
    )


def sort_chronological(report: DataFrame, column: str) -> DataFrame:
    """A report ordered by its date column, ascending."""
    return report.orderBy(F.col(column).asc())


def hourly_backlog(
    events: DataFrame,
    period_end: str | dt.datetime,
    hours: Sequence[int] = (0, 7),
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """The hourly backlog report: counts of event rows stamped in the listed hours.

    Despite its name this counts status *events* within each hour; nothing
    carries over between hours (see ``backlog_snapshots`` for that).
    """
    kept = filter_hours(filter_through_period_end(events, period_end), hours)
    return sort_chronological(hourly_status_counts(kept, statuses), "Date")


def snapshot_instants(first_day: dt.date, last_day: dt.date, hours: Sequence[int]) -> list[dt.datetime]:
    """The snapshot times: each listed hour of each day from ``first_day`` to ``last_day``."""
    out = []
    day = first_day
    while day <= last_day:
        out.extend(dt.datetime.combine(day, dt.time(int(h))) for h in sorted(hours))
        day += dt.timedelta(days=1)
    return out


def backlog_snapshots(
    events: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    hours: Sequence[int] = (0, 7),
    statuses: Sequence[str] = COUNTED_STATUSES,
) -> DataFrame:
    """Tickets in 'open' / 'new' at each snapshot instant, each ticket's last status carried forward.

    A ticket's status at instant s is that of its latest timed, non-NULL
    status row at or before s (greatest event_id among ties).  Instead of
    a window over each ticket's whole history, every row is assigned to the
    first snapshot at or after it; one aggregation per (ticket, snapshot)
    keeps the slot's last status, so a ticket with millions of rows shrinks
    to at most one row per snapshot before anything is ordered.  Each kept
    status then holds from its snapshot until the ticket's next non-empty
    one; those intervals become +1/-1 deltas that a running sum over the
    few snapshots turns into counts.
    """
    open_status, new_status = statuses
    instants = snapshot_instants(first_day, last_day, hours)
    spark = events.sparkSession
    grid = spark.createDataFrame(
        [(i, ts) for i, ts in enumerate(instants)], "slot int, instant timestamp_ntz"
    )
    last_slot = len(instants) - 1

    # Slot of a row: index of the first snapshot at or after its time.  With
    # the listed hours h_0 < ... < h_(H-1), a row on day d whose clock time
    # lies after j of them belongs to slot (d - first_day) * H + j; rows
    # before the first snapshot fall into slot 0.  Arithmetic, not a lookup,
    # so the cost per row does not grow with the number of snapshots.
    t = F.col("created_at")
    hours_sorted = sorted(int(h) for h in hours)
    since_midnight = micros_between(day_start(t), t)
    after = sum(
        (since_midnight > F.lit(h * 3_600_000_000)).cast("int") for h in hours_sorted
    )
    day_index = F.datediff(event_day(t), F.lit(first_day.isoformat()).cast("date"))
    slot_expr = F.greatest(day_index * F.lit(len(hours_sorted)) + after, F.lit(0))

    timed = events.where(t.isNotNull() & F.col("value_status").isNotNull())
    per_slot = (
        timed.where(t <= ntz_literal(instants[last_slot]))
        .select("ticket_id", slot_expr.alias("slot"), "created_at", "event_id", "value_status")
        .groupBy("ticket_id", "slot")
        .agg(F.max_by("value_status", F.struct("created_at", "event_id")).alias("status"))
    )
    by_ticket = Window.partitionBy("ticket_id").orderBy("slot")
    # The window sees every slot of a ticket, also those in other statuses,
    # so lead() is taken before the status filter.
    spans = (
        per_slot.select(
            "slot",
            "status",
            F.coalesce(F.lead("slot").over(by_ticket), F.lit(last_slot + 1)).alias("until"),
        )
        .where(F.col("status").isin(open_status, new_status))
    )
    deltas = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("slot").alias("slot"), F.lit(1).alias("d"), "status"),
                F.struct(F.col("until").alias("slot"), F.lit(-1).alias("d"), "status"),
            )
        ).alias("e")
    ).select("e.*")
    per_instant = deltas.groupBy("slot").agg(
        F.sum(F.when(F.col("status") == open_status, F.col("d")).otherwise(0)).alias("d_open"),
        F.sum(F.when(F.col("status") == new_status, F.col("d")).otherwise(0)).alias("d_new"),
    )
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (
        grid.join(per_instant, "slot", "left")
        .select(
            "slot",
            "instant",
            F.sum(F.coalesce("d_open", F.lit(0))).over(running).cast("bigint").alias("Tickets_Open"),
            F.sum(F.coalesce("d_new", F.lit(0))).over(running).cast("bigint").alias("Tickets_New"),
        )
    )
    return counts.select(
        hour_label("instant").alias("Date"),
        "Tickets_Open",
        "Tickets_New",
        (F.col("Tickets_Open") + F.col("Tickets_New")).alias("Total"),
    ).orderBy("Date")
