"""Cleaning ticket events, and each ticket's history of statuses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timeops import event_day, hour_label, micros_between, ntz_literal
from deskpulse.operators.medians import exact_medians
from deskpulse.operators.resolution import busy_tickets, is_busy
from deskpulse.session import fresh_path, store

STATUSES = ("new", "open", "pending", "hold", "solved", "closed")

MICROS_PER_MINUTE = 60_000_000


def clean_status(status: Column) -> Column:
    """A status without outer spaces, its ASCII letters in lower case, 'on-hold' as 'hold'."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.trim(status), upper, upper.lower())
    return F.when(plain == "on-hold", F.lit("hold")).otherwise(plain)


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event, judged by ``judge_events``."""
    return judge_events(events.dropDuplicates(["event_id"]))


def judge_events(events: DataFrame) -> DataFrame:
    """Events with their cleaned status, or with the ``reason`` no report can use them.

    Reasons are 'no_time', 'no_status' and 'unknown_status', the first that
    applies.  Rejected events keep the status as stored.
    """
    cleaned = clean_status(F.col("value_status"))
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("no_time"))
        .when(F.coalesce(cleaned, F.lit("")) == "", F.lit("no_status"))
        .when(~cleaned.isin(*STATUSES), F.lit("unknown_status"))
    )
    return events.withColumn("reason", reason).withColumn(
        "value_status", F.when(F.col("reason").isNull(), cleaned).otherwise(F.col("value_status"))
    )


def status_history(events: DataFrame) -> DataFrame:
    """Each unbroken period of a ticket in one status.

    Rows without a time or status don't count, and of rows at the same time
    only the one with the greatest event id does.  ``valid_to`` is the start
    of the ticket's next period, NULL for its last.
    """
    minutes = micros_between(F.col("valid_from"), F.col("valid_to")) / MICROS_PER_MINUTE
    return status_periods(events).select("ticket_id", "value_status", "valid_from", "valid_to", minutes.alias("minutes"))


def status_periods(events: DataFrame, busy: Sequence[int] | None = None) -> DataFrame:
    """The periods of ``status_history`` with the statuses ``before`` and ``after`` each, NULL at either end.

    One task orders a ticket's rows, except those of the ``busy`` tickets with a
    huge history (by default found by ``busy_tickets``).
    """
    rows = events.where("ticket_id IS NOT NULL AND created_at IS NOT NULL AND value_status IS NOT NULL")
    if busy is None:
        busy = busy_tickets(rows)
    latest_last = Window.partitionBy("ticket_id").orderBy("created_at", "event_id")
    in_time = Window.partitionBy("ticket_id").orderBy("created_at")
    periods = (
        rows.where(~is_busy(busy))
        .select("ticket_id", "created_at", "event_id", "value_status", F.lead("created_at").over(latest_last).alias("next_at"))
        .where("next_at IS NULL OR next_at > created_at")
        .withColumn("before", F.lag("value_status").over(in_time))
        .where("before IS NULL OR before <> value_status")
        .select(
            "ticket_id",
            "value_status",
            F.col("created_at").alias("valid_from"),
            F.lead("created_at").over(in_time).alias("valid_to"),
            "before",
            F.lead("value_status").over(in_time).alias("after"),
        )
    )
    return periods.unionByName(_busy_status_periods(rows.where(is_busy(busy)))) if busy else periods


def _busy_status_periods(rows: DataFrame) -> DataFrame:
    """``status_periods`` with windows per ticket and day, so that a huge history is spread over many tasks.

    Only one row per day is ordered over the whole ticket.
    """
    rows = (
        rows.groupBy("ticket_id", "created_at")
        .agg(F.max_by("value_status", "event_id").alias("value_status"))
        .withColumn("day", event_day("created_at"))
    )
    key = ["ticket_id", "day"]
    in_day = Window.partitionBy(*key).orderBy("created_at")
    by_day = Window.partitionBy("ticket_id").orderBy("day")
    ends = (
        rows.groupBy(*key)
        .agg(F.max_by("value_status", "created_at").alias("ended"))
        .select(*key, F.lag("ended").over(by_day).alias("carried"))
    )
    before = F.coalesce(F.lag("value_status").over(in_day), "carried")
    starts = rows.join(ends, key).withColumn("before", before).where("before IS NULL OR before <> value_status")
    later = (
        starts.groupBy(*key)
        .agg(F.min(F.struct("created_at", "value_status")).alias("first"))
        .select(*key, F.lead("first").over(by_day).alias("later"))
    )
    following = F.coalesce(F.lead(F.struct("created_at", "value_status")).over(in_day), "later")
    return (
        starts.join(later, key)
        .withColumn("following", following)
        .select(
            "ticket_id",
            "value_status",
            F.col("created_at").alias("valid_from"),
            F.col("following.created_at").alias("valid_to"),
            "before",
            F.col("following.value_status").alias("after"),
        )
    )


def status_flow(events: DataFrame) -> DataFrame:
    """Every move from one status to the next: how often, by how many tickets, and how long they waited before it.

    A ticket also moves from NULL to its first status, and from its last one
    to NULL.  ``median_minutes`` is the exact median length of the periods that
    end with the move, NULL if either status is.  ``events`` have clean statuses;
    copies of an event change nothing.
    """
    spark = events.sparkSession
    periods = status_periods(events)
    left = periods.select(
        "ticket_id",
        F.col("value_status").alias("from_status"),
        F.col("after").alias("to_status"),
        micros_between(F.col("valid_from"), F.col("valid_to")).alias("micros"),
        F.col("before").isNull().alias("is_first"),
    )
    moves = store(left, fresh_path(spark, "status-moves"))
    entered = moves.where("is_first").select(
        "ticket_id", F.lit(None).cast("string").alias("from_status"), F.col("from_status").alias("to_status")
    )
    key = ["from_status", "to_status"]
    counts = (
        moves.select("ticket_id", *key)
        .unionByName(entered)
        .groupBy(*key, "ticket_id")
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("tickets"))
    )
    medians = exact_medians(moves, key, "micros")
    return counts.join(medians, key, "left").select(
        *key, "moves", "tickets", (F.col("median") / MICROS_PER_MINUTE).alias("median_minutes")
    )


def arrival_backlog(
    events: DataFrame, statuses: Sequence[str] = ("open", "new"), busy: Sequence[int] | None = None
) -> DataFrame:
    """Per ticket with a 'new' row: when it arrived, and how many other tickets were then in one of ``statuses``.

    Tickets enter and leave the backlog at known times, so the backlog is a
    running sum of entries less exits.  It runs within each day, on top of the
    sums of the days before, so no task orders the whole table.  ``busy`` is that
    of ``status_periods``.
    """
    spark = events.sparkSession
    periods = store(
        status_periods(events, busy).where(F.col("value_status").isin(*statuses)).select("ticket_id", "valid_from", "valid_to"),
        fresh_path(spark, "backlog-periods"),
    )
    arrivals = events.where("value_status = 'new'").groupBy("ticket_id").agg(F.min("created_at").alias("arrived_at"))
    arrivals = store(arrivals.where("arrived_at IS NOT NULL"), fresh_path(spark, "ticket-arrivals"))
    changes = periods.select(F.col("valid_from").alias("at"), F.lit(1).alias("change")).unionByName(
        periods.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("at"), F.lit(-1).alias("change"))
    )
    arriving = arrivals.select(F.col("arrived_at").alias("at"), F.lit(0).cast("long").alias("change"), "ticket_id")
    per_time = changes.groupBy("at").agg(F.sum("change").alias("change"), F.lit(None).cast("long").alias("ticket_id"))
    in_time = per_time.unionByName(arriving).withColumn("day", event_day("at"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = (
        changes.unionByName(arriving.drop("ticket_id"))
        .groupBy(event_day("at").alias("day"))
        .agg(F.sum("change").alias("of_day"))
        .select("day", F.coalesce(F.sum("of_day").over(earlier_days), F.lit(0)).alias("carried"))
    )
    # Rows at one time share a frame, so changes at the arrival itself count.
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    waiting = (
        in_time.withColumn("so_far", so_far)
        .where("ticket_id IS NOT NULL")
        .join(by_day, "day")
        .select("ticket_id", F.col("at").alias("arrived_at"), (F.col("so_far") + F.col("carried")).alias("all_tickets"))
    )
    itself = periods.join(arrivals, "ticket_id").where(
        "valid_from <= arrived_at AND (valid_to IS NULL OR valid_to > arrived_at)"
    )
    itself = itself.select("ticket_id", F.lit(1).alias("itself"))
    return waiting.join(itself, "ticket_id", "left").select(
        "ticket_id", "arrived_at", (F.col("all_tickets") - F.coalesce("itself", F.lit(0))).alias("backlog")
    )


def backlog_age(
    history: DataFrame, instants: Sequence[dt.datetime], statuses: Sequence[str] = ("open", "new")
) -> DataFrame:
    """At each instant and for each status, the tickets then in it and how long they have been.

    A ticket has one row per instant at which it is in one of the statuses.
    """
    grid = history.sparkSession.createDataFrame(
        [(i, s) for i in instants for s in statuses], "instant timestamp_ntz, value_status string"
    )
    moments = F.array(*[ntz_literal(i) for i in instants])
    current = history.where(F.col("value_status").isin(*statuses)).select(
        "value_status",
        "valid_from",
        F.explode(
            F.filter(moments, lambda t: (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
        ).alias("instant"),
    )
    age = micros_between(F.col("valid_from"), F.col("instant"))
    key, per_hour = ["instant", "value_status"], 60 * MICROS_PER_MINUTE
    current = store(current.select(*key, age.alias("age")), fresh_path(history.sparkSession, "backlog-ages"))
    ages = (
        current.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("tickets"), (F.max("age") / per_hour).alias("max_hours"))
        .join(exact_medians(current, key, "age").withColumn("median_hours", F.col("median") / per_hour), key)
    )
    return grid.join(ages, ["instant", "value_status"], "left").select(
        hour_label("instant").alias("Date"),
        "value_status",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        "median_hours",
        "max_hours",
    )
