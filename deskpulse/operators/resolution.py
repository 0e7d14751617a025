"""Per-ticket resolution metrics and their daily averages.

All durations are kept as whole microseconds until a report divides them,
so a ticket that took exactly one hour is 60 minutes, not 59.9999998.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timeops import MICROS_PER_MINUTE, micros_between, ntz_literal
from deskpulse.session import work_root


@dataclass(frozen=True)
class ResolutionRules:
    """Statuses and fallbacks that define a ticket's lifecycle.

    The defaults are the report's: a ticket is created by its first 'new'
    event and resolved by its last 'solved' or 'closed' one; tickets lacking
    either get a fixed fallback time; waiting spans 'new', 'open' and 'hold'.
    """

    new_status: str = "new"
    resolved_statuses: tuple[str, ...] = ("solved", "closed")
    waiting_statuses: tuple[str, ...] = ("new", "open", "hold")
    default_created: str = "2024-04-14 13:00:00"
    default_resolved: str = "2024-05-01 13:00:00"
    min_minutes: float = 60.0


DEFAULT_RULES = ResolutionRules()

#: Metrics averaged per day, and the report's names for the means.
DAILY_METRICS = {"total": "AVG_Total_time", "waiting": "AVG_Waiting_time", "first_reply": "AVG_FRT"}


def _minutes(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))


def _status_in(statuses: Sequence[str]) -> Column:
    return F.col("value_status").isin(*statuses)


#: A ticket with more rows than this is worked on by several tasks, at the price of more steps.
BUSY_ROWS = 200_000


def busy_tickets(rows: DataFrame, more_than: int | None = None) -> list[int]:
    """The ids of tickets with more rows than ``more_than`` (``BUSY_ROWS``), of which a table holds few."""
    counts = rows.groupBy("ticket_id").count()
    busy = counts.where(F.col("count") > (BUSY_ROWS if more_than is None else more_than))
    return [r.ticket_id for r in busy.where("ticket_id IS NOT NULL").collect()]


def is_busy(busy: Sequence[int]) -> Column:
    """Whether a row's ticket is one of ``busy``; never NULL."""
    return F.coalesce(F.col("ticket_id").isin(list(busy)), F.lit(False))


def lifecycle_partials(
    events: DataFrame, rules: ResolutionRules = DEFAULT_RULES, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per-ticket aggregates that merge across loads by min, max and sum.

    Columns: ticket_id, first_new_at, last_resolved_at, waiting_rows (waiting
    status rows, timed or not), waiting_timed, waiting_first, waiting_last.
    Every aggregate is a min, max or count, so map-side partial aggregation
    keeps even a ticket with millions of rows to one partial row per task.
    """
    t = F.col("created_at")
    waiting = _status_in(rules.waiting_statuses)
    return events.groupBy(*extra_keys, "ticket_id").agg(
        F.min(F.when(F.col("value_status") == F.lit(rules.new_status), t)).alias("first_new_at"),
        F.max(F.when(_status_in(rules.resolved_statuses), t)).alias("last_resolved_at"),
        F.count_if(waiting).alias("waiting_rows"),
        F.count(F.when(waiting, t)).alias("waiting_timed"),
        F.min(F.when(waiting, t)).alias("waiting_first"),
        F.max(F.when(waiting, t)).alias("waiting_last"),
    )


def merge_lifecycle_partials(partials: DataFrame) -> DataFrame:
    """Combine lifecycle partials of several loads into one row per ticket."""
    return partials.groupBy("ticket_id").agg(
        F.min("first_new_at").alias("first_new_at"),
        F.max("last_resolved_at").alias("last_resolved_at"),
        F.sum("waiting_rows").cast("bigint").alias("waiting_rows"),
        F.sum("waiting_timed").cast("bigint").alias("waiting_timed"),
        F.min("waiting_first").alias("waiting_first"),
        F.max("waiting_last").alias("waiting_last"),
    )


def finish_lifecycle(partials: DataFrame) -> DataFrame:
    """Lifecycle partials to first_new_at, last_resolved_at, waiting_rows and waiting_micros.

    The sum of consecutive gaps between waiting rows telescopes to the span
    from the first to the last timed one, so no window is needed; below two
    timed rows it is NULL.
    """
    return partials.select(
        "ticket_id",
        "first_new_at",
        "last_resolved_at",
        "waiting_rows",
        F.when(
            F.col("waiting_timed") >= 2, micros_between("waiting_first", "waiting_last")
        ).alias("waiting_micros"),
    )


def lifecycle_and_waiting(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """One aggregation per ticket giving creation, resolution and waiting span."""
    return finish_lifecycle(lifecycle_partials(events, rules))


def ticket_lifecycle(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """Per ticket: first 'new' time and last 'solved'/'closed' time, each with its fallback.

    A reopening after the last resolution does not undo it.
    """
    lw = lifecycle_and_waiting(events, rules)
    return lw.select(
        "ticket_id",
        F.coalesce("first_new_at", ntz_literal(rules.default_created)).alias("created_at"),
        F.coalesce("last_resolved_at", ntz_literal(rules.default_resolved)).alias("solved_closed_at"),
    )


def ticket_waiting_time(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """Per ticket with a waiting-status row: minutes spanned by its waiting rows.

    Time in other statuses between two waiting rows counts; time after the
    last one does not.  NULL when fewer than two waiting rows have a time.
    """
    lw = lifecycle_and_waiting(events, rules)
    return lw.where(F.col("waiting_rows") > 0).select(
        "ticket_id", _minutes(F.col("waiting_micros")).alias("waiting_time_minutes")
    )


def instant_partials(
    events: DataFrame, new_status: str = DEFAULT_RULES.new_status, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Timed rows with an updater, collapsed per (ticket, instant) into mergeable bounds.

    u_lo/u_hi: least and greatest updater at the instant; n_lo/n_hi: the same
    over its 'new' rows (NULL without any).  Ties collapse map-side, so a
    ticket's instants are bounded by its distinct times, not its rows.
    """
    t = F.col("created_at")
    is_new = F.col("value_status") == F.lit(new_status)
    rows = events.where(t.isNotNull() & F.col("updater_id").isNotNull())
    return rows.groupBy(*extra_keys, "ticket_id", "created_at").agg(
        F.min("updater_id").alias("u_lo"),
        F.max("updater_id").alias("u_hi"),
        F.min(F.when(is_new, F.col("updater_id"))).alias("n_lo"),
        F.max(F.when(is_new, F.col("updater_id"))).alias("n_hi"),
    )


def event_instants(events: DataFrame, new_status: str = DEFAULT_RULES.new_status) -> DataFrame:
    """The partials of ``instant_partials`` with one row per event, not yet collapsed."""
    updater = F.col("updater_id")
    new = F.when(F.col("value_status") == F.lit(new_status), updater)
    rows = events.where(F.col("created_at").isNotNull() & updater.isNotNull())
    return rows.select(
        "ticket_id", "created_at", updater.alias("u_lo"), updater.alias("u_hi"), new.alias("n_lo"), new.alias("n_hi")
    )


def merge_instant_partials(partials: DataFrame) -> DataFrame:
    """Combine instant partials of several loads into one row per (ticket, instant)."""
    return partials.groupBy("ticket_id", "created_at").agg(
        F.min("u_lo").alias("u_lo"),
        F.max("u_hi").alias("u_hi"),
        F.min("n_lo").alias("n_lo"),
        F.max("n_hi").alias("n_hi"),
    )


def _instants(partials: DataFrame) -> DataFrame:
    """Instants with ``sole`` (the one updater, else NULL) and ``new_key``.

    new_key: for an instant with 'new' rows, their updater if they share
    one, else NULL; has_new flags such instants.
    """
    return merge_instant_partials(partials).select(
        "ticket_id",
        "created_at",
        F.when(F.col("u_lo") == F.col("u_hi"), F.col("u_lo")).alias("sole"),
        F.col("n_lo").isNotNull().alias("has_new"),
        F.when(F.col("n_lo") == F.col("n_hi"), F.col("n_lo")).alias("new_key"),
    )


def _same_sole(a: Column, b: Column) -> Column:
    """Both instants have one updater, the same; NULL-safe and never NULL."""
    return F.coalesce(a.isNotNull() & b.isNotNull() & (a == b), F.lit(False))


def ticket_first_reply(
    events: DataFrame,
    rules: ResolutionRules = DEFAULT_RULES,
    bucket: dt.timedelta = dt.timedelta(days=1),
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Per ticket with a reply: minutes from a 'new' row to the first later row by another updater.

    See ``reply_gaps`` for the method and for ``busy``.
    """
    return first_reply_from_instants(event_instants(events, rules.new_status), bucket, busy)


def first_reply_from_instants(
    partials: DataFrame, bucket: dt.timedelta = dt.timedelta(days=1), busy: Sequence[int] | None = None
) -> DataFrame:
    """Per ticket with a reply: minutes from a 'new' row to the first later row by another updater.

    The result is the smallest gap of the ticket's ``reply_gaps``.
    """
    return (
        reply_gaps(partials, bucket, busy)
        .groupBy("ticket_id")
        .agg(F.min("gap").alias("first_reply_micros"))
        .select("ticket_id", "first_reply_micros", _minutes(F.col("first_reply_micros")).alias("first_reply_time_minutes"))
    )


def first_responders(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """Per ticket with a reply: the updater who gave the first one.

    Of replies with the same shortest gap it is the earliest, then the one
    with the smallest event id.
    """
    gaps = reply_gaps(event_instants(events, rules.new_status))
    first = gaps.groupBy("ticket_id").agg(F.min(F.struct("gap", "reply_at", "new_key")).alias("first"))
    first = first.select("ticket_id", F.col("first.reply_at").alias("created_at"), "first.new_key")
    replies = events.where(F.col("updater_id").isNotNull()).join(first, ["ticket_id", "created_at"])
    by_another = F.col("new_key").isNull() | (F.col("updater_id") != F.col("new_key"))
    return replies.where(by_another).groupBy("ticket_id").agg(F.min_by("updater_id", "event_id").alias("updater_id"))


def reply_gaps(
    partials: DataFrame, bucket: dt.timedelta = dt.timedelta(days=1), busy: Sequence[int] | None = None
) -> DataFrame:
    """Per answered 'new' instant: its ``new_key``, the time of the first reply and the gap to it.

    A pair is a 'new' row a and a strictly later row b of the same ticket
    with non-NULL, different updaters; b may have any status.  No pairs are
    formed:

    1. Rows collapse to *instants* (ticket, time) with ``sole`` (the one
       updater, or NULL for several) and, for 'new' instants, ``new_key``
       (the shared updater of its 'new' rows, or NULL if they differ).
    2. For a 'new' instant i the reply is the next instant j1, unless j1's
       only updater is i's ``new_key``; then it is the first later instant
       whose ``sole`` differs from j1's, i.e. the next *break* after j1.
    3. One task orders a ticket's instants.  Those of the ``busy`` tickets
       (by default found by ``busy_tickets``) are ordered per time bucket, so
       that a huge, long history is spread over many tasks.
    """
    if busy is None:
        busy = busy_tickets(partials)
    one_task = _instants(partials.where(~is_busy(busy)).repartition("ticket_id"))
    gaps = _gaps(_with_next(one_task, "ticket_id"), F.col("next_t"), F.col("next_sole"), F.col("break2_after"))
    return gaps.unionByName(_busy_reply_gaps(partials.where(is_busy(busy)), bucket)) if busy else gaps


def _with_next(inst: DataFrame, *keys: str) -> DataFrame:
    """Instants with the next one of their group and the first break after that.

    A break is an instant whose ``sole`` differs from its predecessor's in the
    group.
    """
    local = Window.partitionBy(*keys).orderBy("created_at")
    inst = inst.select(
        "*",
        F.row_number().over(local).alias("pos"),
        F.lag("sole").over(local).alias("prev_sole"),
        F.lead("created_at").over(local).alias("next_t"),
        F.lead("sole").over(local).alias("next_sole"),
    )
    inst = inst.withColumn("inner_break", (F.col("pos") > 1) & ~_same_sole(F.col("sole"), F.col("prev_sole")))
    inst = inst.withColumn("break_at", F.when(F.col("inner_break"), F.col("created_at")))
    first, second = [
        F.expr(f"lead(break_at, {n}) IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY created_at)") for n in (1, 2)
    ]
    inst = inst.select("*", first.alias("break1"), second.alias("break2"))
    after_next = F.when(F.col("break1") == F.col("next_t"), F.col("break2")).otherwise(F.col("break1"))
    return inst.withColumn("break2_after", after_next).drop("break_at", "break1", "break2")


def _gaps(instants: DataFrame, next_t: Column, next_sole: Column, after_next: Column) -> DataFrame:
    """The replies to 'new' instants, from the next instant and the first break after it."""
    reply_t = F.when(_same_sole(next_sole, F.col("new_key")), after_next).otherwise(next_t)
    gaps = instants.where("has_new").select("ticket_id", "new_key", "created_at", reply_t.alias("reply_at"))
    return gaps.where(F.col("reply_at").isNotNull()).select(
        "ticket_id", "new_key", "reply_at", micros_between("created_at", "reply_at").alias("gap")
    )


def _busy_reply_gaps(partials: DataFrame, bucket: dt.timedelta) -> DataFrame:
    """``reply_gaps`` with windows per (ticket, time bucket).

    The few cross-bucket facts (first and last instant, first break) come from
    a per-bucket summary whose rows per ticket are bounded by its time span,
    not its volume.  The instants with their in-bucket window columns feed both
    the summary and the final step, so they are checkpointed once to the
    session's checkpoint directory rather than computed twice.
    """
    width = int(bucket.total_seconds() * 1_000_000)
    since = micros_between(ntz_literal("1970-01-01 00:00:00"), "created_at")
    inst = _instants(partials).withColumn("bucket", F.floor(since / F.lit(width)).cast("bigint"))
    inst = _with_next(inst, "ticket_id", "bucket")
    work_root(inst.sparkSession)
    inst = inst.checkpoint(eager=True)

    summary = inst.groupBy("ticket_id", "bucket").agg(
        F.min("created_at").alias("first_t"),
        F.min_by("sole", "created_at").alias("first_sole"),
        F.max_by("sole", "created_at").alias("last_sole"),
        F.min(F.when(F.col("inner_break"), F.col("created_at"))).alias("inner_break_t"),
    )
    chain = Window.partitionBy("ticket_id").orderBy("bucket")
    summary = summary.select(
        "*",
        F.lag("last_sole").over(chain).alias("prev_last_sole"),
        F.lead("first_t").over(chain).alias("next_first_t"),
        F.lead("first_sole").over(chain).alias("next_first_sole"),
        F.lead("inner_break_t").over(chain).alias("next_inner_break_t"),
    ).withColumn(
        "break_t",
        F.when(~_same_sole(F.col("first_sole"), F.col("prev_last_sole")), F.col("first_t")).otherwise(
            F.col("inner_break_t")
        ),
    )
    chain_desc = Window.partitionBy("ticket_id").orderBy(F.col("bucket").desc())
    summary = summary.select(
        "ticket_id",
        "bucket",
        "next_first_t",
        "next_first_sole",
        "next_inner_break_t",
        F.min("break_t").over(chain_desc.rowsBetween(Window.unboundedPreceding, -1)).alias("break_after"),
        F.min("break_t").over(chain_desc.rowsBetween(Window.unboundedPreceding, -2)).alias("break_after2"),
    )

    news = inst.where("has_new").join(summary, ["ticket_id", "bucket"], "inner")
    in_bucket = F.col("next_t").isNotNull()
    j1_t = F.when(in_bucket, F.col("next_t")).otherwise(F.col("next_first_t"))
    j1_sole = F.when(in_bucket, F.col("next_sole")).otherwise(F.col("next_first_sole"))
    after_j1 = F.when(in_bucket, F.coalesce("break2_after", "break_after")).otherwise(
        F.coalesce("next_inner_break_t", "break_after2")
    )
    return _gaps(news, j1_t, j1_sole, after_j1)


def metrics_from_partials(
    life: DataFrame,
    instants: DataFrame,
    rules: ResolutionRules = DEFAULT_RULES,
    keep_micros: bool = False,
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Per-ticket metrics from lifecycle partials (one row per ticket) and instant partials.

    Both sides are hash-partitioned on ticket_id, so the left join reuses that
    partitioning.  ``busy`` is that of ``reply_gaps``.
    """
    lw = finish_lifecycle(life)
    reply = first_reply_from_instants(instants, busy=busy)
    created = F.coalesce("first_new_at", ntz_literal(rules.default_created))
    resolved = F.coalesce("last_resolved_at", ntz_literal(rules.default_resolved))
    joined = lw.join(reply, "ticket_id", "left").select(
        "ticket_id",
        created.alias("created_at"),
        resolved.alias("solved_closed_at"),
        micros_between(created, resolved).alias("total_micros"),
        "waiting_micros",
        "first_reply_micros",
    )
    out = joined.select(
        "*",
        _minutes(F.col("total_micros")).alias("total_minutes"),
        _minutes(F.col("waiting_micros")).alias("waiting_time_minutes"),
        _minutes(F.col("first_reply_micros")).alias("first_reply_time_minutes"),
    )
    if keep_micros:
        return out
    return out.select(
        "ticket_id",
        "created_at",
        "solved_closed_at",
        "total_minutes",
        "waiting_time_minutes",
        "first_reply_time_minutes",
    )


def ticket_resolution_metrics(
    events: DataFrame, rules: ResolutionRules = DEFAULT_RULES, keep_micros: bool = False
) -> DataFrame:
    """Per ticket: created/resolved times with total, waiting and first-reply minutes.

    Rows with no time never count; no ticket is dropped.
    """
    return metrics_from_partials(
        lifecycle_partials(events, rules), event_instants(events, rules.new_status), rules, keep_micros
    )


def lasts_at_least(min_minutes: float) -> Column:
    """Whether a ticket's total time is at least ``min_minutes``; exactly the threshold counts."""
    return F.col("total_micros") >= F.lit(int(round(min_minutes * MICROS_PER_MINUTE)))


def filter_min_duration(tickets: DataFrame, min_minutes: float) -> DataFrame:
    """Tickets whose total time is at least ``min_minutes``; exactly the threshold stays."""
    return tickets.where(lasts_at_least(min_minutes))


def daily_metric_sums(tickets: DataFrame) -> DataFrame:
    """Per resolution day: the exact sum and the count of each metric; NULLs count as absent.

    Both add up over any split of the tickets.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    sums = []
    for metric in DAILY_METRICS:
        micros = F.col(f"{metric}_micros")
        sums.append(F.coalesce(F.sum(micros.cast("decimal(38,0)")), zero).alias(f"{metric}_sum"))
        sums.append(F.count(micros).alias(f"{metric}_count"))
    return tickets.groupBy(F.to_date("solved_closed_at").alias("Solved_date")).agg(*sums)


def daily_means(sums: DataFrame) -> DataFrame:
    """Means in minutes from daily sums and counts; NULL when the day has no value."""
    means = [
        (
            F.try_divide(F.col(f"{metric}_sum").cast("double"), F.col(f"{metric}_count").cast("double"))
            / F.lit(float(MICROS_PER_MINUTE))
        ).alias(name)
        for metric, name in DAILY_METRICS.items()
    ]
    return sums.select("Solved_date", *means)


def daily_metric_averages(tickets: DataFrame) -> DataFrame:
    """Per resolution day: means of total, waiting and first-reply minutes.

    Each mean skips its own NULLs and is NULL when the day has none.
    """
    return daily_means(daily_metric_sums(tickets)).orderBy("Solved_date")


def daily_resolution_kpis(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """The daily KPI report over tickets that took at least ``rules.min_minutes``."""
    tickets = ticket_resolution_metrics(events, rules, keep_micros=True)
    return daily_metric_averages(filter_min_duration(tickets, rules.min_minutes))


def daily_resolution_quantiles(
    events: DataFrame,
    rules: ResolutionRules = DEFAULT_RULES,
    quantiles: Sequence[float] = (0.5, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per resolution day: ticket count and approximate quantiles of total minutes.

    Totals need only the lifecycle aggregation, not the reply metrics.
    ``percentile_approx`` keeps a mergeable sketch per day, so no day's
    tickets are gathered in one place; with ``accuracy`` 10,000 the rank
    error is at most 0.01 % of the day's count, and every value returned is
    one of the day's totals.
    """
    life = lifecycle_and_waiting(events, rules)
    created = F.coalesce("first_new_at", ntz_literal(rules.default_created))
    resolved = F.coalesce("last_resolved_at", ntz_literal(rules.default_resolved))
    totals = life.select(
        resolved.alias("solved_closed_at"), micros_between(created, resolved).alias("total_micros")
    )
    tickets = filter_min_duration(totals, rules.min_minutes)
    q = F.percentile_approx(F.col("total_micros"), list(quantiles), accuracy)
    per_day = tickets.groupBy(F.to_date("solved_closed_at").alias("Solved_date")).agg(
        F.count(F.lit(1)).alias("tickets"), q.alias("q")
    )
    cols = [
        _minutes(F.col("q")[i]).alias(f"p{int(round(p * 100))}_total_minutes")
        for i, p in enumerate(quantiles)
    ]
    return per_day.select("Solved_date", "tickets", *cols).orderBy("Solved_date")


def replied_tickets(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """The ids of tickets with a reply: a row later than a 'new' row, by another updater.

    Each updater of a ticket counts with their first 'new' row and their last
    row of any status.  The ticket has a reply if someone's last row is later
    than another's first 'new' one, so no rows are paired.
    """
    is_new = F.col("value_status") == F.lit(rules.new_status)
    updaters = (
        events.where("created_at IS NOT NULL AND updater_id IS NOT NULL")
        .groupBy("ticket_id", "updater_id")
        .agg(F.min(F.when(is_new, F.col("created_at"))).alias("asked"), F.max("created_at").alias("seen"))
    )
    latest = updaters.groupBy("ticket_id").agg(F.max(F.struct("seen", "updater_id")).alias("latest"))
    is_latest = F.col("updater_id") == F.col("latest.updater_id")
    return (
        updaters.join(latest, "ticket_id")
        .groupBy("ticket_id")
        .agg(
            F.min(F.when(~is_latest, F.col("asked"))).alias("others_asked"),
            F.max(F.when(~is_latest, F.col("seen"))).alias("others_seen"),
            F.min(F.when(is_latest, F.col("asked"))).alias("latest_asked"),
            F.max("latest.seen").alias("latest_seen"),
        )
        .where("others_asked < latest_seen OR latest_asked < others_seen")
        .select("ticket_id")
    )


def unanswered_tickets(
    events: DataFrame, now: str | dt.datetime, rules: ResolutionRules = DEFAULT_RULES
) -> DataFrame:
    """Tickets that wait at ``now`` and that nobody is known to have answered, longest waiting first.

    A ticket's status is that of its latest row with one, by time, then event
    id.  Rows later than ``now`` don't count.
    """
    known = events.where(F.col("created_at") <= ntz_literal(now))
    when = F.when(F.col("value_status").isNotNull(), F.struct("created_at", "event_id"))
    new_at = F.when(F.col("value_status") == F.lit(rules.new_status), F.col("created_at"))
    waiting = (
        known.groupBy("ticket_id")
        .agg(F.max_by("value_status", when).alias("value_status"), F.min(new_at).alias("created_at"))
        .where(F.col("created_at").isNotNull() & _status_in(rules.waiting_statuses))
    )
    return (
        waiting.join(replied_tickets(known, rules), "ticket_id", "left_anti")
        .withColumn("waiting_minutes", _minutes(micros_between(F.col("created_at"), ntz_literal(now))))
        .orderBy(F.desc("waiting_minutes"), "ticket_id")
    )


def resolution_survival(events: DataFrame, rules: ResolutionRules = DEFAULT_RULES) -> DataFrame:
    """The share of tickets still unresolved after each span of whole minutes.

    This is the product-limit estimate: tickets without a resolution count as
    unfinished up to the latest time in the table.  Tickets are first counted
    per minute, so what one task orders is bounded by the time that the table
    spans, not by its tickets.
    """
    t = F.col("created_at")
    last = events.agg(F.max(t)).first()[0]
    tickets = events.groupBy("ticket_id").agg(
        F.min(F.when(F.col("value_status") == F.lit(rules.new_status), t)).alias("start"),
        F.max(F.when(_status_in(rules.resolved_statuses), t)).alias("end"),
    )
    solved = F.coalesce(F.col("end") >= F.col("start"), F.lit(False))
    until = F.when(solved, F.col("end")).otherwise(F.lit(last).cast("timestamp_ntz"))
    per_minute = (
        tickets.where("start IS NOT NULL")
        .groupBy(F.floor(micros_between(F.col("start"), until) / MICROS_PER_MINUTE).alias("minutes"))
        .agg(F.count_if(solved).alias("resolved"), F.count(F.lit(1)).alias("leaving"))
    )
    longest_first = Window.orderBy(F.desc("minutes"))
    at_risk = per_minute.withColumn("at_risk", F.sum("leaving").over(longest_first)).where("resolved > 0")
    # The logarithm of zero is NULL, and only the last row can have nobody left.
    stayed = F.sum(F.log(1 - F.col("resolved") / F.col("at_risk"))).over(Window.orderBy("minutes"))
    share = F.when(F.col("resolved") == F.col("at_risk"), 0.0).otherwise(F.exp(stayed))
    return at_risk.select("minutes", "at_risk", "resolved", share.alias("unresolved_share")).orderBy("minutes")
