"""Stored tables kept current as loads of new rows arrive.

Each table is a plain Parquet folder to which loads only append.  What a load
appends depends on its rows alone or says how much was known when it was
written, so readers get the current state by an ordinary aggregation, and rows
that were appended twice count once:

* messages are stored as fetched; the latest fetch of each is the current one;
* counts per hour and states per ticket carry the load they come from;
* counts per day say how many message versions they rest on, and the count that
  rests on most is the current one.

A load that broke off can simply be applied again.  One writer per store at a
time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.text import contains_keyword
from deskpulse.functions.timeops import hour_label
from deskpulse.operators import backlog, resolution
from deskpulse.schemas import MESSAGES
from deskpulse.sources.messages import MESSAGE_KEY, current_messages


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without rows if no load was applied yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append ``rows`` with few files: one task per partition value, or several for a large one."""
    rows.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def _tagged(load: DataFrame, load_id: str) -> DataFrame:
    if not load_id:
        raise ValueError("a load needs an id")
    return load.withColumn("load_id", F.lit(load_id))


# ---------------------------------------------------------------------------
# Message archive


def merge_into_archive(spark: SparkSession, archive_path: str, load: DataFrame) -> None:
    """Merge a load of message versions into the archive, which shows one row per (channel, message_id).

    Only the load's own rows are written, by UTC day of posting (1970-01-01 for
    messages without a post time).  Readers take the version with the latest
    ``fetched_at``, so an older version never replaces a newer one.
    """
    newest = current_messages(load.select(*MESSAGES.fieldNames()))
    _append(newest.withColumn("sent_day", _sent_day()), archive_path, "sent_day")


def _sent_day() -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.coalesce(F.floor(F.unix_seconds("sent_at") / F.lit(86_400)).cast("int"), F.lit(0))


def archive_versions(spark: SparkSession, archive_path: str) -> DataFrame:
    """The message versions in the archive, outdated ones included; filters on them reach the scan."""
    return _stored(spark, archive_path, MESSAGES).select(*MESSAGES.fieldNames())


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive's current rows with the six message columns."""
    return current_messages(archive_versions(spark, archive_path)).select(*MESSAGES.fieldNames())


# ---------------------------------------------------------------------------
# Daily keyword counts over the archive

KEYWORD_DAYS = "channel string, day date, matches long, versions long"


def apply_keyword_day_load(spark: SparkSession, store_path: str, load: DataFrame, keyword: str) -> None:
    """Merge a load into the store's archive and count its days' keyword messages anew.

    A message keeps its post time in every version, so only the days on which
    the load's messages were posted are read.
    """
    archive = f"{store_path}/messages"
    merge_into_archive(spark, archive, load)
    days = [r.sent_day for r in load.select(_sent_day().alias("sent_day")).distinct().collect()]
    stored = _stored(spark, archive, T.StructType([*MESSAGES.fields, T.StructField("sent_day", T.IntegerType())]))
    match = F.struct(
        F.to_date(F.col("sent_at").cast("timestamp_ntz")).alias("day"),
        F.coalesce(contains_keyword("text", keyword), F.lit(False)).alias("matches"),
    )
    messages = (
        stored.where(F.col("sent_day").isin(days))
        .groupBy(*MESSAGE_KEY)
        .agg(F.max_by(match, "fetched_at").alias("now"), F.count_distinct("fetched_at").alias("versions"))
    )
    counts = messages.groupBy("channel", "now.day").agg(
        F.count_if("now.matches").alias("matches"), F.sum("versions").alias("versions")
    )
    counts.coalesce(1).write.mode("append").parquet(f"{store_path}/days")


def read_keyword_days(spark: SparkSession, store_path: str, channels: DataFrame) -> DataFrame:
    """The stored daily counts with channel id and language from the directory."""
    counts = _stored(spark, f"{store_path}/days", KEYWORD_DAYS)
    daily = counts.groupBy("channel", "day").agg(F.max_by("matches", "versions").alias("matches"))
    listed = channels.select("channel", "channel_id", "lang")
    return (
        daily.where("matches > 0").join(listed, "channel", "left").select("channel", "channel_id", "lang", "day", "matches")
    )


# ---------------------------------------------------------------------------
# Hourly backlog report

REPORT = "Date string, Tickets_Open long, Tickets_New long, Total long, load_id string"


def apply_backlog_loads(spark: SparkSession, store_path: str, loads: DataFrame, period_end: str, hours=(0, 7)) -> None:
    """Add loads of ticket events (rows tagged with ``load_id``) to the stored hourly report.

    Only the loads' counts are written; earlier loads are not read.
    """
    kept = backlog.filter_hours(backlog.filter_through_period_end(loads, period_end), hours)
    counts = kept.groupBy("load_id", hour_label("created_at").alias("Date")).agg(
        F.count_if(F.col("value_status") == "open").alias("Tickets_Open"),
        F.count_if(F.col("value_status") == "new").alias("Tickets_New"),
        F.count_if(F.col("value_status").isin("open", "new")).alias("Total"),
    )
    _append(counts, f"{store_path}/report", "load_id")


def apply_backlog_load(
    spark: SparkSession, store_path: str, load: DataFrame, load_id: str, period_end: str, hours=(0, 7)
) -> None:
    """Add one load of ticket events to the stored hourly report."""
    apply_backlog_loads(spark, store_path, _tagged(load, load_id), period_end, hours)


def read_backlog_report(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored hourly backlog report, ordered by Date."""
    counts = _stored(spark, f"{store_path}/report", REPORT).distinct()
    sums = [F.sum(c).alias(c) for c in ("Tickets_Open", "Tickets_New", "Total")]
    return counts.groupBy("Date").agg(*sums).orderBy("Date")


# ---------------------------------------------------------------------------
# Daily resolution KPIs

LIFE = (
    "ticket_id long, first_new_at timestamp_ntz, last_resolved_at timestamp_ntz, waiting_rows long,"
    " waiting_timed long, waiting_first timestamp_ntz, waiting_last timestamp_ntz, load_id string"
)
INSTANTS = "ticket_id long, created_at timestamp_ntz, u_lo long, u_hi long, n_lo long, n_hi long, load_id string"
_SUMS = [f"{metric}_{part}" for metric in resolution.DAILY_METRICS for part in ("sum", "count")]
DAYS = ", ".join(
    ["Solved_date date", *(f"{c} {'decimal(38,0)' if c.endswith('sum') else 'long'}" for c in _SUMS), "load_ids array<string>"]
)

#: Up to this many tickets are picked from the stored states by a broadcast list.
FEW_TICKETS = 100_000


def _add_up(days: DataFrame) -> DataFrame:
    """Sums and counts per resolution day."""
    sums = [F.sum(c).cast("decimal(38,0)" if c.endswith("sum") else "long").alias(c) for c in _SUMS]
    return days.groupBy("Solved_date").agg(*sums)


def _day_sums(
    life: DataFrame, instants: DataFrame, rules: resolution.ResolutionRules, busy: Sequence[int]
) -> DataFrame:
    """Sums per resolution day of the tickets in a state.

    A day whose tickets were all resolved too fast to count has zeros.
    """
    once = resolution.merge_lifecycle_partials(life.repartition("ticket_id").dropDuplicates(["ticket_id", "load_id"]))
    tickets = resolution.metrics_from_partials(once, instants, rules, True, busy)
    counts = resolution.lasts_at_least(rules.min_minutes)
    metrics = [F.when(counts, F.col(f"{m}_micros")).alias(f"{m}_micros") for m in resolution.DAILY_METRICS]
    return resolution.daily_metric_sums(tickets.select("solved_closed_at", *metrics))


def apply_kpi_loads(
    spark: SparkSession,
    store_path: str,
    loads: DataFrame,
    rules: resolution.ResolutionRules = resolution.DEFAULT_RULES,
    load_ids: Sequence[str] | None = None,
) -> None:
    """Add loads of ticket events (rows tagged with ``load_id``) to the stored tickets and daily KPIs.

    The state of a ticket is one row of lifecycle partials per load, and one of
    updater bounds per load and instant; both merge by min, max and sum.  From
    the state of the loads' tickets without and with the new rows follows by how
    much each resolution day changes.  These changes are written last, in one
    file, and name their loads: a load is applied once its changes are stored,
    and until then its state is not read.  ``load_ids`` are the ids in ``loads``,
    which are looked up if not given.
    """
    applied = _stored(spark, f"{store_path}/days", DAYS).select(F.explode("load_ids").alias("load_id")).distinct()
    # A batch holds few loads, one per file or call.
    ids = load_ids if load_ids is not None else [r.load_id for r in loads.select("load_id").distinct().collect()]
    if None in ids:
        raise ValueError("a load needs an id")
    done = {r.load_id for r in applied.where(F.col("load_id").isin(ids)).collect()}
    ids = [i for i in ids if i not in done]
    if not ids:
        return
    is_new = F.col("load_id").isin(ids)
    loads = loads.where(is_new)
    _append(resolution.lifecycle_partials(loads, rules, ["load_id"]), f"{store_path}/life", "load_id")
    _append(resolution.instant_partials(loads, rules.new_status, ["load_id"]), f"{store_path}/instants", "load_id")

    life, instants = _stored(spark, f"{store_path}/life", LIFE), _stored(spark, f"{store_path}/instants", INSTANTS)
    # These loads and the few that broke off.
    not_applied = life.select("load_id").distinct().join(applied, "load_id", "left_anti")
    is_old = ~F.col("load_id").isin([r.load_id for r in not_applied.collect()])
    tickets = life.where(is_new).select("ticket_id").distinct()
    few = tickets.limit(FEW_TICKETS + 1).count() <= FEW_TICKETS
    if few:
        life, instants = [df.join(F.broadcast(tickets), "ticket_id", "left_semi") for df in (life, instants)]
    busy = resolution.busy_tickets(instants)
    if few:
        before = _day_sums(life.where(is_old), instants.where(is_old), rules, busy)
    else:
        # All tickets are worked out, and without the new rows they give the stored days.
        before = _add_up(_stored(spark, f"{store_path}/days", DAYS))
    after = _day_sums(life.where(is_old | is_new), instants.where(is_old | is_new), rules, busy)
    changes = _add_up(after.unionByName(before.select("Solved_date", *[(-F.col(c)).alias(c) for c in _SUMS])))
    changes = changes.withColumn("load_ids", F.array(*map(F.lit, ids)))
    changes.coalesce(1).write.mode("append").parquet(f"{store_path}/days")


def apply_kpi_load(
    spark: SparkSession,
    store_path: str,
    load: DataFrame,
    load_id: str,
    rules: resolution.ResolutionRules = resolution.DEFAULT_RULES,
) -> None:
    """Add one load of ticket events to the stored tickets and daily KPIs."""
    apply_kpi_loads(spark, store_path, _tagged(load, load_id), rules)


def read_kpis(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored KPI table, ordered by Solved_date; days left without tickets are gone."""
    days = _add_up(_stored(spark, f"{store_path}/days", DAYS))
    return resolution.daily_means(days.where("total_count > 0")).orderBy("Solved_date")
