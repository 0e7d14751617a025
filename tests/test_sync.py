import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import keywords as kw
from deskpulse.plans import keyword_sync as ks
from deskpulse.plans.message_reports import channel_current
from deskpulse.sources import message_log as ml
from deskpulse.sources.messages import current_messages
from tests.helpers import rows, same_bag
from tests.test_messages import golden_versions

SEED = [("2024-04-15 00:00:00", "BTC at midnight"), ("2024-04-10 08:00:00", "old btc")]


def _seed(spark, scratch, data=SEED):
    path = os.path.join(scratch, "log")
    spark.createDataFrame(data, "log_date string, log_text string").write.parquet(path)
    return path


def _current(spark):
    return current_messages(golden_versions(spark).where(F.col("channel") == "main"))


def test_sync_appends_unseen_and_rerun_adds_nothing(spark, scratch):
    path = _seed(spark, scratch)
    bounds = kw.Bounds.whole_days("2024-04-15", "2024-04-16")
    first = ks.sync_keyword_log(spark, _current(spark), path, "btc", bounds)
    assert (first.matched, first.added, first.status) == (5, 4, "added")
    assert ml.read_message_log(spark, path).count() == 6
    again = ks.sync_keyword_log(spark, _current(spark), path, "btc", bounds)
    assert (again.matched, again.added, again.status) == (5, 0, "none_new")
    order = [r.log_text for r in kw.log_newest_first(ml.read_message_log(spark, path)).collect()]
    assert order[:2] == [' Grüße, "btc"\nZeile 2 ', "BTC at midnight"]
    assert sorted(order[2:4]) == ["wBtc pool", "wBtc pool"]
    assert order[4:] == ["BTC at midnight", "old btc"]


def test_identical_new_rows_are_both_added(spark, scratch):
    path = _seed(spark, scratch)
    out = ks.sync_keyword_log(
        spark, _current(spark), path, "btc", kw.Bounds.range_to_midnight("2024-04-15", "2024-04-15")
    )
    assert (out.matched, out.added) == (1, 0)
    out = ks.sync_keyword_log(
        spark, _current(spark), path, "btc", kw.Bounds.whole_days("2024-04-15", "2024-04-15")
    )
    assert (out.matched, out.added) == (3, 2)


def test_no_match_creates_log(spark, scratch):
    path = os.path.join(scratch, "fresh-log")
    out = ks.sync_keyword_log(
        spark, _current(spark), path, "btc", kw.Bounds.whole_days("2023-01-01", "2023-01-02")
    )
    assert (out.matched, out.added, out.status) == (0, 0, "none_found")
    assert ml.read_message_log(spark, path).columns == ["log_date", "log_text"]


def test_log_with_other_columns_fails(spark, scratch):
    path = os.path.join(scratch, "wrong")
    spark.createDataFrame([("a", "b", 1)], "Date string, text string, n int").write.parquet(path)
    with pytest.raises(ValueError):
        ks.sync_keyword_log(spark, _current(spark), path, "btc", None)
    with pytest.raises(ValueError):
        ml.read_message_log(spark, path)


def test_reversed_range_leaves_log_unchanged(spark, scratch):
    path = _seed(spark, scratch)
    with pytest.raises(ValueError):
        ks.sync_keyword_log(
            spark, _current(spark), path, "btc", kw.Bounds.range_to_midnight("2024-04-16", "2024-04-15")
        )
    assert same_bag(ml.read_message_log(spark, path), SEED)


def test_csv_round_trip(spark, scratch):
    path = _seed(spark, scratch)
    ks.sync_keyword_log(spark, _current(spark), path, "btc", kw.Bounds.whole_days("2024-04-15", "2024-04-16"))
    log = ml.read_message_log(spark, path)
    out = os.path.join(scratch, "csv")
    ml.export_log_csv(log, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.readline() == "Date,BTC Messages\n"
    assert same_bag(ml.read_log_csv(spark, out), log)


def test_export_job_round_trips_odd_rows(spark, odd):
    back = ks.keyword_log_export_csv(spark, odd)
    assert same_bag(back, ml.read_message_log(spark, os.path.join(odd, "message_log.parquet")))


def test_replay_matches_sequential_syncs(spark, scratch):
    # Invented requests: a last-day run, ranges that overlap, a reversed and a malformed one.
    requests = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 4, 16, 6), "cmd", "n", "2024-04-15", "2024-04-15"),
            (2, dt.datetime(2024, 4, 16, 7), "web", "false", "2024-04-15", "2024-04-15"),
            (3, dt.datetime(2024, 4, 17, 6), "cmd", "Y", None, None),
            (4, dt.datetime(2024, 4, 17, 7), "cmd", "n", "2024-04-17", "2024-04-14"),
            (5, dt.datetime(2024, 4, 17, 8), "cmd", "yes", "2024/04/15", "2024-04-16"),
            (6, dt.datetime(2024, 4, 17, 8), "web", "false", "2024-4-14", "2024-04-17"),
        ],
        "run_id bigint, requested_at timestamp_ntz, front_end string, last_day string, "
        "start_date string, end_date string",
    )
    path = _seed(spark, scratch)
    got = {r.run_id: (r.status, r.matched, r.added) for r in ks.replay_requests(spark, _current(spark), requests, path, "btc").collect()}
    assert got == {
        1: ("none_new", 1, 0),
        2: ("added", 3, 2),
        3: ("added", 3, 3),
        4: ("reversed", 0, 0),
        5: ("invalid_date", 0, 0),
        6: ("added", 7, 1),
    }
    assert ml.read_message_log(spark, path).count() == 2 + 6


def test_sync_from_archive_equals_sync_from_versions(spark, sf0_01, scratch):
    from deskpulse.plans import upserts
    from deskpulse.sources.messages import scan_messages

    archive = os.path.join(scratch, "archive")
    upserts.merge_into_archive(spark, archive, scan_messages(spark, os.path.join(sf0_01, "messages.parquet")))
    seed = spark.read.parquet(os.path.join(sf0_01, "message_log.parquet"))
    a, b = os.path.join(scratch, "log-a"), os.path.join(scratch, "log-b")
    seed.write.parquet(a)
    seed.write.parquet(b)
    from_versions = ks.keyword_log_sync_whole_days(spark, sf0_01, a)
    from_archive = ks.keyword_log_sync_whole_days(spark, sf0_01, b, archive_path=archive)
    assert same_bag(from_versions, from_archive)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        channel_current(spark, sf0_01, archive_path=archive, bounds=kw.Bounds.whole_days("2024-04-15", "2024-04-16")).explain()
    assert "GreaterThanOrEqual(sent_at" in buf.getvalue()


def test_parallel_export_keeps_order_across_part_files(spark, odd, scratch):
    log = ml.read_message_log(spark, os.path.join(odd, "message_log.parquet")).repartition(5)
    out = os.path.join(scratch, "csv-parts")
    # Small data would be coalesced into one sorted partition; keep several.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ml.export_log_csv(log, out, single_file=False)
    finally:
        spark.conf.set(key, before)
    parts = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    assert len(parts) > 1
    ordered = []
    for name in parts:
        ordered.extend(rows(ml.read_log_csv(spark, os.path.join(out, name))))
    assert sorted(ordered, key=repr) == sorted(rows(log), key=repr)
    keys = [(d is None or d == "", d or "") for d, _ in ordered]
    filled = [d for blank, d in keys if not blank]
    assert filled == sorted(filled, reverse=True)
    assert all(blank for blank, _ in keys[len(filled):])


def test_single_file_is_newest_first_and_keeps_every_cell(spark, scratch):
    log = spark.createDataFrame(
        [(f"2024-04-{d:02d} 08:00:00", f"btc {d}") for d in range(1, 29)] + [("\u0000", "\u0000"), (None, ""), ("", None)],
        "log_date string, log_text string",
    ).repartition(6)
    out = os.path.join(scratch, "sheet")
    ml.export_log_csv(log, out)
    (name,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, name), encoding="utf-8") as sheet:
        dates = [line.split(",")[0] for line in sheet][1:29]
    assert dates == [f"2024-04-{d:02d} 08:00:00" for d in range(28, 0, -1)]
    assert same_bag(ml.read_log_csv(spark, out), log)


def test_sync_reports_its_counts_for_any_channel_and_range(spark, sf0_01, scratch):
    bounds = kw.Bounds.whole_days("2024-04-02", "2024-04-20")
    path = os.path.join(scratch, "new-log")
    channel = "muenzkai_status"
    first = ks.sync_channel(spark, sf0_01, path, bounds, channel=channel, keyword="e")
    again = ks.sync_channel(spark, sf0_01, path, bounds, channel=channel, keyword="e")
    assert first.matched == first.added == ml.read_message_log(spark, path).count() > 0
    assert (again.matched, again.added, again.status) == (first.matched, 0, "none_new")


def test_requests_and_matches_are_never_paired(spark):
    """Each request holds every match here, yet rows only add up."""
    matches = spark.range(500).selectExpr("timestamp_seconds(1713000000 + id * 60)::timestamp_ntz AS sent", "2L AS copies")
    valid = spark.range(300).selectExpr(
        "struct(id AS run_id) AS ord", "timestamp_ntz'2024-04-13 00:00:00' AS start_at", "timestamp_ntz'2024-04-14 12:00:00' AS end_at"
    )
    held, matched = ks.requests_over_time(matches, valid)
    assert [r.run_id for r in held.select("holder.run_id").distinct().collect()] == [0]
    assert held.count() == 500
    assert {r.matched for r in matched.collect()} == {1000}
    for part in (held, matched):
        assert "Join" not in part._jdf.queryExecution().toString()
