"""Plan checks: no Python in the hot path, no all-pairs joins, filters reach the scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from deskpulse.plans import message_reports as mr


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_replay_plan_has_no_nested_loop(spark, sf0_01, scratch):
    from deskpulse.plans import keyword_sync as ks
    from deskpulse.sources.messages import current_messages, scan_messages
    from deskpulse.sources.requests import scan_sync_requests

    current = current_messages(scan_messages(spark, f"{sf0_01}/messages.parquet", mr.CHANNEL))
    requests = scan_sync_requests(spark, f"{sf0_01}/sync_requests.parquet")
    out = ks.replay_requests(spark, current, requests, f"{scratch}/log", mr.KEYWORD)
    assert "NestedLoopJoin" not in plan_text(out)


def test_channel_filter_reaches_the_scan(spark, sf0_01):
    text = plan_text(mr.keyword_matches_range(spark, sf0_01))
    assert "EqualTo(channel,muenzkai_de)" in text


def test_log_prune_reaches_the_scan(spark, sf0_01):
    text = plan_text(mr.keyword_sync_unseen_rows(spark, sf0_01))
    assert "GreaterThanOrEqual(log_date,2024-04-15 00:00:00)" in text


@pytest.mark.parametrize(
    "job",
    [mr.keyword_matches_range, mr.keyword_matches_whole_days, mr.keyword_matches_last_day, mr.keyword_sync_unseen_rows, mr.keyword_sync_counts],
    ids=lambda j: j.__name__,
)
def test_date_range_reaches_the_message_scan(spark, sf0_01, job):
    text = plan_text(job(spark, sf0_01))
    assert "GreaterThanOrEqual(sent_at" in text
    assert "LessThanOrEqual(sent_at" in text


@pytest.mark.parametrize("which", ["sf0_01", "odd"])
def test_messages_keep_their_post_time_in_every_version(spark, request, which):
    versions = spark.read.parquet(f"{request.getfixturevalue(which)}/messages.parquet")
    times = versions.groupBy("channel", "message_id").agg(F.count_distinct("sent_at").alias("times"))
    assert times.where("times <> 1").count() == 0
