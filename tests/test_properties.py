"""Laws: results do not depend on row order, partitioning or how rows are split."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.operators import backlog, resolution
from deskpulse.schemas import TICKET_EVENTS
from tests.helpers import rows

BASE = dt.datetime(2024, 4, 14, 22, 0)

event = st.tuples(
    st.integers(0, 5),
    st.one_of(st.none(), st.integers(0, 3000).map(lambda m: BASE + dt.timedelta(minutes=m))),
    st.sampled_from(["new", "open", "hold", "solved", "closed", "pending", "Open", None]),
    st.one_of(st.none(), st.integers(1, 3)),
)


def _frame(spark, data, parts):
    typed = [(i, t, c, s, u) for i, (t, c, s, u) in enumerate(data)]
    return spark.createDataFrame(typed, TICKET_EVENTS).repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40), st.integers(1, 5))
def test_metrics_ignore_order_and_partitioning(spark, data, parts):
    shuffled = list(data)
    random.Random(len(data)).shuffle(shuffled)
    a = resolution.ticket_resolution_metrics(_frame(spark, data, 1))
    b = resolution.ticket_resolution_metrics(_frame(spark, shuffled, parts))
    assert sorted(rows(a), key=repr) == sorted(rows(b), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40))
def test_partials_merge_like_one_load(spark, data):
    ev = _frame(spark, data, 2)
    half = len(data) // 2
    first, second = _frame(spark, data[:half], 1), _frame(spark, data[half:], 1)
    life = resolution.merge_lifecycle_partials(
        resolution.lifecycle_partials(first).unionByName(resolution.lifecycle_partials(second))
    )
    inst = resolution.instant_partials(first).unionByName(resolution.instant_partials(second))
    merged = resolution.metrics_from_partials(life, inst)
    assert sorted(rows(merged), key=repr) == sorted(rows(resolution.ticket_resolution_metrics(ev)), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40))
def test_snapshot_counts_each_ticket_once(spark, data):
    snaps = backlog.backlog_snapshots(_frame(spark, data, 3), dt.date(2024, 4, 15), dt.date(2024, 4, 16))
    tickets = len({t for t, *_ in data})
    got = rows(snaps)
    assert len(got) == 4
    assert all(0 <= total <= tickets and total == o + n for _, o, n, total in got)
