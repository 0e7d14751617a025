"""Days on which a daily count rises or falls for good."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import contains_keyword


def steady_runs(counts: Sequence[int], penalty: float = 3.0) -> list[tuple[int, int]]:
    """Cut a series into runs, as starts and stops, each of which stays around its own mean.

    The cost is the summed squared difference from the runs' means, plus
    ``penalty`` times ln(n) times the noise for each run.  The noise is half the
    mean squared difference of neighbours.  At equal cost the fewest runs win,
    then the earliest starts.
    """
    n = len(counts)
    noise = sum((a - b) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / max(1, 2 * (n - 1))
    per_run = penalty * log(max(n, 1)) * noise
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)
    tie = 1e-9 * max(1, squares[-1])
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
    for stop in range(1, n + 1):
        found = None
        for start in range(stop):
            cost, runs, starts = best[start]
            total = sums[stop] - sums[start]
            cost += squares[stop] - squares[start] - total * total / (stop - start) + per_run
            if found and (cost > found[0] + tie or cost > found[0] - tie and (runs + 1, (*starts, start)) > found[1:]):
                continue
            found = (cost, runs + 1, (*starts, start))
        best.append(found)
    starts = best[n][2]
    return list(zip(starts, (*starts[1:], n), strict=True)) if n else []


def keyword_activity_shifts(current: DataFrame, keyword: str) -> DataFrame:
    """Per channel, the runs of days between which talk about ``keyword`` changed for good.

    A channel's series has its number of matching messages for each UTC day
    with any message.  Messages are counted by Spark; only the daily counts of
    one channel come together in a task.
    """
    matches = F.count_if(contains_keyword(F.col("text"), keyword))
    daily = current.groupBy("channel", F.to_date(F.col("sent_at").cast("timestamp_ntz")).alias("day")).agg(
        matches.alias("matches")
    )

    def runs_of(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        days, counts = table["day"].to_pylist(), table["matches"].to_pylist()
        rows = [
            {
                "channel": table["channel"][0].as_py(),
                "from_day": days[start],
                "to_day": days[stop - 1],
                "days": stop - start,
                "mean_matches": sum(counts[start:stop]) / (stop - start),
            }
            for start, stop in steady_runs(counts)
        ]
        return pa.Table.from_pylist(rows, schema=types)

    types = pa.schema(
        [("channel", pa.string()), ("from_day", pa.date32()), ("to_day", pa.date32()), ("days", pa.int64()), ("mean_matches", pa.float64())]
    )
    return daily.groupBy("channel").applyInArrow(
        runs_of, "channel string, from_day date, to_day date, days long, mean_matches double"
    )
