"""Periodic runs: stretches of a text that repeat a group of words over and over.

A run of period q is a longest stretch whose words q apart are equal.  Periods
are searched in bands that double.  In each band a text is cut at evenly spaced
boundaries, close enough for every run of the band to meet one.  Around a
boundary lies a tile of a few band widths, and Z-functions from the boundary
give, for each period at once, how far the repetition reaches to either side
within the tile.  Tiles are solved apart from each other, on any executor, so
one very long text is the work of many tasks.  The pieces that they find are
shuffled by text and period, and those that touch are stitched into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that the shortest run has.
MIN_WORDS = 12

#: Boundaries of the narrowest band are this many words apart; it has all periods below twice that.
FIRST_STEP = 4

#: Neighbouring boundaries that share one tile at most.
TILE_BOUNDARIES = 64

#: Rows of tiles or pieces in one Arrow batch.
BATCH_ROWS = 4_096

TILES = "key string, n_words long, step long, first long, boundaries array<long>, words array<int>"
PIECES = "key string, period long, start long, stop long"


def _joined_names(names: np.ndarray, apart: int) -> np.ndarray:
    """Names of word groups twice as long: equal groups have equal names."""
    joined = names[:-apart] * np.uint64(0x9E3779B97F4A7C15) + names[apart:]
    joined ^= joined >> np.uint64(29)
    return joined * np.uint64(0xBF58476D1CE4E5B9)


def _recurring(names: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The positions in ``among`` whose name another of them has too."""
    _, inverse, times = np.unique(names[among], return_inverse=True, return_counts=True)
    return among[times[inverse] > 1]


def _tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, list[int], np.ndarray]]:
    """The tiles of a text in which some group of half a step's words repeats at a period of the band."""
    n, step = len(words), FIRST_STEP
    if n < MIN_WORDS:
        return
    names = _joined_names(words.astype(np.uint64) + np.uint64(1), 1)
    groups = _recurring(names, np.arange(n - 1))
    while len(groups) and n >= 2 * _least_period(step):
        low, half = _least_period(step), step // 2
        # Every run of the band holds a whole group that starts at a multiple of half a step.
        starts = groups[(groups % half == 0) & (groups < len(names) - low)]
        padded = np.concatenate([names, np.zeros(2 * step, dtype=np.uint64)])
        ahead = np.lib.stride_tricks.sliding_window_view(padded, 2 * step - low)
        found = [
            some[(names[some, None] == ahead[some + low]).any(axis=1)]
            for some in np.array_split(starts, 1 + len(starts) * step // 4_000_000)
        ]
        boundaries = np.unique(-(-np.concatenate(found) // step)) * step
        if len(boundaries):
            blocks = boundaries // (step * TILE_BOUNDARIES)
            for tile in np.split(boundaries, np.flatnonzero(np.diff(blocks)) + 1):
                first = max(0, int(tile[0]) - step)
                yield n, step, first, tile.tolist(), words[first : int(tile[-1]) + 4 * step]
        again = np.zeros(len(names) + half, dtype=bool)
        again[groups] = True
        groups = groups[again[groups + half]]
        if len(groups):
            names = _joined_names(names, half)
            groups = _recurring(names, groups)
        step *= 2


def _least_period(step: int) -> int:
    return 1 if step == FIRST_STEP else step


def _numbered_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The words of each text as numbers, equal for equal words of these texts."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    numbers = split.values.dictionary_encode().indices.to_numpy()
    for start, stop in zip(split.offsets[:-1].to_pylist(), split.offsets[1:].to_pylist(), strict=True):
        yield numbers[start:stop] if stop - start > 1 else numbers[:0]


def _cut_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of keyed texts, a bounded number of words at a time."""
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["key", "n_words", "step", "first", "boundaries", "words"]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    rows, size = [], 0
    for batch in batches:
        for key, words in zip(batch.column(0).to_pylist(), _numbered_words(batch.column(1)), strict=True):
            for tile in _tiles(words):
                rows.append((key, *tile))
                size += len(tile[-1])
                if size > 1_000_000:
                    yield packed(rows)
                    rows, size = [], 0
    if rows:
        yield packed(rows)


def z_function(words: list[int], upto: int) -> list[int]:
    """For each position below ``upto``, how many words from there on equal those from the start on; 0 for the start."""
    n = len(words)
    reach = [0] * min(upto, n)
    left = right = 0
    for i in range(1, len(reach)):
        k = min(right - i, reach[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        reach[i] = k
    return reach


def _solve_tile(n: int, step: int, first: int, boundaries: list[int], words: list[int]) -> Iterator[tuple[int, int, int]]:
    """The pieces of runs in one tile, as period, start and stop of the words equal to those one period on.

    Z-functions from each boundary tell for all periods how many words before
    it, one step at most, and after it equal those one period on.  Periods that
    repeat a shorter one are left to the band of that.
    """
    pieces: dict[int, tuple[int, int]] = {}
    covered_from = covered_to = 0
    for boundary in boundaries:
        # Runs of two periods of the band or below share less than four steps.
        if covered_from + 4 * step <= boundary <= covered_to - 4 * step:
            continue
        at = boundary - first
        after = z_function(words[at:], 2 * step)
        pattern = words[max(0, at - step) : at][::-1]
        last = min(at + 2 * step - 1, len(words))
        before = z_function(pattern + words[at - len(pattern) : last][::-1], len(pattern) + last - at)
        repeats = set()
        for d, reach in enumerate(after):
            if reach >= d > 0:
                repeats.update(range(2 * d, min(2 * step, reach + d + 1), d))
                if boundary + reach + d > covered_to:
                    covered_from, covered_to = boundary, boundary + reach + d
        for q in range(_least_period(step), last - at + 1):
            right = after[q] if q < len(after) else 0
            left = min(before[len(pattern) + last - at - q], len(pattern)) if pattern else 0
            if not left + right or q in repeats:
                continue
            start, stop = boundary - left, boundary + right
            whole = (left < step or start == 0) and (stop + q < first + len(words) or stop + q == n)
            if whole and stop - start < max(q, MIN_WORDS - q):
                continue
            if q in pieces and start <= pieces[q][1]:
                pieces[q] = (min(start, pieces[q][0]), max(stop, pieces[q][1]))
            else:
                if q in pieces:
                    yield q, *pieces[q]
                pieces[q] = (start, stop)
    for q, piece in pieces.items():
        yield q, *piece


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def packed(some: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.string() if i == 0 else pa.int64()) for i, c in enumerate(zip(*some, strict=True))]
        return pa.RecordBatch.from_arrays(columns, names=["key", "period", "start", "stop"])

    for batch in batches:
        for i in range(batch.num_rows):
            key, *tile = (column[i].as_py() for column in batch.columns)
            rows.extend((key, *piece) for piece in _solve_tile(*tile))
            if len(rows) >= BATCH_ROWS:
                yield packed(rows)
                rows = []
    if rows:
        yield packed(rows)


def _stitched(pieces: DataFrame) -> DataFrame:
    """Runs from pieces: those of one text and period that touch or overlap are one."""
    in_order = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > reached).cast("int"), F.lit(0))
    return (
        pieces.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(in_order))
        .groupBy("key", "period", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where(F.col("stop") - F.col("start") >= F.greatest(F.col("period"), MIN_WORDS - F.col("period")))
        .select("key", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    )


def collapsed_text(text: Column, runs: Column) -> Column:
    """``text`` with one period left of each run, its words joined by single spaces."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        collapsed = []
        for body, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            words = body.split()
            if spans:
                keep = np.ones(len(words), dtype=bool)
                for span in spans:
                    keep[span["start"] + span["period"] : span["start"] + span["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            collapsed.append(b" ".join(words))
        return pa.array(collapsed, pa.binary()).cast(pa.string())

    return collapse(text.cast("binary"), runs)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every periodic run in each row of ``docs``, and the text without the repetitions.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch with smallest period q of at least 12 and at least 2q words, which
    no neighbouring word extends.  Returns one row per input row: ``id_col``,
    ``runs`` (start, length and period, in that order) and ``collapsed``, the
    words outside repetitions.  A word stays if it is in no run or only in the
    first period of runs.  A NULL text is an empty one: it has no runs and
    collapses to an empty text.  Rows may repeat ids and have none.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn(
        "key", F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(" "), F.col("body")))
    )
    tiles = (
        texts.select("key", "body")
        .mapInArrow(_cut_into_tiles, TILES)
        .withColumn("part", F.spark_partition_id())
        .repartition("part", "key", "step", "first")
        .drop("part")
    )
    pieces = tiles.mapInArrow(_solve_tiles, PIECES).distinct()
    runs = _stitched(pieces).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    found = texts.join(runs, "key", "left").withColumn("runs", F.coalesce("runs", none))
    return found.select(F.col("id").alias(id_col), "runs", collapsed_text(F.col("body"), F.col("runs")).alias("collapsed"))


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of one length the first counts, then the one of the smaller
    period.  Without a run its four columns are NULL.
    """
    found = find_runs(docs, id_col, text_col)
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("per")),
        )
    )

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.per")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.per")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
