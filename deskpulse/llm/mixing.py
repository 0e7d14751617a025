"""Mixing sources to target weights by dependent rounding.

Each document of a source should be taken the same number of times on
average, usually a fraction.  The fractions are rounded in pairs: words move
at random from one document to the other until one of the two is taken a whole
number of times.  The other one meets the next document.  What a block of
documents leaves open is settled with what other blocks leave, level by level,
so a source of any size needs only small groups.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.texts import WORD, unused_name
from deskpulse.session import fresh_path, store

#: Documents or open remainders that one group rounds together, on average.
GROUP_ROWS = 1_000

_EDGE = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code point order, NULL last, weigh ``weights`` in turn and share
    ``total_share`` times all words.  None gives more than ``most`` times its
    size; what it cannot give is shared by the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # Sources fill up in the order of size to weight.  A level of words per
    # weight holds for all that are not full; it is the highest one found for them.
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.lit(most) * F.col("source_size")
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy()) * total_share
    level = (everything - before) / rest
    filled = weighed.withColumn("level", F.when(level * F.col("weight") < full, level))
    common = F.max("level").over(Window.partitionBy())
    return filled.withColumn(
        "target", F.coalesce(F.least(full, common * F.col("weight")), full).cast("double")
    ).drop("weight", "level")


def _round_in_pairs(table: pa.Table) -> pa.Table:
    """Round the open shares of a group; at most one stays open."""
    rows = table.sort_by([("draw", "ascending"), ("size", "ascending"), ("row", "ascending")])
    sizes, shares, coins = (rows[c].to_pylist() for c in ("size", "share", "coin"))
    held = None
    for i, (size, share) in enumerate(zip(sizes, shares, strict=True)):
        if held is not None:
            other, had = sizes[held], shares[held]
            up = min((1 - had) * other, share * size)
            down = min(had * other, (1 - share) * size)
            moved = up if coins[i] * (up + down) < down else -down
            shares[held] = had + moved / other
            share = shares[i] = share - moved / size
            shares[held], shares[i] = (0.0 if s < _EDGE else 1.0 if s > 1 - _EDGE else s for s in (shares[held], share))
        held = next((j for j in (held, i) if j is not None and 0 < shares[j] < 1), None)
    return rows.set_column(rows.column_names.index("share"), "share", pa.array(shares, pa.float64()))


def _settle(table: pa.Table) -> pa.Table:
    """Decide a source's last open shares, largest document first.

    Each decision keeps the words still owed within what the smaller
    documents can make up; where both answers do, the share decides.
    """
    rows = table.sort_by([("size", "descending"), ("draw", "ascending"), ("row", "ascending")])
    sizes, shares, coins = (rows[c].to_pylist() for c in ("size", "share", "coin"))
    owed, smaller = sum(s * x for s, x in zip(sizes, shares, strict=True)), sum(sizes)
    taken = []
    for size, share, coin in zip(sizes, shares, coins, strict=True):
        smaller -= size
        missed = [max(0.0, -left, left - smaller) for left in (owed, owed - size)]
        take = missed[1] < missed[0] or missed[1] == missed[0] and coin < share
        owed -= size * take
        taken.append(float(take))
    return rows.set_column(rows.column_names.index("share"), "share", pa.array(taken, pa.float64()))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    A document's size is its number of words, 0 for a NULL text.  Targets are
    those of ``source_targets``.  Returns one row per row: ``id_col``,
    ``source_col``, ``size``, ``source_size``, ``target`` (its source's),
    ``copies`` and ``taken``, the words of all copies.  ``copies`` is the mean
    number rounded down or up, at odds that give the mean; documents without
    words are rounded down.  The words taken from a source miss its target by
    less than one document, mostly by much less.  The choice depends on ids and
    ``seed`` alone.  Rows that repeat an id, or have none, are documents of
    their own; which of them is taken may change with the order of the rows.
    """
    sized = store(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            _size(text_col).alias("size"),
        ),
        fresh_path(docs.sparkSession, "document-sizes"),
    )
    return _mixed(sized, weights, total_share, most, seed).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def _size(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(
    sized: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """The copies of each row of a stored table of ``row``, ``id``, ``source`` and ``size``."""
    spark = sized.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = store(source_targets(sources, weights, total_share, most), fresh_path(spark, "source-targets"))
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    mine = sources.withColumnRenamed("source", "of_source")
    planned = sized.join(mine, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "id", "source", "size", "source_size", "target", "documents", F.floor(mean).alias("whole"), (mean - F.floor(mean)).alias("share")
    )
    # Rows without an id would all draw alike, so they draw by their place.
    who = [F.col("id"), F.when(F.col("id").isNull(), F.col("row"))]

    def draw(number: int) -> Column:
        """A number from 0 to 1 per row, another one for each ``number``."""
        return F.shiftrightunsigned(F.xxhash64(F.xxhash64(F.lit(seed), F.lit(number), *who)), 11) / float(1 << 53)

    open_shares = planned.where((F.col("size") > 0) & F.col("share").between(_EDGE, 1 - _EDGE)).select(
        "row", "id", "source", "size", "share", draw(0).alias("draw"), draw(1).alias("coin"), F.floor(F.log2("size")).alias("class"),
        F.ceil(F.col("documents") / GROUP_ROWS).alias("groups"), F.lit(0).cast("long").alias("group"),
    )
    settled = []
    largest = sources.agg(F.max("documents")).first()[0] or 0
    for level in count(1):
        # Each level throws its own coins, whatever the order and groups are.
        open_shares = open_shares.withColumns(
            {"group": F.floor(draw(3 * level) * F.col("groups")), "draw": draw(3 * level + 1), "coin": draw(3 * level + 2)}
        )
        rounded = store(
            open_shares.groupBy("source", "class", "group").applyInArrow(_round_in_pairs, open_shares.schema),
            fresh_path(spark, "rounded-shares"),
        )
        settled.append(rounded.where("share IN (0, 1)"))
        open_shares = rounded.where("share NOT IN (0, 1)").withColumn("groups", F.ceil(F.col("groups") / GROUP_ROWS))
        largest = -(-largest // GROUP_ROWS)
        if largest <= 1:
            break
    settled.append(open_shares.withColumn("coin", draw(2)).groupBy("source").applyInArrow(_settle, open_shares.schema))
    taken_once = settled[0]
    for more in settled[1:]:
        taken_once = taken_once.unionByName(more)
    extra = taken_once.where("share = 1").select("row", F.lit(1).alias("extra"))
    copies = F.when(F.col("share") > 1 - _EDGE, F.col("whole") + 1).otherwise(F.col("whole") + F.coalesce("extra", F.lit(0)))
    return planned.join(extra, "row", "left").withColumn("copies", copies.cast("long"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, columns unchanged."""
    row, chosen_row, copies, copy = (unused_name(docs, n) for n in ("mix_row", "mix_chosen", "mix_copies", "mix_copy"))
    numbered = store(docs.withColumn(row, F.monotonically_increasing_id()), fresh_path(docs.sparkSession, "mix-texts"))
    sized = numbered.select(
        F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), _size(text_col).alias("size")
    )
    sized = store(sized, fresh_path(docs.sparkSession, "document-sizes"))
    chosen = _mixed(sized).where("copies > 0").select(F.col("row").alias(chosen_row), F.col("copies").alias(copies))
    return (
        numbered.join(chosen, F.col(row) == F.col(chosen_row))
        .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
        .select(*docs.columns)
    )
