"""Documents side by side with the one that follows them in id order.

The order is global, yet no task sees more than a block of neighbouring ids:
the first document of each block is also sent to the block before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2_000

#: Blocks at most, so that what the driver holds does not grow with the documents; they get larger instead.
MOST_BLOCKS = 10_000


def map_with_next(
    docs: DataFrame,
    function: Callable[[Iterator[tuple[int, str, str]]], Iterator[tuple]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run ``function`` over (id, text, next text) in id order, block by block.

    ``id_col`` holds integers.  After the last document comes the first.  NULL
    texts are empty.  A row without an id has no place in the order: its own
    text counts as the next.  Rows that repeat an id follow each other in text order.
    ``function`` yields one tuple of ``schema`` for each of its inputs.
    """
    everything = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    texts = everything.where("id IS NOT NULL")
    rows, first = texts.agg(F.count("id"), F.min("id")).first()
    blocks = min(max(1, -(-rows // block_rows)), MOST_BLOCKS)
    cuts = texts.stat.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    # Quantiles are doubles, which large ids are not: each block starts at its smallest id.
    bounds = np.array(sorted({min(int(c), (1 << 63) - 1) for c in cuts}), dtype=np.int64)

    @F.arrow_udf("int")
    def between(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, np.asarray(ids), side="right"), pa.int32())

    smallest = texts.groupBy(between("id").alias("part")).agg(F.min("id").alias("id")).collect() if cuts else []
    starts = np.array(sorted({r.id for r in smallest} - {first}), dtype=np.int64)

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        """The block of each id, and the one before it for the first id of a block."""
        found = np.asarray(ids)
        block = np.searchsorted(starts, found, side="right")
        opens = np.append(starts, 0)[np.maximum(block, 1) - 1] == found
        return pa.array(
            [
                [b] + [b - 1] * bool(b and o) + [-1] * (i == first)
                for b, o, i in zip(block.tolist(), opens.tolist(), found.tolist(), strict=True)
            ],
            pa.list_(pa.int32()),
        )

    last = len(starts)
    placed = texts.select("id", "body", F.posexplode(places("id")).alias("copy", "block")).select(
        F.when(F.col("block") < 0, last).otherwise(F.col("block")).alias("block"),
        (F.col("copy") > 0).alias("ahead"),
        "id",
        "body",
    )

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        held: tuple | None = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held is not None and not held[1]:
                    yield held[2], held[3], row[3]
                held = row

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield doc_id, text, text

    def run(batches: Iterator[pa.RecordBatch], pairs: Callable = neighbours) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        for row in function(pairs(batches)):
            made.append(row)
            if len(made) == 1_000:
                yield _batch(made, types)
                made = []
        if made:
            yield _batch(made, types)

    types = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    in_order = placed.repartition("block").sortWithinPartitions("block", "ahead", "id", "body").mapInArrow(run, schema)
    return in_order.union(everything.where("id IS NULL").mapInArrow(lambda batches: run(batches, alone), schema))


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=types.names)
