"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads new files with a declared schema and updates a stored table
in ``foreachBatch``.  The stream's checkpoint makes each file part of one
micro-batch; on top of that, rows are tagged with their source file, and
the stores record which files they have applied, so a file read again, even
by a query started from a fresh checkpoint, changes nothing.  No watermark
is set: late rows are never dropped.
"""

__all__ = [
]
