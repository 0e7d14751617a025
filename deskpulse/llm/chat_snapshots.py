"""Training text from logged conversations, each kept in its longest form.

Chat logs hold a conversation again after every reply, so shorter snapshots
are prefixes of longer ones.  Every turn gets a hash of all turns up to it.  A
conversation whose last hash is another's hash further up is a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two independent 64-bit hashes make up a prefix's name.
SEEDS = (11, 12)

START, END = "<|im_start|>", "<|im_end|>"


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under fixed names, with two hashes of what was said."""
    said = [F.coalesce(F.col(c), F.lit("\0")) for c in (role_col, text_col)]
    return turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        *[F.xxhash64(F.lit(seed), *said).alias(f"said{seed}") for seed in SEEDS],
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("body"),
    )


def longest_forms(marked: DataFrame) -> DataFrame:
    """The conversations that are no prefix of a longer one, copies merged.

    Returns ``conv`` (the smallest id among copies), ``n_turns`` and
    ``copies``.  Only hashes are shuffled.
    """
    said = [f"said{s}" for s in SEEDS]
    names = [f"until{s}" for s in SEEDS]
    order = Window.partitionBy("conv").orderBy("turn", *said)
    places = marked.select("conv", "turn", *said).distinct().withColumns(
        {"place": F.row_number().over(order), "last": F.lead(F.lit(False), 1, True).over(order)}
    )
    until = places.select(
        "conv", "place", "last", *[F.bit_xor(F.xxhash64("place", s)).over(order).alias(n) for s, n in zip(said, names, strict=True)]
    )
    whole = until.where("last").groupBy("place", *names).agg(F.min("conv").alias("conv"), F.count("conv").alias("copies"))
    prefixes = until.where("NOT last").select("place", *names).distinct()
    return whole.join(prefixes, ["place", *names], "left_anti").select(
        "conv", F.col("place").alias("n_turns"), "copies"
    )


def _plain(text: Column) -> Column:
    """``text`` whose own turn markers can't be taken for real ones."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One training text per conversation, snapshots and copies left out.

    Returns ``conv_col``, ``n_turns``, ``copies`` (how many conversations were
    the same) and ``chat``, the turns in order between turn markers.  Repeated
    rows count once.  Turns that share a number follow each other in an order
    that depends on what they say.  A NULL role or text is rendered empty, but
    differs from an empty one.  Rows without a conversation id are left out.
    A conversation becomes one row, so it must fit into one.
    """
    marked = _marked(turns, conv_col, turn_col, role_col, text_col)
    kept = longest_forms(marked)
    turn = F.concat(F.lit(START), _plain(F.col("role")), F.lit("\n"), _plain(F.col("body")), F.lit(END + "\n"))
    said = F.sort_array(F.collect_set(F.struct("turn", *[f"said{s}" for s in SEEDS], turn.alias("rendered"))))
    chats = marked.join(kept, "conv").groupBy("conv", "n_turns", "copies").agg(said.alias("said"))
    return chats.select(
        F.col("conv").alias(conv_col), "n_turns", "copies", F.array_join(F.col("said.rendered"), "").alias("chat")
    )
