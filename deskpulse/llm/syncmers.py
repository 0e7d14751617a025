"""Document fingerprints from closed syncmers.

A closed syncmer is a run of ``KMER`` characters whose smallest inner run of
``SMER`` characters, by hash, is its first or its last.  The choice looks at
nothing outside the run, so two texts that share a passage choose the same
anchors in it, wherever the passage lies.  A fingerprint lists the anchors'
hashes in text order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 36
SMER = 6
HASH_BYTES = 3  # kept of an anchor's hash

_BASE = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _runs(values: np.ndarray, step: int, count: int) -> np.ndarray:
    """Polynomial hash of ``count`` values ``step`` apart, for each start."""
    n = len(values) - step * (count - 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(count):
        total = total * np.uint64(pow(_BASE, step, 1 << 64)) + values[i * step : i * step + n]
    return total


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    n, done = len(values) - width + 1, 1
    while done < width:
        move = min(done, width - done)
        values = np.minimum(values[:-move], values[move:])
        done += move
    return values[:n]


def anchors(text: str) -> np.ndarray:
    """Hashes of the text's closed syncmers in text order; a shorter text is one anchor."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    if not len(points):
        return points
    if len(points) < KMER:
        return _mixed(_runs(points, 1, len(points))) >> np.uint64(64 - 8 * HASH_BYTES)
    inner = _runs(points, 1, SMER)
    order = _mixed(inner)
    width = KMER - SMER + 1
    least = _window_minimum(order, width)
    chosen = np.flatnonzero((order[: len(least)] == least) | (order[width - 1 :] == least))
    whole = _runs(inner, SMER, KMER // SMER)
    return _mixed(whole[chosen]) >> np.uint64(64 - 8 * HASH_BYTES)


def to_text(hashes: np.ndarray) -> str:
    """Anchors as fixed-width hexadecimal numbers, one after the other."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of anchors that two fingerprints have in common in the same order, 0 to 1.

    Two empty fingerprints are alike, an empty one and another are not.
    """
    longest = len(one) + len(other)
    if not longest:
        return 1.0
    # Equal starts and ends belong to every best match.
    alike = _equal_start(one, other)
    one, other = one[alike:], other[alike:]
    ending = _equal_start(one[::-1], other[::-1])
    one, other = one[: len(one) - ending], other[: len(other) - ending]
    return 2 * (alike + ending + _in_order(one, other)) / longest


def _equal_start(one: np.ndarray, other: np.ndarray) -> int:
    n = min(len(one), len(other))
    differing = one[:n] != other[:n]
    return int(differing.argmax()) if differing.any() else n


def _in_order(one: np.ndarray, other: np.ndarray) -> int:
    """Number of anchors that can be matched without crossing: the longest common subsequence.

    Each bit of one large number stands for an anchor of ``one``; it is cleared
    when the best match grows there.
    """
    one, other = one[np.isin(one, other)].tolist(), other[np.isin(other, one)].tolist()
    places: dict[int, int] = {}
    for i, anchor in enumerate(one):
        places[anchor] = places.get(anchor, 0) | 1 << i
    everything = (1 << len(one)) - 1
    unmatched = everything
    for anchor in other:
        met = unmatched & places[anchor]
        unmatched = (unmatched + met | unmatched - met) & everything
    return len(one) - unmatched.bit_count()


def syncmer_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; NULL counts as an empty text, whose fingerprint is empty."""

    @F.arrow_udf("string")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(anchors(t or "")) for t in texts.to_pylist()], pa.string())

    return of_texts(text)
