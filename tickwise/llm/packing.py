"""Best-fit packing of token pieces into training sequences.

Pieces of one length are interchangeable, so the packing is worked out on the
count of pieces per length: at most one number for each length up to the
capacity, whatever the size of the corpus.  For the longest length left, the
gap beside it is looked up among single lengths, sums of two and sums of
three; a combination that fills it exactly is used as often as the counts
allow.  What no combination completes is packed best-fit: longest first, into
the sequence with the least room that still suffices.

The plan is a list of patterns, each used many times.  Pieces are numbered in
order of length with a distributed sort, and a piece's number says which
pattern, which use of it and which place it takes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ranking import number_rows


def exact_fill(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths with sum ``gap``, the longest first; None if there are none."""
    if gap == 0:
        return ()
    if free[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        a = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (free[a] > 0) & (free[total - a] > (a == total - a))
        return (int(a[fits.argmax()]), int(total - a[fits.argmax()])) if fits.any() else None

    if found := pair(gap):
        return found
    there = (free > 0).astype(np.int64)
    sums = np.convolve(there, there)  # which totals two lengths can have
    for a in range(gap - 2, 0, -1):
        if free[a] and sums[gap - a]:
            free[a] -= 1
            rest = pair(gap - a)
            free[a] += 1
            if rest:
                return (a, *rest)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences that follow it."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    residual: list[tuple[int, int]] = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = exact_fill(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                residual.append((longest, int(left[longest])))
                left[longest] = 0
                break
            pattern = (longest, *rest)
            times = min(int(left[x]) // pattern.count(x) for x in pattern)
            for x in pattern:
                left[x] -= times
            plan.append((pattern, times))
    return plan + best_fit(residual, capacity)


def best_fit(lengths: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack (length, count), longest first, each into the fullest sequence with room for it."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in lengths:
        while n:
            room = min((r for r, groups in open_.items() if r >= length and groups), default=None)
            if room is None:
                each = min(n, capacity // length)
                times = n // each
                open_[capacity - each * length].append(((length,) * each, times))
                n -= each * times
                continue
            pattern, times = open_[room].pop()
            used = min(n, times)
            if times > used:
                open_[room].append((pattern, times - used))
            open_[room - length].append(((*pattern, length), used))
            n -= used
    return [g for groups in open_.values() for g in groups]


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces, so that sequences hold at most ``capacity`` tokens.

    ``pieces`` needs ``length`` (1 to ``capacity``) and is read twice; ``key``
    names columns that tell pieces apart.  Offsets in a sequence start at 0
    and leave no gap.  Repeated rows are packed as often as they occur; no rows
    give no sequences.  Columns named sequence_id or offset are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_rows(pieces.select(*kept), [F.col("length"), *map(F.col, key)], "_number", start=0)
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    next_number, total = {}, 0
    for length in sorted(counts):
        next_number[length] = total
        total += counts[length]
    runs, sequence = [], 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            runs.append((next_number[length], sequence, offset))
            next_number[length] += times
            offset += length
        sequence += times
    first, first_sequence, place = np.array(sorted(runs) or [(0, 0, 0)], dtype=np.int64).T

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def assign(number: pd.Series) -> pd.DataFrame:
        n = number.to_numpy()
        run = np.searchsorted(first, n, side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[run] + n - first[run], "offset": place[run]})

    return numbered.withColumn("_place", assign("_number")).select(*kept, "_place.sequence_id", "_place.offset")
