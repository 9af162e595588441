"""Comparing the members of groups in bounded tasks.

A group of any size is dealt to cells of at most about ``2 * block`` members:
its members are hashed to blocks, and each pair of blocks meets in one cell.
Inside a cell a breadth-first search follows the links it finds and returns a
spanning forest of them, so the output has fewer rows than the cell has
members, however many pairs are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``linked(one, others)``: which members at the positions ``others`` are linked with the one at ``one``.
Linked = Callable[[int, np.ndarray], np.ndarray]


def deal(members: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Add ``cell`` (where a copy of the member goes) and ``side`` (0 or 1; -1 where a block meets itself).

    ``size`` is the number of the group's members. A group of up to ``block``
    members has one cell and its rows are not copied.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (
        members.withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), -1).when(F.col("_own") < F.col("_other"), 0).otherwise(1))
        .drop("_own", "_other")
    )


def spanning_links(side: np.ndarray, linked: Linked) -> list[tuple[int, int]]:
    """A spanning forest of the links in one cell, as pairs of positions.

    Each member is compared only with those that the search has not reached,
    so a group of mutual copies costs one comparison a member.
    """
    found, waiting = [], np.arange(len(side))
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            others = waiting if side[one] < 0 else waiting[side[waiting] != side[one]]
            if len(others):
                near = others[linked(one, others)]
                if len(near):
                    found += [(one, x) for x in near]
                    queue += list(near)
                    waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return found


def links_in_cells(members: DataFrame, payload: list[str], prepare: Callable[[pd.DataFrame], Linked]) -> DataFrame:
    """Edges (a, b) between linked members of the same cell; ``prepare`` makes the comparison of one cell."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []

        def edges(cell: pd.DataFrame) -> pd.DataFrame:
            ends, ids, of = [], cell["id"].to_numpy(), cell["cell"].to_numpy()
            border = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
            for start, stop in zip(border, [*border[1:], len(cell)]):
                if stop - start > 1:
                    part = cell.iloc[start:stop]
                    ends += [(ids[start + x], ids[start + y]) for x, y in spanning_links(part["side"].to_numpy(), prepare(part))]
            return pd.DataFrame(ends, columns=["a", "b"], dtype="int64")

        for batch in batches:  # sorted by cell; the last cell of a batch may go on in the next
            last = batch["cell"].iloc[-1] if len(batch) else None
            if last is None:
                continue
            open_from = int(np.searchsorted(batch["cell"].to_numpy(), last))
            if open_from:
                yield edges(pd.concat([*kept, batch.iloc[:open_from]], ignore_index=True))
                kept = []
            elif kept and kept[-1]["cell"].iloc[-1] != last:
                yield edges(pd.concat(kept, ignore_index=True))
                kept = []
            kept.append(batch.iloc[open_from:])
        if kept:
            yield edges(pd.concat(kept, ignore_index=True))

    rows = members.select("cell", "side", "id", *payload).repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(run, "a long, b long")
