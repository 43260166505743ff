"""Finding where hashed stretches of text repeat across a corpus.

A finding is a hashed stretch with its place: document, position and length.  All
but the first place of a hash are copies.  Copies inside one Arrow batch are settled
before the shuffle, so a stretch found in a large share of all documents sends one
row a batch to its key's task, not one a copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm.rows import ID, MARK
from joinery.llm.words import mix

FINDINGS = f"anchor long, block long, {ID} long, {MARK} long, start int, n int"
PLACE = [ID, MARK, "start"]


def _later_copies(value: np.ndarray, ids: np.ndarray, marks: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where an equal value stands earlier, by document and position.  A repeated
    row is no copy of itself; its findings are joined to all rows of its name."""
    order = np.lexsort((start, marks, ids, value))
    after, before = order[1:], order[:-1]
    moved = (ids[after] != ids[before]) | (marks[after] != marks[before]) | (start[after] != start[before])
    later = np.zeros(len(value), bool)
    later[after] = moved & (value[after] == value[before])
    return later


def settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows of FINDINGS from (anchor, block, ids, marks, start, n).  Findings are compared
    by ``block`` and shuffled by ``anchor``.  A copy settled here has a NULL block and an
    anchor that scatters it."""
    anchor, block, ids, marks, start, n = (np.concatenate(x) for x in zip(*parts))
    later = _later_copies(block, ids, marks, start)
    scattered = mix(ids.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(later, scattered, anchor).view(np.int64)), pa.array(block.view(np.int64), mask=later),
        pa.array(ids), pa.array(marks), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
        ["anchor", "block", ID, MARK, "start", "n"])


def later_places(findings: DataFrame) -> DataFrame:
    """The places of all copies but the first, where anchor and block are the same hash."""
    before = F.lag(F.struct(*PLACE)).over(Window.partitionBy("anchor").orderBy(*PLACE))
    found = findings.select(*PLACE, "n", "block", before.alias("before"))
    return found.where(F.col("block").isNull() | (F.col("before") != F.struct(*PLACE))).select(*PLACE, "n")


def by_document(places: DataFrame, *more: str) -> DataFrame:
    """The start and length of each document's places, and the columns ``more``."""
    return places.groupBy(ID, MARK).agg(F.collect_list(F.struct("start", "n", *more)).alias("_spans"))


def covered(spans: pa.ListScalar, size: int, reach: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span of ``n`` windows of ``reach`` positions each."""
    edge = np.zeros(size + 1, np.int64)
    start, n = (spans.values.field(i).to_numpy() for i in (0, 1))
    np.add.at(edge, start, 1)
    np.add.at(edge, start + n + reach - 1, -1)
    return np.cumsum(edge[:-1]) > 0
