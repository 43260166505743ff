"""Hard negatives for contrastive training, by exact search in shared sorted lists.

For some rows of a table of labelled vectors, the anchors, the closest rows of the same
label are positives, and the closest rows of other labels that are nearly as close as a
positive are its hard negatives.

Anchors are clustered by angle.  No vector at angle t from a cluster's centre can have an
inner product with a member above its length times the cosine of t less the cluster's
width, so the candidates are sorted by this bound once for each cluster.  Every member
walks that list and stops where the bound falls below what it has already found
(Abuzaid et al. 2019).  The result is exact.

Anchors and candidates are dealt over a grid, whose cells are tasks of limited size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.session import new_run_folder

CELL_ANCHORS, CELL_ROWS = 50_000, 50_000    # about so many meet in one task
STEP = 2048                                 # candidates that a cluster compares at a time
SCALE = 256

FOUND = "anchor_id long, place int, vec_id long, score long"
NOTHING = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()


def codes(vectors: pa.ChunkedArray) -> np.ndarray:
    """Each vector as a line of whole numbers; shorter ones end in zeros."""
    flat = vectors.combine_chunks()
    sizes = flat.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while all sums stay exact there."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < 2**52:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)


def _clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and widest angle of each cluster, around about as many centres as each has members."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
    centres = units[::max(1, int(np.sqrt(len(units))))]
    own = (units @ centres.T).argmax(1)
    out = []
    for k in np.unique(own):
        members = np.flatnonzero(own == k)
        centre = units[members].mean(0)
        centre /= np.linalg.norm(centre) or 1
        out.append((members, centre, float(np.arccos(np.clip(units[members] @ centre, -1, 1)).max())))
    return out


class Ranges:
    """The ``most`` highest scores of one anchor within each of some ranges, ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low, high, most
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for k, (old_ids, old_scores) in enumerate(self.best):
            chosen = np.flatnonzero((scores >= self._floor(k)) & (scores <= self.high[k]))
            if len(chosen):
                ids_, scores_ = np.concatenate([old_ids, ids[chosen]]), np.concatenate([old_scores, scores[chosen]])
                order = np.lexsort((ids_, -scores_))[:self.most]
                self.best[k] = ids_[order], scores_[order]

    def _floor(self, k: int) -> int:
        scores = self.best[k][1]
        return scores[-1] if len(scores) == self.most else self.low[k]

    def floor(self) -> int | float:
        """No lower score can matter any more."""
        return min((self._floor(k) for k in range(len(self.best)) if self.low[k] <= self.high[k]), default=np.inf)


def walk(anchors: pa.Table, rows: pa.Table, same_label: bool, most: int, step: int = STEP) -> pa.Table:
    """For each anchor (``vec_id``, ``label``, ``vector``, ``lows``, ``highs``) its best rows in each of its ranges of scores."""
    if not len(anchors) or not len(rows):
        return NOTHING
    a, b = _same_width(codes(anchors["vector"]), codes(rows["vector"]))
    a_ids, a_labels, ids, labels = (t[c].to_numpy() for t in (anchors, rows) for c in ("vec_id", "label"))
    lengths, a_lengths = np.linalg.norm(b, axis=1), np.linalg.norm(a, axis=1)
    ranges = [Ranges(np.array(lo, np.int64), np.array(hi, np.int64), most) for lo, hi in zip(anchors["lows"].to_pylist(), anchors["highs"].to_pylist())]
    for members, centre, width in _clusters(a):
        angles = np.arccos(np.clip(np.divide(b @ centre, lengths, out=np.zeros(len(b)), where=lengths > 0), -1, 1))
        bound = lengths * np.cos(np.maximum(angles - width - 1e-7, 0)) + 1e-3
        order, active = np.argsort(-bound, kind="stable"), members
        for first in range(0, len(order), step):
            floors = np.array([ranges[m].floor() for m in active], float)
            limit = bound[order[first]] * a_lengths[active]
            active = active[limit * (1 + 1e-9 * np.sign(limit)) + 1 >= floors]
            if not len(active):
                break
            some = order[first:first + step]
            for m, scores in zip(active, _products(a[active], b[some])):
                fits = ((labels[some] == a_labels[m]) == same_label) & (ids[some] != a_ids[m])
                ranges[m].add(ids[some][fits], scores[fits])
    out = [(a_ids[m], k, i, s) for m, r in enumerate(ranges) for k, found in enumerate(r.best) for i, s in zip(*(x.tolist() for x in found))]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), NOTHING.schema)], schema=NOTHING.schema) if out else NOTHING


def _searched(same_label: bool, most: int, step: int, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    return walk(anchors, rows, same_label, most, step)


def _search(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], same_label: bool, most: int) -> DataFrame:
    """The best rows of each anchor and range, ranked over all cells of the grid."""
    across, down = grid

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    anchors = anchors.select("*", dealt(across).alias("x"), every(down).alias("y"))
    rows = rows.select("*", dealt(down).alias("y"), every(across).alias("x"))
    found = anchors.groupBy("x", "y").cogroup(rows.groupBy("x", "y")).applyInArrow(partial(_searched, same_label, most, STEP), FOUND)
    place = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchors: str | Column, positives: int = 5, negatives: int = 5, closeness: int = 80,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives for each anchor, a row that fulfils the condition ``anchors``, and each of its positives.

    A score is the inner product of two vectors, whose components x are read as floor(256 x).  Positives
    are the ``positives`` highest-scoring other rows of the anchor's label; their negatives are the ``negatives``
    highest-scoring rows of other labels with ``closeness`` to 100 per cent of the positive's score.  Ties go to the
    smaller id.  Returned are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id or label, or a vector that is NULL or has a NULL or non-finite component, take no
    part.  Of rows that share an id the one with the smallest label, then vector, counts.  A shorter vector
    counts as followed by zeros.  Scores must fit 64 bits.
    """
    folder, spark = new_run_folder(vectors.sparkSession, "hard_negatives"), vectors.sparkSession
    finite = F.forall(F.col(f"`{vector_col}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & F.coalesce(finite, F.lit(False))
    row = F.struct(F.col(f"`{label_col}`").cast("long").alias("label"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    asked = F.expr(anchors) if isinstance(anchors, str) else anchors
    rows = vectors.where(known).groupBy(F.col(f"`{id_col}`").cast("long").alias("vec_id")).agg(F.min(row).alias("row"), F.max(asked).alias("asked"))
    rows.select("vec_id", "row.*", "asked").write.parquet(f"{folder}/rows")
    # read twice: a cogroup can't tell apart two sides that come from one DataFrame
    chosen, rows = (spark.read.schema("vec_id long, label long, vector array<double>, asked boolean").parquet(f"{folder}/rows") for _ in "ab")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("asked")).first()
    grid = -(-n_anchors // CELL_ANCHORS) or 1, max(-(-n // CELL_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))

    chosen, rows = chosen.where("asked").drop("asked"), rows.drop("asked")
    lowest, highest = (F.array(F.lit(x)) for x in (-2**62, 2**62))
    found = _search(chosen.select("*", lowest.alias("lows"), highest.alias("highs")), rows, grid, True, positives)
    found.write.parquet(f"{folder}/positives")
    found = spark.read.schema(f"{FOUND}, rank int").parquet(f"{folder}/positives")

    # A whole score fits if it is at least the share of the positive's, rounded up.
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("own"))
    low = F.transform("own", lambda p: F.ceil(p["score"] * F.lit(closeness).cast("decimal(3)") / 100).cast("long"))
    ranged = chosen.join(pairs, "vec_id").select("vec_id", "label", "vector", low.alias("lows"), F.transform("own", lambda p: p["score"]).alias("highs"))
    negative = _search(ranged, rows, grid, False, negatives)
    positive = found.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
