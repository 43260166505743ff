"""Two join inputs prepared once for many equi-joins on the same keys.

A job that joins the same pair of tables several ways (every kind, every
form) would otherwise sample, salt and shuffle both sides for each join.
``JoinPair`` does that work once per class of join kinds:

* two-sided kinds (inner, left, right, full) share one salting, which
  deals both sides of each hot key over a grid;
* semi and anti joins share another: the left side is split and the right
  side is reduced to its distinct keys first.

With ``persist=True`` each prepared side is also written once, under a
folder of the shared work root, as a table bucketed and sorted on its keys
(and salt) into ``spark.sql.shuffle.partitions`` buckets.  Every later join
of the pair, in any form, reads both sides as bucketed scans that are
already co-partitioned and shuffles neither of them; the written tables
also cut the lineage, so a lost executor costs a re-read, not a
re-shuffle.  ``release()`` forgets the tables (their files stay in the run
folder).  Without ``persist``, joins built in one query still share their
shuffles through Spark's exchange reuse.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.kinds import FULL, LEFT_ANTI, ONE_SIDED, kind_of_how
from joinery.operators import skew
from joinery.operators.joins import finish_join, key_pairs
from joinery.session import new_run_folder


@dataclass
class PreparedInputs:
    """Both sides ready for joins of one class of kinds."""

    left: DataFrame
    right: DataFrame
    salted: bool       # both sides carry the salt column; join on it too
    pad_filter: bool   # outer joins must drop padded rows of hot keys


class JoinPair:
    """``left`` and ``right`` prepared for equi-joins on ``on``.

    ``join(how)`` and the SQL builders in ``operators.sql`` (``sql_join_pair``
    and friends) read the prepared sides; results equal those of
    ``operators.joins.join`` on the raw inputs.  Call ``release()`` when the
    joins have run if ``persist=True``.
    """

    def __init__(self, left: DataFrame, right: DataFrame, on, *, hot_rows: int | None = None,
                 hot_pairs: int | None = None, skew_safe: bool = True, persist: bool = False,
                 folder: str | None = None):
        self.left, self.right = left, right
        self.pairs = key_pairs(on, left, right)
        self.skew_safe = skew_safe
        self.persist = persist
        self.hot_rows, self.hot_pairs = skew.settings(left.sparkSession, hot_rows, hot_pairs)
        self._prepared: dict[bool, PreparedInputs] = {}
        self._tables: list[str] = []
        self._folder = folder
        self._views: dict[bool, tuple[str, str]] = {}
        self._plain_left: DataFrame | None = None

    @property
    def left_keys(self) -> list[str]:
        return [lk for lk, _ in self.pairs]

    @property
    def right_keys(self) -> list[str]:
        return [rk for _, rk in self.pairs]

    def inputs(self, kind: str) -> PreparedInputs:
        """The prepared sides for joins of ``kind`` (built on first use)."""
        one_sided = kind in ONE_SIDED
        if one_sided not in self._prepared:
            self._prepared[one_sided] = self._prepare(one_sided)
        return self._prepared[one_sided]

    def _prepare(self, one_sided: bool) -> PreparedInputs:
        rkeys = self.right_keys
        right = self.right.select(*[F.col(f"`{k}`") for k in rkeys]).distinct() if one_sided else self.right
        widest = LEFT_ANTI if one_sided else FULL   # the kind that keeps the most unmatched rows
        salted = False
        if self.skew_safe:
            cands = skew.hot_candidates(self.left, right, self.pairs, widest, self.hot_rows, self.hot_pairs)
            salted = cands.any_for(widest)
        left = self.left
        if salted:
            s = skew.salt_inputs(left, right, self.pairs, widest, self.hot_rows, self.hot_pairs, cands)
            left, right = s.left, s.right
        if self.persist:
            extra = [skew.SALT] if salted else []
            if salted or self._plain_left is None:
                left = self._keep(left, self.left_keys + extra)
                if not salted:
                    self._plain_left = left   # both classes of kinds read the same unsalted left side
            else:
                left = self._plain_left
            right = self._keep(right, rkeys + extra)
        return PreparedInputs(left, right, salted, salted and not one_sided)

    def _keep(self, df: DataFrame, cols: list[str]) -> DataFrame:
        """Write ``df`` once as a table bucketed and sorted on ``cols`` and read it back."""
        spark = df.sparkSession
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self._folder is None:
            self._folder = new_run_folder(spark, "join_pair")
        name = f"joinery_pair_{uuid.uuid4().hex[:12]}"
        by = [F.col(f"`{c}`") for c in cols]
        # One task per bucket, so each bucket is one file.
        (df.repartition(n, *by).write.bucketBy(n, *cols).sortBy(*cols)
           .option("compression", "zstd").option("path", f"{self._folder}/{name}").saveAsTable(name))
        self._tables.append(name)
        return spark.table(name)

    def join(self, how: str, *, suffixes=None, prefixes=None) -> DataFrame:
        """The pair joined under any spelling of an equi-join kind."""
        kind = kind_of_how(how)
        p = self.inputs(kind)
        return finish_join(p.left, p.right, self.pairs, how, kind, p.salted, p.pad_filter,
                           list(self.left.columns), list(self.right.columns), suffixes, prefixes)

    def views(self, kind: str) -> tuple[str, str, PreparedInputs]:
        """Session view names of the prepared sides for ``kind``, for SQL."""
        one_sided = kind in ONE_SIDED
        p = self.inputs(kind)
        if one_sided not in self._views:
            token = uuid.uuid4().hex[:10]
            names = (f"_jn_pair_l_{token}", f"_jn_pair_r_{token}")
            p.left.createOrReplaceTempView(names[0])
            p.right.createOrReplaceTempView(names[1])
            self._views[one_sided] = names
        lname, rname = self._views[one_sided]
        return lname, rname, p

    def release(self) -> None:
        """Forget the tables this pair wrote; their files stay in its folder."""
        spark = self.left.sparkSession
        for name in self._tables:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")   # external: the files are kept
        self._tables.clear()
