"""Order-free fingerprints of a bag of rows, for comparing large results.

Two results are equal bags when every row occurs equally often in both.
Checking that exactly would shuffle every row of both.  Instead each row is
hashed twice (64-bit xxHash with two different leading values) and the bag
is summarised by its row count and the two sums of hashes.  Equal bags
always give equal fingerprints; unequal bags give equal ones with negligible
probability.  Sums add up, so the fingerprint of a concatenation is the sum
of the parts' fingerprints, and each fingerprint is a single map-side
aggregation.

Each column enters the hash together with a NULL flag, so that a NULL moved
to another column changes the hash (Spark's hash skips NULL values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N, H1, H2 = "n", "h1", "h2"


def _args(df: DataFrame) -> list[Column]:
    args: list[Column] = []
    for name in df.columns:
        c = F.col("`" + name.replace("`", "``") + "`")
        args += [c, c.isNull()]
    return args


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    args = _args(df)
    return F.xxhash64(F.lit(1), *args), F.xxhash64(F.lit(2), *args)


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``n`` (rows), ``h1`` and ``h2`` (exact decimal sums of the hashes)."""
    h1, h2 = row_hashes(df)
    dec = "decimal(20,0)"
    return df.agg(F.count(F.lit(1)).alias(N),
                  F.coalesce(F.sum(h1.cast(dec)), F.lit(0).cast("decimal(30,0)")).alias(H1),
                  F.coalesce(F.sum(h2.cast(dec)), F.lit(0).cast("decimal(30,0)")).alias(H2))
