"""Reading a table under a declared schema that files cannot enforce.

Parquet makes every column nullable when read, whatever the writer
declared, so a declared ``NOT NULL`` has to be enforced after the scan.
``read_declared`` splits the input into rows that keep the declared schema
(restricted to its columns) and rejected rows (with every source column), so
nothing is silently dropped.  Both parts are lazy views of one scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("joinery")


@dataclass
class DeclaredRead:
    rows: DataFrame      # rows that keep the declared schema, its columns only
    rejects: DataFrame   # rows that break it, with all source columns
    violation: Column    # true for a row that breaks the declared schema
    source: DataFrame

    rejects_folder: str | None = None

    def write_rejects(self, folder: str) -> str:
        """Write the rejected rows to ``folder`` (a new folder) and return it."""
        self.rejects.write.mode("errorifexists").parquet(folder)
        self.rejects_folder = folder
        return folder

    def counts(self) -> dict[str, int]:
        """Returned and rejected row counts.

        The total is a row count of the source, which parquet answers from
        file footers; the rejected count comes from the written rejects
        when they exist, else from one aggregation of the source.
        """
        spark = self.source.sparkSession
        if self.rejects_folder is not None:
            total = self.source.count()
            rejected = spark.read.parquet(self.rejects_folder).count()
        else:
            row = self.source.agg(F.count(F.lit(1)).alias("total"),
                                  F.count_if(self.violation).alias("rejected")).first()
            total, rejected = int(row["total"]), int(row["rejected"])
        return {"returned": total - rejected, "rejected": rejected}


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  source_schema: T.StructType | None = None) -> DeclaredRead:
    """Read ``path`` and enforce ``declared``'s non-null columns.

    ``source_schema`` is the full schema of the stored table, when it has
    columns beyond the declared ones.
    """
    reader = spark.read.schema(source_schema) if source_schema is not None else spark.read
    source = reader.parquet(path)
    required = [f.name for f in declared.fields if not f.nullable]
    violation = F.lit(False)
    for name in required:
        violation = violation | F.col(name).isNull()
    rows = source.where(~violation).select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
    return DeclaredRead(rows, source.where(violation), violation, source)


def report(name: str, counts: dict[str, int], folder: str | None = None) -> None:
    """Log row counts and, given a folder, write them there as a one-row table."""
    log.info("%s: %s", name, ", ".join(f"{k}={v}" for k, v in counts.items()))
    if folder is not None:
        spark = SparkSession.getActiveSession()
        schema = T.StructType([T.StructField(k, T.LongType(), False) for k in counts])
        spark.createDataFrame([tuple(counts.values())], schema).coalesce(1).write.mode("errorifexists").parquet(folder)
