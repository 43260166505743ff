"""Declared schemas of the joined tables and the readers that apply them.

Reading with a declared schema (never inferring one) keeps plans stable and
lets Spark prune columns and push filters into the parquet scan.  Parquet
files cannot promise NOT NULL, so a declared non-null column is enforced by
``sources.typed.read_declared``, which sets offending rows aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from joinery.session import table_path

# The left side: an account key, two text payloads and the arrival time.
SIDE_A_SCHEMA = T.StructType([
    T.StructField("key", T.IntegerType(), True),
    T.StructField("col1_a", T.StringType(), True),
    T.StructField("col2_a", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

# The right side, keyed by the same account domain.
SIDE_B_SCHEMA = T.StructType([
    T.StructField("key", T.IntegerType(), True),
    T.StructField("col1_b", T.StringType(), True),
    T.StructField("col2_b", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

# The small fixed side used for cross joins and self-joins.
SIDE_C_SCHEMA = T.StructType([
    T.StructField("c_id", T.LongType(), True),
    T.StructField("c_name", T.StringType(), True),
    T.StructField("c_group", T.IntegerType(), True),
])

# Raw delivered lines, before the key is typed.
LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("side", T.StringType(), True),
    T.StructField("key_text", T.StringType(), True),
    T.StructField("col1_text", T.StringType(), True),
    T.StructField("col2_text", T.StringType(), True),
])

# Messages to accounts and from them, with the time each was written and landed.
NOTICES_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("account", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("account", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The declared left table of the join catalogue: the key may not be NULL.
LEFT_DECLARED_SCHEMA = T.StructType([
    T.StructField("key", T.IntegerType(), False),
    T.StructField("col1_a", T.StringType(), True),
    T.StructField("col2_a", T.StringType(), True),
])

SCHEMAS = {
    "side_a": SIDE_A_SCHEMA,
    "side_b": SIDE_B_SCHEMA,
    "side_c": SIDE_C_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` under its declared schema.

    Tables without a declared schema here are read with the schema stored in
    their parquet footers, which is itself declared, not inferred from data.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(_nullable(schema)) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def from_rows(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """Make a table from Python rows and a declared schema.

    Unlike a file read, this keeps per-column nullability: a NULL in a column
    declared NOT NULL is rejected when the rows are checked.
    """
    return spark.createDataFrame(rows, schema=schema, verifySchema=True)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL, replacing any earlier view of that name.

    Registering computes and stores nothing; the view is inlined into every
    query that reads it.
    """
    df.createOrReplaceTempView(name)
    return df


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
