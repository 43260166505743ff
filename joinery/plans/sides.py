"""The join catalogue over the keyed record sets side_a, side_b and side_c.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` under their declared schemas and returns a lazy DataFrame.
Equi-joins pair side_a (A) with side_b (B) on ``key``; cross joins pair A
with the small side_c (C).  Two-sided results keep both sides' columns, and
the names both sides use (``key``, ``loaded_at``) get ``_a`` and ``_b``
suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery import kinds
from joinery.operators import history
from joinery.operators.as_of import as_of_join
from joinery.operators.joins import join
from joinery.operators.preview import preview
from joinery.operators.pair import JoinPair
from joinery.operators.sql import anti_via_left_join, cross_via_full_join, semi_via_exists, sql_join, sql_join_pair
from joinery.session import new_run_folder, table_path
from joinery.sources.tables import LEFT_DECLARED_SCHEMA, SIDE_A_SCHEMA, read_table, register_view
from joinery.sources.typed import read_declared, report

SUFFIXES = ("_a", "_b")
A, B, C = "side_a", "side_b", "side_c"


def sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, base_dir, A), read_table(spark, base_dir, B), read_table(spark, base_dir, C)


def register_sides(spark: SparkSession, base_dir: str) -> None:
    """Name side_a, side_b and side_c for SQL, replacing earlier views."""
    a, b, c = sides(spark, base_dir)
    register_view(a, A)
    register_view(b, B)
    register_view(c, C)


# DataFrame joins -----------------------------------------------------------

def dataframe_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """A joined with B on key (or with C, for a cross join) under ``how``."""
    a, b, c = sides(spark, base_dir)
    if kinds.kind_of_how(how) == kinds.CROSS:
        return join(a, c, None, how)
    return join(a, b, "key", how, suffixes=SUFFIXES)


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of an A row and a B row with equal, non-NULL keys."""
    return dataframe_join(spark, base_dir, "inner")


def join_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each A row beside the B row of its key that was current when it was loaded."""
    return as_of_join(read_table(spark, base_dir, A), read_table(spark, base_dir, B), "key", "loaded_at", suffixes=SUFFIXES)


def overlapping_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The A and B versions of each key that were valid at the same time, and from when to when."""
    return history.overlapping_versions(read_table(spark, base_dir, A), read_table(spark, base_dir, B), "key", "loaded_at")


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner pairs plus each unmatched A row, padded with NULLs."""
    return dataframe_join(spark, base_dir, "left")


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner pairs plus each unmatched B row, padded; A's columns stay first."""
    return dataframe_join(spark, base_dir, "right")


def join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner pairs plus the unmatched rows of both sides, padded."""
    return dataframe_join(spark, base_dir, "full")


def join_on_two_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full join on key and code together; a NULL in either column matches nothing."""
    a, b = read_table(spark, base_dir, "side_a"), read_table(spark, base_dir, "side_b")
    return join(a, b, ["key", ("col2_a", "col2_b")], "full", suffixes=SUFFIXES)


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rows with no B row of equal key; NULL-key rows are always kept."""
    return dataframe_join(spark, base_dir, "left_anti")


def join_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rows with at least one B row of equal key, each once per copy."""
    return dataframe_join(spark, base_dir, "left_semi")


def join_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every A row paired with every C row."""
    return dataframe_join(spark, base_dir, "cross")


def side_pair(spark: SparkSession, base_dir: str, persist: bool = False, folder: str | None = None) -> JoinPair:
    """side_a and side_b prepared once for several joins on key (written
    under ``folder`` when ``persist``)."""
    a, b, _ = sides(spark, base_dir)
    return JoinPair(a, b, "key", persist=persist, folder=folder)


def join_how_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the join under each of the 18 spellings of ``how``.

    All counts come from one Spark job over one prepared pair of sides;
    spellings of one kind plan the same join, so shuffles are shared.
    """
    pair = side_pair(spark, base_dir)
    parts = [(join_cross(spark, base_dir) if kind == kinds.CROSS else pair.join(spelling, suffixes=SUFFIXES))
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(spelling).alias("spelling"), F.lit(kind).alias("kind"), "n_rows")
             for spelling, kind in kinds.all_how_spellings()]
    return _union(parts)


# Spark SQL joins over named views ------------------------------------------

def spark_sql_join(spark: SparkSession, base_dir: str, keywords: str) -> DataFrame:
    """``side_a A <keywords> JOIN side_b B ON A.key = B.key`` (C for CROSS)."""
    register_sides(spark, base_dir)
    if kinds.kind_of_keywords(keywords) == kinds.CROSS:
        return sql_join(spark, A, C, None, keywords)
    return sql_join(spark, A, B, "key", keywords, suffixes=SUFFIXES)


def sql_join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inner join written as Spark SQL over named views."""
    return spark_sql_join(spark, base_dir, "INNER")


def sql_join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """The left outer join written as Spark SQL over named views."""
    return spark_sql_join(spark, base_dir, "LEFT")


def sql_join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """The right outer join written as Spark SQL over named views."""
    return spark_sql_join(spark, base_dir, "RIGHT")


def sql_join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full outer join written as Spark SQL over named views."""
    return spark_sql_join(spark, base_dir, "FULL")


def sql_join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """``LEFT ANTI JOIN`` over named views."""
    return spark_sql_join(spark, base_dir, "LEFT ANTI")


def sql_join_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """``LEFT SEMI JOIN`` over named views."""
    return spark_sql_join(spark, base_dir, "LEFT SEMI")


def sql_join_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """``CROSS JOIN`` of side_a and side_c over named views."""
    return spark_sql_join(spark, base_dir, "CROSS")


def sql_join_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the SQL join under each of the 12 keyword spellings,
    over one prepared pair of sides."""
    register_sides(spark, base_dir)
    pair = JoinPair(spark.table(A), spark.table(B), "key")
    parts = [(sql_join(spark, A, C, None, kw) if kind == kinds.CROSS
              else sql_join_pair(spark, pair, kw, suffixes=SUFFIXES))
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(kw).alias("spelling"), F.lit(kind).alias("kind"), "n_rows")
             for kw, kind in kinds.all_sql_keywords()]
    return _union(parts)


# Portable (standard) SQL forms ----------------------------------------------

def std_anti_via_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anti join as a left join that keeps rows whose B key is padding."""
    register_sides(spark, base_dir)
    return anti_via_left_join(spark, A, B, "key")


def std_semi_via_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The semi join as a correlated EXISTS subquery."""
    register_sides(spark, base_dir)
    return semi_via_exists(spark, A, B, "key")


def std_cross_via_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cross join as ``side_a FULL JOIN side_c ON TRUE``."""
    register_sides(spark, base_dir)
    return cross_via_full_join(spark, A, C)


# Parts of join statements ---------------------------------------------------

def filter_is_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of A LEFT JOIN B whose B key is NULL padding.

    Only padded rows survive the filter, and their B columns are all NULL,
    so B enters the join as its distinct keys with NULL payload columns:
    the rows are the same, but no matching pair is ever formed.
    """
    a, b, _ = sides(spark, base_dir)
    b_keys = b.select("key").distinct().select(
        "key", *[F.lit(None).cast(f.dataType).alias(f.name) for f in b.schema.fields if f.name != "key"])
    return join(a, b_keys, "key", "left", suffixes=SUFFIXES).where(F.col("key_b").isNull())


def predicate_true(spark: SparkSession, base_dir: str) -> DataFrame:
    """side_c full-joined to itself on TRUE: every ordered pair of its rows."""
    register_sides(spark, base_dir)
    return cross_via_full_join(spark, C, C, prefixes=("l_", "r_"))


def predicate_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """B rows for which a correlated EXISTS finds an A row with the same key."""
    register_sides(spark, base_dir)
    return semi_via_exists(spark, B, A, "key")


def predicate_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each A row with the number of B rows whose key equals its key.

    B is first reduced to one count per key (partial counts map-side), then
    left-joined: the number of matches is never materialised as pairs.
    """
    a, b, _ = sides(spark, base_dir)
    counts = b.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n_matches"))
    joined = join(a, counts, "key", "left", suffixes=SUFFIXES)
    return joined.select(F.col("key_a").alias("key"), "col1_a", "col2_a", F.col("loaded_at").alias("loaded_at"),
                         F.coalesce(F.col("n_matches"), F.lit(0).cast("long")).alias("n_matches"))


def project_one_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """A LEFT JOIN B, keeping A's columns only: each A row max(n, 1) times,
    where n counts B's rows with its key.

    B is read as its keys alone, so the pairs carry nothing of it.
    """
    a, b, _ = sides(spark, base_dir)
    joined = join(a, b.select("key"), "key", "left", suffixes=SUFFIXES)
    return joined.select(F.col("key_a").alias("key"), "col1_a", "col2_a", "loaded_at")


def relation_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """side_b joined to itself under aliases l and r on equal keys."""
    _, b, _ = sides(spark, base_dir)
    payload = b.select("key", "col1_b", "col2_b")
    return join(payload, payload, "key", "inner", prefixes=("l_", "r_"))


# Sources and the sink --------------------------------------------------------

def source_typed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """side_a under the catalogue's declared left schema (key INT NOT NULL,
    col1_a, col2_a).  Rows with a NULL key are written, with all their
    columns, to a reject folder of this run; the returned and rejected
    counts are logged and written beside it."""
    run = new_run_folder(spark, "source_typed_rows")
    declared = read_declared(spark, table_path(base_dir, A), LEFT_DECLARED_SCHEMA, SIDE_A_SCHEMA)
    declared.write_rejects(f"{run}/rejects")
    report("source_typed_rows", declared.counts(), f"{run}/counts")
    return declared.rows


def source_temp_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """side_a registered under a session name and read back through SQL."""
    a, _, _ = sides(spark, base_dir)
    register_view(a, A)
    return spark.sql(f"SELECT * FROM {A}")


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 rows of side_a in a repeatable order, numbered by rank."""
    a, _, _ = sides(spark, base_dir)
    order = [F.col("key").asc_nulls_first(), F.col("loaded_at").asc_nulls_first(),
             F.col("col1_a").asc_nulls_first(), F.col("col2_a").asc_nulls_first()]
    return preview(a, 20, order, rank_col="rank")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


# What each query returns, as DuckDB SQL over the tables registered under
# their own names; the tests compare the queries with these.

_A_AS = "a.key AS key_a, a.col1_a, a.col2_a, a.loaded_at AS loaded_at_a"
_B_AS = "b.key AS key_b, b.col1_b, b.col2_b, b.loaded_at AS loaded_at_b"

INNER_PAIRS_SQL = f"SELECT {_A_AS}, {_B_AS} FROM side_a a JOIN side_b b ON a.key = b.key"
LEFT_PAIRS_SQL = f"SELECT {_A_AS}, {_B_AS} FROM side_a a LEFT JOIN side_b b ON a.key = b.key"
RIGHT_PAIRS_SQL = f"SELECT {_A_AS}, {_B_AS} FROM side_a a RIGHT JOIN side_b b ON a.key = b.key"
FULL_PAIRS_ON_KEY_AND_CODE_SQL = (f"SELECT {_A_AS}, {_B_AS} FROM side_a a FULL JOIN side_b b "
                                  "ON a.key = b.key AND a.col2_a = b.col2_b")
FULL_PAIRS_SQL = f"SELECT {_A_AS}, {_B_AS} FROM side_a a FULL JOIN side_b b ON a.key = b.key"
UNMATCHED_A_ROWS_SQL = "SELECT * FROM side_a a WHERE NOT EXISTS (SELECT 1 FROM side_b b WHERE b.key = a.key)"
MATCHED_A_ROWS_SQL = "SELECT * FROM side_a a WHERE EXISTS (SELECT 1 FROM side_b b WHERE b.key = a.key)"
A_CROSS_C_SQL = "SELECT a.*, c.* FROM side_a a CROSS JOIN side_c c"


def _counts_by_spelling_sql(spellings: list[tuple[str, str]]) -> str:
    body = {kinds.INNER: INNER_PAIRS_SQL, kinds.LEFT: LEFT_PAIRS_SQL, kinds.RIGHT: RIGHT_PAIRS_SQL,
            kinds.FULL: FULL_PAIRS_SQL, kinds.LEFT_ANTI: UNMATCHED_A_ROWS_SQL,
            kinds.LEFT_SEMI: MATCHED_A_ROWS_SQL, kinds.CROSS: A_CROSS_C_SQL}
    return "\nUNION ALL\n".join(
        f"SELECT '{s}' AS spelling, '{k}' AS kind, (SELECT count(*) FROM ({body[k]})) AS n_rows"
        for s, k in spellings)


COUNTS_BY_HOW_SPELLING_SQL = _counts_by_spelling_sql(kinds.all_how_spellings())
COUNTS_BY_SQL_KEYWORDS_SQL = _counts_by_spelling_sql(kinds.all_sql_keywords())

PADDED_LEFT_ROWS_SQL = (f"SELECT {_A_AS}, {_B_AS} FROM side_a a LEFT JOIN side_b b ON a.key = b.key "
                        "WHERE b.key IS NULL")
C_PAIRS_ON_TRUE_SQL = ("SELECT l.c_id AS l_c_id, l.c_name AS l_c_name, l.c_group AS l_c_group, "
                       "r.c_id AS r_c_id, r.c_name AS r_c_name, r.c_group AS r_c_group "
                       "FROM side_c l FULL JOIN side_c r ON TRUE")
MATCHED_B_ROWS_SQL = "SELECT * FROM side_b b WHERE EXISTS (SELECT 1 FROM side_a a WHERE a.key = b.key)"
A_ROWS_WITH_MATCH_COUNTS_SQL = ("SELECT a.*, (SELECT count(*) FROM side_b b WHERE b.key = a.key) AS n_matches "
                                "FROM side_a a")
A_COLUMNS_OF_LEFT_JOIN_SQL = "SELECT a.* FROM side_a a LEFT JOIN side_b b ON a.key = b.key"
B_SELF_PAIRS_SQL = ("SELECT l.key AS l_key, l.col1_b AS l_col1_b, l.col2_b AS l_col2_b, "
                    "r.key AS r_key, r.col1_b AS r_col1_b, r.col2_b AS r_col2_b "
                    "FROM side_b l JOIN side_b r ON l.key = r.key")
A_DECLARED_ROWS_SQL = "SELECT key, col1_a, col2_a FROM side_a WHERE key IS NOT NULL"
A_ROWS_SQL = "SELECT * FROM side_a"
A_FIRST_20_SQL = ("SELECT CAST(row_number() OVER (ORDER BY key NULLS FIRST, loaded_at NULLS FIRST, "
                  "col1_a NULLS FIRST, col2_a NULLS FIRST) AS INTEGER) AS rank, key, col1_a, col2_a, loaded_at "
                  "FROM side_a ORDER BY rank LIMIT 20")
A_WITH_CURRENT_B_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS id FROM side_a),
m AS (SELECT a.id, b.*, row_number() OVER (PARTITION BY a.id ORDER BY b.loaded_at DESC, b.col1_b NULLS FIRST,
                                           b.col2_b NULLS FIRST) AS place
      FROM a JOIN side_b b ON a.key = b.key AND b.loaded_at <= a.loaded_at)
SELECT a.key AS key_a, col1_a, col2_a, a.loaded_at AS loaded_at_a, m.key AS key_b, col1_b, col2_b, m.loaded_at AS loaded_at_b
FROM a LEFT JOIN m ON a.id = m.id AND place = 1"""

OVERLAPPING_VERSIONS_SQL = """
WITH va AS (SELECT key, loaded_at AS since, col1_a, col2_a, lead(loaded_at) OVER (PARTITION BY key ORDER BY loaded_at) AS until
            FROM (SELECT * FROM side_a WHERE key IS NOT NULL QUALIFY row_number() OVER (
                  PARTITION BY key, loaded_at ORDER BY col1_a NULLS FIRST, col2_a NULLS FIRST) = 1)),
vb AS (SELECT key, loaded_at AS since, col1_b, col2_b, lead(loaded_at) OVER (PARTITION BY key ORDER BY loaded_at) AS until
       FROM (SELECT * FROM side_b WHERE key IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY key, loaded_at ORDER BY col1_b NULLS FIRST, col2_b NULLS FIRST) = 1))
SELECT va.key, greatest(va.since, vb.since) AS valid_from, least(va.until, vb.until) AS valid_to, col1_a, col2_a, col1_b, col2_b
FROM va JOIN vb ON va.key = vb.key AND (vb.until IS NULL OR va.since < vb.until) AND (va.until IS NULL OR vb.since < va.until)"""
