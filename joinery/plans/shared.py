"""Joins over the shared business tables: orders, events, documents, labels,
nation and region.

The recurring pair is *large orders* (orders above a total price of
450,000) and *purchase events* (events of type exactly ``purchase``),
joined on the customer: ``o_custkey = user_id``.  Filters and column
choices sit directly on the scans, so Spark pushes them into parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.operators.joins import join, look_up
from joinery.sources.tables import read_table

LARGE_ORDER_PRICE = 450000
CUSTOMER = ("o_custkey", "user_id")


def large_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders priced above 450,000 (NULL prices excluded): customer, status, priority."""
    return (read_table(spark, base_dir, "orders")
            .where(F.col("o_totalprice") > F.lit(LARGE_ORDER_PRICE))
            .select("o_custkey", "o_orderstatus", "o_orderpriority"))


def purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose type is exactly 'purchase' (case-sensitive, untrimmed)."""
    return (read_table(spark, base_dir, "events")
            .where(F.col("event_type") == F.lit("purchase"))
            .select("user_id", "event_id", "event_type"))


def flagship_large_order_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each large order paired with each purchase event of its customer."""
    return join(large_orders(spark, base_dir), purchase_events(spark, base_dir), CUSTOMER, "inner")


def large_orders_without_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large orders whose customer has no purchase event (anti join)."""
    return join(large_orders(spark, base_dir), purchase_events(spark, base_dir), CUSTOMER, "left_anti")


def large_orders_with_any_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large orders whose customer has a purchase event, each once (semi join)."""
    return join(large_orders(spark, base_dir), purchase_events(spark, base_dir), CUSTOMER, "left_semi")


def large_orders_purchases_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large orders and purchase events by customer, unmatched rows of both kept."""
    return join(large_orders(spark, base_dir), purchase_events(spark, base_dir), CUSTOMER, "full")


def large_orders_cross_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every large order paired with every region."""
    region = read_table(spark, base_dir, "region").select("r_regionkey", "r_name")
    return join(large_orders(spark, base_dir), region, None, "cross")


def documents_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality and toxicity labels, NULL when unlabelled."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality", "toxic")
    joined = join(docs, labels, "doc_id", "left", suffixes=("", "_label"))
    return joined.select("doc_id", "lang", "source", "quality", "toxic")


def project_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """documents joined to labels on doc_id keeping every column of both;
    the two doc_id columns become doc_id_l and doc_id_r."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    return join(docs, labels, "doc_id", "inner", suffixes=("_l", "_r"))


def nation_pairs_same_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of nations in the same region (a self-join)."""
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    pairs = join(nation, nation, "n_regionkey", "inner", prefixes=("l_", "r_"))
    return pairs.select(F.col("l_n_nationkey").alias("nationkey_l"), F.col("l_n_name").alias("n_name_l"),
                        F.col("r_n_nationkey").alias("nationkey_r"), F.col("r_n_name").alias("n_name_r"),
                        F.col("l_n_regionkey").alias("n_regionkey"))


def enriched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line beside its order, customer, part and supplier and their nations and regions.

    A line stays, padded, where a key is NULL or unknown.  Each looked-up table holds a key
    once.  Customers meet their orders first, so the lines are shuffled for one table less."""
    def table(name: str, *columns: str) -> DataFrame:
        return read_table(spark, base_dir, name).select(*columns)

    places = look_up(table("nation", "n_nationkey", "n_name", "n_regionkey"), table("region", "r_regionkey", "r_name"),
                     ("n_regionkey", "r_regionkey")).select("n_nationkey", "n_name", "r_name")

    def placed(rows: DataFrame, nation_key: str, prefix: str) -> DataFrame:
        named = places.toDF("n_nationkey", f"{prefix}_nation", f"{prefix}_region")
        return look_up(rows, named, (nation_key, "n_nationkey")).drop("n_nationkey", nation_key)

    customers = placed(table("customer", "c_custkey", "c_name", "c_mktsegment", "c_nationkey"), "c_nationkey", "customer")
    suppliers = placed(table("supplier", "s_suppkey", "s_name", "s_nationkey"), "s_nationkey", "supplier")
    orders = look_up(table("orders", "o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "o_orderpriority"), customers,
                     ("o_custkey", "c_custkey"))
    lines = wide = table("lineitem", "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_partkey", "l_suppkey")
    for rows, keys in ((orders, ("l_orderkey", "o_orderkey")), (table("part", "p_partkey", "p_name", "p_brand"), ("l_partkey", "p_partkey")),
                       (suppliers, ("l_suppkey", "s_suppkey"))):
        wide = look_up(wide, rows, keys, key_rows=lines)
    return wide.select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
                       F.to_date("o_orderdate").alias("order_date"), "o_orderstatus", "o_orderpriority", "c_name", "c_mktsegment",
                       "customer_nation", "customer_region", "p_name", "p_brand", "s_name", "supplier_nation", "supplier_region")


def customer_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each customer with the numbers and sums of their orders, order lines and events.

    What leads to no customer is gathered in one more row without a key, so every count and sum
    adds up to that of its table.  Each table is summed before it is joined, so that no
    order counts once for each of its lines."""
    lines = read_table(spark, base_dir, "lineitem").groupBy("l_orderkey").agg(F.count("*").alias("n_lines"), F.sum("l_quantity").alias("quantity"))
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    bought = join(orders, lines, ("o_orderkey", "l_orderkey"), "full").groupBy(F.col("o_custkey").alias("customer")).agg(
        F.count("o_orderkey").alias("n_orders"), F.sum("o_totalprice").alias("order_value"),
        F.sum("n_lines").alias("n_lines"), F.sum("quantity").alias("quantity"))
    events = read_table(spark, base_dir, "events").groupBy(F.col("user_id").alias("customer")).agg(
        F.count("*").alias("n_events"), F.sum("value").alias("event_value"))
    customers = read_table(spark, base_dir, "customer").select("c_custkey", "c_name", "c_mktsegment")
    known = join(customers, bought.unionByName(events, allowMissingColumns=True), ("c_custkey", "customer"), "full")
    counts, sums = ("n_orders", "n_lines", "n_events"), ("order_value", "quantity", "event_value")
    rows = known.groupBy("c_custkey").agg(F.first("c_name").alias("c_name"), F.first("c_mktsegment").alias("c_mktsegment"),
                                          *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                                          *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums])
    return rows.select("c_custkey", "c_name", "c_mktsegment", *[c for pair in zip(counts, sums) for c in pair])


LINES_A_TASK = 500_000   # order lines for each task that pairs the parts of orders


def parts_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two parts that share an order, with the numbers of orders that hold both, the one and the other."""
    lines = read_table(spark, base_dir, "lineitem")
    # The tasks grow in number with the table, not in size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_A_TASK)
    baskets = lines.where("l_partkey is not null").select("l_orderkey", "l_partkey").distinct()
    spread = baskets.repartition(tasks, "l_orderkey")
    together = join(spread, spread, "l_orderkey", "inner", prefixes=("a_", "b_")).where("a_l_partkey < b_l_partkey")
    # Most pairs are rare: counted before the shuffle, nearly all pairs of a task's orders would be held in its memory.
    pairs = together.select(F.col("a_l_partkey").alias("part_1"), F.col("b_l_partkey").alias("part_2")).repartition(tasks, "part_1", "part_2")
    pairs = pairs.groupBy("part_1", "part_2").agg(F.count("*").alias("n_orders"))
    for side in ("1", "2"):
        alone = baskets.repartition(tasks, "l_partkey").groupBy(F.col("l_partkey").alias(f"part_{side}")).agg(F.count("*").alias(f"n_orders_{side}"))
        pairs = pairs.repartition(tasks, f"part_{side}").join(alone, f"part_{side}")
    return pairs.select("part_1", "part_2", "n_orders", "n_orders_1", "n_orders_2")


# What each query returns, as DuckDB SQL over the shared tables.

CUSTOMER_OVERVIEW_SQL = """
WITH o AS (SELECT c_custkey AS customer, count(*) AS n, sum(o_totalprice) AS v FROM orders LEFT JOIN customer ON o_custkey = c_custkey GROUP BY 1),
l AS (SELECT c_custkey AS customer, count(*) AS n, sum(l_quantity) AS v
      FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey GROUP BY 1),
e AS (SELECT c_custkey AS customer, count(*) AS n, sum(value) AS v FROM events LEFT JOIN customer ON user_id = c_custkey GROUP BY 1),
c AS (SELECT c_custkey, c_name, c_mktsegment FROM customer UNION ALL SELECT NULL, NULL, NULL
      WHERE EXISTS (SELECT 1 FROM (SELECT customer FROM o UNION ALL SELECT customer FROM l UNION ALL SELECT customer FROM e) WHERE customer IS NULL))
SELECT c_custkey, c_name, c_mktsegment, coalesce(o.n, 0) AS n_orders, coalesce(o.v, 0) AS order_value, coalesce(l.n, 0) AS n_lines,
       coalesce(l.v, 0) AS quantity, coalesce(e.n, 0) AS n_events, coalesce(e.v, 0) AS event_value
FROM c LEFT JOIN o ON c_custkey IS NOT DISTINCT FROM o.customer LEFT JOIN l ON c_custkey IS NOT DISTINCT FROM l.customer
LEFT JOIN e ON c_custkey IS NOT DISTINCT FROM e.customer"""
PARTS_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT l_partkey, count(*) AS n FROM b GROUP BY 1)
SELECT x.l_partkey AS part_1, y.l_partkey AS part_2, count(*) AS n_orders, any_value(n1.n) AS n_orders_1, any_value(n2.n) AS n_orders_2
FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.l_partkey < y.l_partkey
JOIN n n1 ON n1.l_partkey = x.l_partkey JOIN n n2 ON n2.l_partkey = y.l_partkey GROUP BY 1, 2"""

ENRICHED_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, CAST(o_orderdate AS DATE) AS order_date,
       o_orderstatus, o_orderpriority, c_name, c_mktsegment, cn.n_name AS customer_nation, cr.r_name AS customer_region,
       p_name, p_brand, s_name, sn.n_name AS supplier_nation, sr.r_name AS supplier_region
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN supplier ON l_suppkey = s_suppkey
LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN region cr ON cn.n_regionkey = cr.r_regionkey
LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey LEFT JOIN region sr ON sn.n_regionkey = sr.r_regionkey"""

_LARGE_AND_PURCHASES = (
    "WITH l AS (SELECT o_custkey, o_orderstatus, o_orderpriority FROM orders WHERE o_totalprice > 450000), "
    "r AS (SELECT user_id, event_id, event_type FROM events WHERE event_type = 'purchase') ")
LARGE_ORDER_PURCHASE_PAIRS_SQL = _LARGE_AND_PURCHASES + "SELECT * FROM l JOIN r ON o_custkey = user_id"
LARGE_ORDERS_WITHOUT_PURCHASE_SQL = (_LARGE_AND_PURCHASES +
                                     "SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE o_custkey = user_id)")
LARGE_ORDERS_WITH_PURCHASE_SQL = (_LARGE_AND_PURCHASES +
                                  "SELECT * FROM l WHERE EXISTS (SELECT 1 FROM r WHERE o_custkey = user_id)")
LARGE_ORDERS_PURCHASES_FULL_SQL = _LARGE_AND_PURCHASES + "SELECT * FROM l FULL JOIN r ON o_custkey = user_id"
LARGE_ORDERS_BY_REGION_SQL = _LARGE_AND_PURCHASES + "SELECT l.*, r_regionkey, r_name FROM l CROSS JOIN region"
DOCUMENTS_WITH_LABELS_SQL = ("SELECT d.doc_id, d.lang, d.source, b.quality, b.toxic "
                             "FROM documents d LEFT JOIN labels b ON d.doc_id = b.doc_id")
DOCUMENT_LABEL_PAIRS_SQL = ("SELECT d.doc_id AS doc_id_l, d.text, d.lang, d.source, d.n_chars, "
                            "b.doc_id AS doc_id_r, b.quality, b.toxic "
                            "FROM documents d JOIN labels b ON d.doc_id = b.doc_id")
NATION_PAIRS_SQL = ("SELECT a.n_nationkey AS nationkey_l, a.n_name AS n_name_l, b.n_nationkey AS nationkey_r, "
                    "b.n_name AS n_name_r, a.n_regionkey FROM nation a JOIN nation b ON a.n_regionkey = b.n_regionkey")
