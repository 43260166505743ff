from pyspark.sql import types as T

from joinery.functions.fingerprint import fingerprint

SCHEMA = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])


def fp(spark, rows):
    return tuple(fingerprint(spark.createDataFrame(rows, SCHEMA)).first())


def test_order_does_not_matter_but_multiplicity_does(spark):
    rows = [("a", "b"), ("c", None), ("a", "b")]
    assert fp(spark, rows) == fp(spark, list(reversed(rows)))
    assert fp(spark, rows) != fp(spark, rows[:2])
    assert fp(spark, rows[:2] + [("c", None)]) != fp(spark, rows)


def test_a_null_moved_to_another_column_changes_the_fingerprint(spark):
    assert fp(spark, [(None, "x")]) != fp(spark, [("x", None)])


def test_empty_bag(spark):
    assert fp(spark, [])[0] == 0
