"""Small tables the tests build, each row chosen to separate the join kinds."""

from pyspark.sql import types as T

# One key for each combination of 0 to 3 left rows and 0 to 3 right rows; the third row of
# a key is an exact copy of its second.
LEFT_SCHEMA = T.StructType([T.StructField("id", T.IntegerType(), False),
                            T.StructField("tree", T.StringType(), True),
                            T.StructField("plot", T.StringType(), True)])
RIGHT_SCHEMA = T.StructType([T.StructField("id", T.IntegerType(), False),
                             T.StructField("bird", T.StringType(), True),
                             T.StructField("nest", T.StringType(), True)])
COMBINATIONS = {7 * n_left + n_right: (n_left, n_right) for n_left in range(4) for n_right in range(4)}
LEFT_ROWS = [(key, f"tree {key}", f"plot {min(i, 1)}") for key, (n, _) in COMBINATIONS.items() for i in range(n)]
RIGHT_ROWS = [(key, f"bird {key}", f"nest {min(i, 1)}") for key, (_, n) in COMBINATIONS.items() for i in range(n)]

EDGE_LEFT = T.StructType([T.StructField("k", T.IntegerType(), True), T.StructField("a", T.StringType(), True)])
EDGE_RIGHT = T.StructType([T.StructField("k", T.IntegerType(), True), T.StructField("b", T.StringType(), True)])

# case: (left rows, right rows, expected counts for
#        inner, left, right, full, anti, semi, cross, full on TRUE)
EDGE_CASES = {
    "null_keys": ([(10, "p"), (None, "q"), (20, "r")], [(10, "s"), (None, "t"), (30, "u")],
                  (1, 3, 3, 5, 2, 1, 9, 9)),
    "many_to_many": ([(10, "p"), (10, "q")], [(10, "s"), (10, "t"), (10, "u")], (6, 6, 6, 6, 0, 2, 6, 6)),
    "null_payload": ([(10, "p"), (20, "q")], [(10, None)], (1, 2, 1, 2, 1, 1, 2, 2)),
    "empty_right": ([(10, "p"), (20, "q")], [], (0, 2, 0, 2, 2, 0, 0, 2)),
    "empty_left": ([], [(10, "s")], (0, 0, 1, 1, 0, 0, 0, 1)),
    "both_empty": ([], [], (0, 0, 0, 0, 0, 0, 0, 0)),
}


def brute_join(left, right, kind, lk=0, rk=0):
    """Nested-loop join over Python tuples: the definition of each kind."""
    lw = len(left[0]) if left else 0
    rw = len(right[0]) if right else 0
    out = []
    matched_r = [False] * len(right)
    for lrow in left:
        hits = [j for j, rrow in enumerate(right)
                if lrow[lk] is not None and rrow[rk] is not None and lrow[lk] == rrow[rk]]
        for j in hits:
            matched_r[j] = True
        if kind == "left_semi":
            out += [lrow] if hits else []
        elif kind == "left_anti":
            out += [] if hits else [lrow]
        else:
            out += [tuple(lrow) + tuple(right[j]) for j in hits]
            if not hits and kind in ("left", "full"):
                out.append(tuple(lrow) + (None,) * rw)
    if kind in ("right", "full"):
        out += [(None,) * lw + tuple(r) for j, r in enumerate(right) if not matched_r[j]]
    return out
