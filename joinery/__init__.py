"""Joins of large tables on Spark: every join kind, in DataFrame, Spark SQL and
portable SQL form, safe on skewed keys, plus the jobs built on them."""

from joinery.kinds import CROSS, FULL, INNER, KINDS, LEFT, LEFT_ANTI, LEFT_SEMI, RIGHT
from joinery.operators.joins import anti_join, cross_join, join, semi_join
from joinery.operators.pair import JoinPair

__all__ = ["join", "cross_join", "semi_join", "anti_join", "JoinPair",
           "INNER", "LEFT", "RIGHT", "FULL", "LEFT_ANTI", "LEFT_SEMI", "CROSS", "KINDS"]
