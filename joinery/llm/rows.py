"""Naming document rows, so that findings can be joined back to them."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID, MARK, TEXT = "_row_id", "_row_mark", "_row_text"
LAST_ID = (1 << 63) - 1


def named(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a row name: the id (NULL counts as the largest) and a hash of
    the text, which tells apart rows that share an id.  Rows equal in both are one
    document.  ``_row_text`` is the text, empty for NULL."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.withColumns({ID: F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID)),
                             MARK: F.xxhash64(text), TEXT: text})


def bare(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the row name and the text."""
    return named(docs, id_col, text_col).select(ID, MARK, TEXT)


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let input columns whose names begin with "_", as working columns do, pass an operator under other names."""
    @wraps(operator)
    def safe(docs: DataFrame, *args, **kwargs) -> DataFrame:
        asked = {x for x in (*args, *kwargs.values()) if isinstance(x, str)}
        marks = "own"
        while any(c.startswith(marks) for c in docs.columns):
            marks += "n"
        renamed = {c: marks + c for c in docs.columns if c.startswith("_") and c not in asked}
        out = operator(docs.withColumnsRenamed(renamed), *args, **kwargs)
        return out.withColumnsRenamed({new: old for old, new in renamed.items()})
    return safe
