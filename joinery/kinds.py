"""The seven join kinds and every spelling that names them.

Spark accepts several spellings for each join type, both as the ``how``
argument of ``DataFrame.join`` and as keywords before ``JOIN`` in SQL.  The
tables below list them in the order users usually meet them; the first
spelling of each kind is the canonical one.
"""

from __future__ import annotations

INNER = "inner"
LEFT = "left"
RIGHT = "right"
FULL = "full"
LEFT_ANTI = "left_anti"
LEFT_SEMI = "left_semi"
CROSS = "cross"

KINDS = (INNER, LEFT, RIGHT, FULL, LEFT_ANTI, LEFT_SEMI, CROSS)

# The 18 spellings of DataFrame.join's `how` argument, grouped by kind.
HOW_SPELLINGS = {
    INNER: ("inner",),
    LEFT: ("left", "leftouter", "left_outer"),
    RIGHT: ("right", "rightouter", "right_outer"),
    FULL: ("full", "outer", "fullouter", "full_outer"),
    LEFT_ANTI: ("leftanti", "anti", "left_anti"),
    LEFT_SEMI: ("leftsemi", "semi", "left_semi"),
    CROSS: ("cross",),
}

# The 12 keyword spellings that may stand before JOIN in Spark SQL.
SQL_KEYWORDS = {
    INNER: ("INNER",),
    LEFT: ("LEFT", "LEFT OUTER"),
    RIGHT: ("RIGHT", "RIGHT OUTER"),
    FULL: ("FULL", "FULL OUTER"),
    LEFT_ANTI: ("LEFT ANTI", "ANTI"),
    LEFT_SEMI: ("LEFT SEMI", "SEMI"),
    CROSS: ("CROSS",),
}

_HOW_TO_KIND = {s: kind for kind, spellings in HOW_SPELLINGS.items() for s in spellings}
_SQL_TO_KIND = {s: kind for kind, spellings in SQL_KEYWORDS.items() for s in spellings}

# Kinds whose result holds the left input's columns only.
ONE_SIDED = (LEFT_ANTI, LEFT_SEMI)
# Kinds that pad unmatched rows of the left / right input with NULLs.
KEEPS_LEFT = (LEFT, FULL)
KEEPS_RIGHT = (RIGHT, FULL)


def kind_of_how(how: str) -> str:
    """Map a ``how`` spelling (any case) to its join kind; raise on an unknown one."""
    kind = _HOW_TO_KIND.get(how.lower()) if isinstance(how, str) else None
    if kind is None:
        raise ValueError(f"unknown join type {how!r}; expected one of {sorted(_HOW_TO_KIND)}")
    return kind


def kind_of_keywords(keywords: str) -> str:
    """Map SQL join keywords such as ``'left outer'`` to a join kind."""
    norm = " ".join(keywords.upper().split()) if isinstance(keywords, str) else None
    kind = _SQL_TO_KIND.get(norm) if norm is not None else None
    if kind is None:
        raise ValueError(f"unknown SQL join keywords {keywords!r}; expected one of {sorted(_SQL_TO_KIND)}")
    return kind


def all_how_spellings() -> list[tuple[str, str]]:
    """Every (spelling, kind) pair of the DataFrame API, in table order."""
    return [(s, kind) for kind in KINDS for s in HOW_SPELLINGS[kind]]


def all_sql_keywords() -> list[tuple[str, str]]:
    """Every (keywords, kind) pair of Spark SQL, in table order."""
    return [(s, kind) for kind in KINDS for s in SQL_KEYWORDS[kind]]
