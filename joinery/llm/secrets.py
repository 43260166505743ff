"""Secrets in texts: known forms, and random-looking strings found by two Markov models.

One model describes random strings, the other ordinary identifiers; both give the
probability of a character after the one before.  A long run of key characters is a secret
if the mean log-likelihood ratio of the two is high enough.  Only built-in SQL functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.llm.rows import TEXT, keeps_columns, named

# Kind, pattern, and the group that must have a least number of characters.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9_]{4,19}(?![A-Za-z0-9+/_=-])"   # shorter than what is judged
THRESHOLD = 0.6                 # nats a character
PRIOR = 20                      # pairs that a character's own frequency counts for
TRAINING_DOCUMENTS = 20_000     # documents that give labelled samples are at most so many, chosen by a hash of their id

FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1


def _found(text: Column, kind: str, order: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The matches as structs (start, order, end, kind, value), counted in code points; the
    texts between the matches tell where each one lies."""
    p = F.lit(pattern)
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, p, F.lit(0))
    sizes = F.regexp_extract_all(text, p, F.lit(group)) if group else values
    pieces = F.arrays_zip(between.alias("gap"), values.alias("value"), sizes.alias("size"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.char_length(x["0"])
        end = begin + F.coalesce(F.char_length(x["1"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), x["1"].alias("value"))
        keep = F.coalesce(F.char_length(x["2"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    pieces = pieces.cast("array<struct<`0`:string,`1`:string,`2`:string>>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add)["spans"]).otherwise(none)


def _known(text: Column) -> list[Column]:
    return [_found(text, kind, i, pattern, group, least).alias(kind) for i, (kind, pattern, group, least) in enumerate(FORMS)]


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples (``value``, ``random``) from some documents: what has a known form is random,
    identifiers elsewhere are ordinary."""
    ids = docs.select(F.col(f"`{id_col}`").alias("_sampled")).dropna().distinct().orderBy(F.xxhash64("_sampled"), "_sampled").limit(TRAINING_DOCUMENTS)
    some = named(docs, id_col, text_col).join(F.broadcast(ids), F.col(f"`{id_col}`") == F.col("_sampled"), "left_semi")
    secrets = some.select(F.explode(F.concat(*_known(F.col(TEXT)))).alias("span")).select(F.col("span.value").alias("value"), F.lit(True).alias("random"))
    secrets = secrets.withColumn("value", F.regexp_replace("value", r"""^(?i)[a-z_]+["']?\x20*[:=]\x20*["']?""", ""))
    rest = F.col(TEXT)
    for _, pattern, _, _ in FORMS:
        rest = F.regexp_replace(rest, pattern, " ")
    words = some.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    return secrets.unionAll(words)


def _pair(value: Column, i: Column) -> Column:
    """The place of characters i and i + 1 in the table of ratios."""
    return (F.ascii(value.substr(i, F.lit(1))) - FIRST) * WIDTH + F.ascii(value.substr(i + 1, F.lit(1))) - FIRST


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of each character after each other.

    Pairs are counted over all samples whose characters lie from '+' to 'z'.  Where few pairs
    begin with a character, the next one's own frequency counts more.  Without samples all ratios are 0."""
    value, last = F.col("value"), F.char_length("value") - 1
    pairs = samples.where(last >= 1).where(~value.rlike(r"[^+-z]"))
    pairs = pairs.select("random", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: _pair(value, i))).alias("pair"))
    counts = {True: [0] * WIDTH ** 2, False: [0] * WIDTH ** 2}
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]

    def logs(own: list[int]) -> list[float]:
        total = sum(own) + WIDTH
        alone = [(sum(own[b::WIDTH]) + 1) / total for b in range(WIDTH)]
        after = [sum(own[a * WIDTH:(a + 1) * WIDTH]) + PRIOR for a in range(WIDTH)]
        return [math.log((n + PRIOR * alone[i % WIDTH]) / after[i // WIDTH]) for i, n in enumerate(own)]
    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]))]


@keeps_columns
def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in each whole text, and ``known_secrets``, those of FORMS.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``value``; spans are in
    order of start, then of kind as in FORMS.  Random strings that overlap a known form are
    not listed again.  A NULL or empty text has none.  Input columns of these names are replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c in (id_col, text_col) or c not in ("secrets", "known_secrets")]
    rows = named(docs, id_col, text_col).select(*columns, *[c.alias(f"_{kind}") for c, (kind, *_) in zip(_known(F.col(TEXT)), FORMS)],
                                               _found(F.col(TEXT), RANDOM, len(FORMS), CANDIDATE).alias("_long"))
    table = F.lit(ratios)

    def looks_random(span: Column) -> Column:
        value, last = span["value"], F.char_length(span["value"]) - 1
        total = F.aggregate(F.sequence(F.lit(1), last), F.lit(0.0), lambda t, i: t + F.get(table, _pair(value, i)))
        return total >= THRESHOLD * last

    rows = rows.withColumn("_known", F.array_sort(F.concat(*[F.col(f"_{kind}") for kind, *_ in FORMS])))
    new = F.filter("_long", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & looks_random(s))
    return rows.select(*columns, F.array_sort(F.concat("_known", new)).alias("secrets"), F.col("_known").alias("known_secrets"))
