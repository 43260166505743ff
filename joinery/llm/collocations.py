"""Collocations: phrases whose words occur together more often than apart.

The corpus is cut by prefix-free parsing: two words in a row whose hash is divisible by
``CHUNK`` end one chunk and begin the next, so texts that share a passage share its chunks.
Neighbouring chunks overlap by ``LONGEST - 1`` words.  A phrase is counted in the chunk in
which it begins before the overlap, hence once.  Each distinct chunk is kept once with its
frequency, and phrases are counted inside distinct chunks with that weight.

A phrase can't be more frequent than the pairs of words inside it.  Pairs are therefore
first counted by their hash, and what they leave open in a bit array of fixed size is
counted by its text.  The array only spares work: a pair that shares a bit with a frequent
one is counted exactly and dropped later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.session import new_run_folder

LONGEST = 3         # words of a phrase
CHUNK = 32          # words of a chunk, on average
BITS = 26           # the frequent pairs are marked in 2**BITS bits
PARTS = 64          # a group's best rows are first chosen in so many parts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, bool)
_BREAKS[[*range(10, 14), *b".,;:!?"]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[9, 32]] = True


def _strings(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The stretches ``data[first:last]`` as texts."""
    sizes = last - first
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _parsed(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each text: words parted by a space, or by a line end where a phrase can't go on."""
    for batch in batches:
        for part in w.texts(batch.column("text")):
            part.data = _LOWER[part.data]
            words = w.split(part, _BETWEEN)
            if not len(words.hashes):
                continue
            row = words.row_of_each()
            begins = np.zeros(len(row), bool)
            begins[:-1] = w.grams(words.hashes, 2) % np.uint64(length) == 0
            begins[:-1] &= row[1:] == row[:-1]
            begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
            first = np.flatnonzero(begins)
            after = np.append(first[1:], len(row))
            ends = words.bounds[row[first] + 1]                    # of the text
            final = after >= ends
            last = np.where(final, ends, np.minimum(after + LONGEST - 1, ends))
            piece = np.cumsum(_BREAKS[part.data])[words.begin]
            parted = np.append(piece[1:] != piece[:-1], True)
            at, size = _ranges(first, last - first), words.end - words.begin + 1
            data = part.data[np.minimum(_ranges(words.begin[at], size[at]), len(part.data) - 1)]
            stops = np.cumsum(size[at])
            data[stops - 1] = np.where(parted[at], 10, 32)
            stops = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(last - first)])]
            own = batch.column("group").take(pa.array(part.rows.start + row[first]))
            yield pa.RecordBatch.from_arrays([own, pa.array(np.where(final, last - first, after - first).astype(np.int32)),
                                              _strings(data, stops[:-1], stops[1:] - 1)], ["group", "starts", "chunk"])


def _chunk_words(batch: pa.RecordBatch) -> Iterator[tuple[w.Texts, w.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of chunks with their words, each word's row in the batch, how many words of its piece follow, and if it counts."""
    starts = batch.column("starts").to_numpy()
    for part in w.texts(batch.column("chunk")):
        words = w.split(part, _BETWEEN)
        row = words.row_of_each()
        piece = np.cumsum(_BREAKS[part.data])[words.begin] + row
        left = np.searchsorted(piece, piece, "right") - np.arange(len(piece)) - 1
        rows = row + part.rows.start
        yield part, words, rows, left, np.arange(len(row)) - words.bounds[row] < starts[rows]


def _salted(grams: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return w.mix(grams ^ salts.view(np.uint64))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        salts, weights = batch.column("salt").to_numpy(), batch.column("n").to_numpy()
        for _, words, rows, left, counts in _chunk_words(batch):
            at = np.flatnonzero(counts & (left > 0))
            keys, own = np.unique(_salted(w.grams(words.hashes, 2)[at], salts[rows[at]]), return_inverse=True)
            total = np.bincount(own, weights[rows[at]], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total)], ["pair", "n"])


def _phrase_counts(marked: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and phrases of marked pairs alone, with their frequency in each slice."""
    for batch in batches:
        salts, weights = batch.column("salt").to_numpy(), batch.column("n").to_numpy()
        for part, words, rows, left, counts in _chunk_words(batch):
            if not len(rows):
                continue
            place = _salted(w.grams(words.hashes, 2), salts[rows[:-1]]) >> np.uint64(59 - len(marked).bit_length())
            frequent = np.append((marked[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0, False)
            open_ = counts
            for size in range(1, LONGEST + 1):
                if size > 1:   # the pair that ends the phrase, too
                    open_ = open_ & (left >= size - 1) & np.append(frequent[size - 2:], np.zeros(size - 2, bool))
                at = np.flatnonzero(open_)
                if not len(at):
                    break
                keys = _salted(w.grams(words.hashes, size)[at], salts[rows[at]])
                _, first, own = np.unique(keys, return_index=True, return_inverse=True)
                total, at = np.bincount(own, weights[rows[at]], len(first)).astype(np.int64), at[first]
                yield pa.RecordBatch.from_arrays([batch.column("group").take(pa.array(rows[at])), pa.array(np.full(len(at), size, np.int32)),
                                                  _strings(part.data, words.begin[at], words.end[at + size - 1]), pa.array(total)],
                                                 ["group", "size", "phrase", "n"])


def _marked(pairs: DataFrame) -> np.ndarray:
    """The bit array of the given pairs, put together by Spark in words of 64 bits."""
    place = F.shiftrightunsigned("pair", 64 - BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = np.zeros(1 << BITS - 6, np.uint64)
    marked[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marked


def _part(phrase: Column, first: int | Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def count_phrases(docs: DataFrame, least: int, text_col: str = "text", group_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All words and phrases found ``least`` times or more in a group (``group``, ``size``, ``phrase``,
    ``n``), and the number of words of each group (``group``, ``total``)."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "collocations")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(f"`{group_col}`").cast("string"), F.lit("und")).alias("group"), F.col(f"`{text_col}`").cast("string").alias("text"))
    chunks = texts.mapInArrow(partial(_parsed, CHUNK), "group string, starts int, chunk string").groupBy("group", "starts", "chunk").agg(F.count("*").alias("n"))
    chunks = kept(chunks, "chunks")
    totals = kept(chunks.groupBy("group").agg(F.sum(F.col("n") * F.col("starts")).alias("total")), "totals")
    chunks = chunks.withColumn("salt", F.xxhash64("group"))
    pairs = chunks.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = chunks.mapInArrow(partial(_phrase_counts, _marked(pairs)), "group string, size int, phrase string, n long")
    found = found.groupBy("group", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return kept(found, "phrases"), totals


def find_collocations(docs: DataFrame, least: int = 10, most: int = 2000, inside: int = 50,
                      text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to ``LONGEST`` words in each group of documents.

    Letters A to Z are lower-cased.  Punctuation and line ends part phrases, spaces and tabs part
    words.  A phrase found ``least`` times or more is cut in two where that gives the lowest score,
    1,000,000 a² / (l r) rounded down, for ``a`` occurrences of the phrase, ``l`` and ``r`` of its
    parts.  It is dropped if a longer phrase around it has ``inside`` per cent of its occurrences.
    Returned are ``group``, ``rank`` (by score, ``a``, then the phrase in byte order), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (the group's words) and ``score``.  A NULL group is ``und``, a NULL text empty;
    repeated rows all count, and an empty table gives an empty result.
    """
    found, totals = count_phrases(docs, least, text_col, group_col)
    longer = found.where("size > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("group", "size", "phrase", F.col("n").alias("a"), "k", _part(F.col("phrase"), 1, F.col("k")).alias("left"),
                       _part(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(found.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"])
    cuts = cuts.join(found.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
    score = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    shorter = longer.where("size > 2").select("group", "size", "phrase", "n", F.explode(F.expr("sequence(2, size - 1)")).alias("of"))
    shorter = shorter.select("*", F.explode(F.expr("sequence(1, size - of + 1)")).alias("at"))
    around = shorter.groupBy("group", _part(F.col("phrase"), F.col("at"), F.col("of")).alias("phrase")).agg(F.max("n").alias("around"))
    scored = scored.join(around, ["group", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = scored.select("group", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(PARTS)).alias("part"))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("group", "part").orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= most)
    return best.join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
