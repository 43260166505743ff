"""Removal of passages that repeat anywhere in a corpus, by relative Lempel-Ziv parsing.

Every document is parsed against an index of the reference blocks of all
documents.  A reference block is a stretch of consecutive ``WINDOW``-word windows
that share the same lowest-hashed ``ANCHOR``-word sequence, so equal passages are
cut into equal blocks wherever they stand, and there is one block for about seven
words.  A document is then read from the left: a block that the index knows from an
earlier place opens a factor, which is extended as long as what follows stands next at
that place, too.  At a factor's two ends, where a block differs but its anchor is
known, it is extended by single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.llm.repeats import FINDINGS, PLACE, by_document
from joinery.llm.rows import ID, LAST_ID, MARK, TEXT, bare, keeps_columns, named
from joinery.session import new_run_folder

WINDOW = 20
ANCHOR = 8
BLOCKS = f"{FINDINGS}, source long, source_start int, open boolean"
FACTOR = "struct<start:int,end:int,source:long,source_start:int>"


def _indexed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows of BLOCKS from (anchor, block, ids, marks, start, n), to be compared by anchor.

    Two kinds of rows needn't meet the others of their anchor, and are scattered: copies of a block
    of this batch, which have a NULL block and a ``source``; and, of an anchor with many blocks, all but
    two, which show the others that it varies.  These are ``open``: their windows are compared singly."""
    anchor, block, ids, marks, start, n = (np.concatenate(x) for x in zip(*parts))
    count = np.arange(len(block))
    order = np.lexsort((start, marks, ids, block))
    first = np.empty(len(block), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(_changes(block[order]), count, 0))]
    copy = (ids != ids[first]) | (marks != marks[first]) | (start != start[first])

    order = np.lexsort((block, copy, anchor))
    order = order[~copy[order]]
    begin = np.flatnonzero(_changes(anchor[order]))
    end = np.append(begin, len(order))[1:]
    inner = np.ones(len(order), bool)
    inner[begin] = inner[end - 1] = False
    varied = block[order[begin]] != block[order[end - 1]]
    alone = np.zeros(len(block), bool)
    alone[order] = inner & np.repeat(varied, end - begin)

    scattered = w.mix(ids.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(copy | alone, scattered, anchor).view(np.int64)), pa.array(block.view(np.int64), mask=copy),
        pa.array(ids), pa.array(marks), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
        pa.array(ids[first], mask=~copy), pa.array(start[first].astype(np.int32), mask=~copy), pa.array(alone)],
        ["anchor", "block", ID, MARK, "start", "n", "source", "source_start", "open"])


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reach = WINDOW - ANCHOR + 1
    for batch in batches:
        all_ids, all_marks, found = batch.column(0).to_numpy(), batch.column(1).to_numpy(), []
        for part in w.texts(batch.column(2)):
            words = w.split(part)
            starts = w.gram_starts(words.bounds, WINDOW)
            if not len(starts):
                continue
            grams = w.grams(words.hashes, ANCHOR)
            at = starts + np.lib.stride_tricks.sliding_window_view(grams, reach)[starts].argmin(1)
            row = words.row_of_each()[starts]
            first = np.flatnonzero(_changes(at) | _changes(row))
            n = np.diff(np.append(first, len(at)))
            begin, at, row = starts[first], at[first], row[first]
            block = w.range_hashes(words.hashes, begin, begin + n + WINDOW - 1)
            rows = row + part.rows.start
            found.append((grams[at], block, all_ids[rows], all_marks[rows], begin - words.bounds[row], n))
        if found:
            yield _indexed(found)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the blocks at factor ends, each as a block of one window."""
    for batch in batches:
        all_ids, all_marks, found = batch.column(0).to_numpy(), batch.column(1).to_numpy(), []
        for part in w.texts(batch.column(2)):
            words = w.split(part)
            grams = w.grams(words.hashes, WINDOW)
            ends = batch.column(3).slice(part.rows.start, part.rows.stop - part.rows.start)
            counts = ends.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            flat = ends.flatten()
            begin, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            row = np.repeat(np.repeat(np.arange(len(ends)), counts), n)
            start = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            value, rows = grams[start + words.bounds[row]], row + part.rows.start
            found.append((value, value, all_ids[rows], all_marks[rows], start, np.ones(len(start), np.int64)))
        if found:
            yield _indexed(found)


def factors(spans: pa.ListScalar) -> list[np.ndarray]:
    """Join spans of windows, each with its source, into factors: start, end, source and its start."""
    start, n, source, source_start = (spans.values.field(i).to_numpy() for i in range(4))
    start, once = np.unique(start, return_index=True)
    end, source, source_start = start + n[once], source[once], source_start[once]
    new = _changes(source) | _changes(source_start - start)
    new[1:] |= start[1:] != end[:-1]
    first = np.flatnonzero(new)
    return [start[first], end[np.append(first, len(start))[1:] - 1] + WINDOW - 1, source[first], source_start[first]]


def _removed(text_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed, found, bounds = [], [], [], [], [0]
        for text, spans in zip(batch.column(text_col), batch.column("_spans")):
            parts = (text.as_py() or "").encode().split()
            n_words.append(len(parts))
            if spans.is_valid:
                found.append(factors(spans))
                edge = np.zeros(len(parts) + 1, np.int64)
                np.add.at(edge, found[-1][0], 1)
                np.add.at(edge, found[-1][1], -1)
                parts = [x for x, gone in zip(parts, (np.cumsum(edge) > 0).tolist()) if not gone]
            bounds.append(bounds[-1] + (len(found[-1][0]) if spans.is_valid else 0))
            n_removed.append(n_words[-1] - len(parts))
            kept.append(b" ".join(parts).decode())
        start, end, source, source_start = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        repeats = pa.StructArray.from_arrays(
            [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(source, pa.int64(), mask=source == LAST_ID),
             pa.array(source_start, pa.int32())], ["start", "end", "source", "source_start"])
        names = [x for x in batch.schema.names if x != "_spans"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in names), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), repeats)],
            [*names, "kept_text", "n_words", "n_removed", "repeats"])


def _with_sources(blocks: DataFrame) -> DataFrame:
    """Add ``seen``, whether a block is known from an earlier place, and the first such place."""
    first = F.first(F.struct(*PLACE)).over(Window.partitionBy("anchor", "block").orderBy(*PLACE))
    placed = blocks.withColumn("first", first)
    return placed.select(*PLACE, "n", "open", (F.col("block").isNull() | (F.col("first") != F.struct(*PLACE))).alias("seen"),
                         F.coalesce("source", f"first.{ID}").alias("source"), F.coalesce("source_start", "first.start").alias("source_start"))


@keeps_columns
def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``WINDOW``-word window that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    Returns the columns of ``docs`` with ``kept_text`` (the words left, joined by
    one space), ``n_words``, ``n_removed`` and ``repeats``, the factors removed: their first word,
    the word after their last, and the id and first word of an earlier place where they stand; factors
    may overlap.  Input columns of these names are
    replaced.  A NULL or blank text has no words.  A NULL id counts as the largest;
    of rows that share an id, the order is that of a hash of their texts, and rows
    equal in id and text are one document and get equal results.  An empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.drop(*{"kept_text", "n_words", "n_removed", "repeats"} - {id_col, text_col})
    blocks = bare(docs, id_col, text_col).mapInArrow(_blocks, BLOCKS)
    alike = Window.partitionBy("anchor").orderBy("block", *PLACE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    varied = F.min("block").over(alike) != F.max("block").over(alike)
    folder = new_run_folder(spark, "substring_dedup")
    known = _with_sources(blocks.withColumn("open", F.col("open") | F.coalesce(varied, F.lit(False)))).where("seen or open")
    known.write.parquet(folder)
    found = spark.read.schema(known.schema).parquet(folder)

    ends = bare(docs, id_col, text_col).dropDuplicates([ID, MARK]).join(by_document(found.where("not seen")), [ID, MARK])
    windows = _with_sources(ends.select(ID, MARK, TEXT, "_spans").mapInArrow(_single_windows, BLOCKS))
    spans = by_document(found.where("seen").unionAll(windows.where("seen")), "source", "source_start")
    joined = named(docs, id_col, text_col).join(spans, [ID, MARK], "left")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
                       + ["kept_text string", "n_words long", "n_removed long", f"repeats array<{FACTOR}>"])
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], "_spans").mapInArrow(partial(_removed, text_col), schema)
