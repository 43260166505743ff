"""Removal of lines that repeat across a corpus, judged in windows of three.

Single lines often repeat by chance or by design; three lines in a row seldom do.
Every document's windows of ``WINDOW`` consecutive lines are hashed, all but the
first place of each hash are copies, and the lines that copies cover are removed.
Empty lines are neither counted nor removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.llm.repeats import FINDINGS, by_document, covered, later_places, settled
from joinery.llm.rows import ID, MARK, bare, keeps_columns, named

WINDOW = 3
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_ids, all_marks, found = batch.column(0).to_numpy(), batch.column(1).to_numpy(), []
        for part in w.texts(batch.column(2)):
            lines = w.split(part, NEWLINE)
            starts = w.gram_starts(lines.bounds, WINDOW)
            if len(starts):
                value, row = w.grams(lines.hashes, WINDOW)[starts], lines.row_of_each()[starts]
                rows = row + part.rows.start
                found.append((value, value, all_ids[rows], all_marks[rows], starts - lines.bounds[row],
                              np.ones(len(starts), np.int64)))
        if found:
            yield settled(found)


def _kept(text: str, spans: pa.ListScalar) -> tuple[str, int]:
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line]
    gone = {i for i, x in zip(filled, covered(spans, len(filled), WINDOW).tolist()) if x}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def _removed(text_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch.column(text_col), np.zeros(len(batch), np.int64)
        changed = np.flatnonzero(batch.column("_spans").is_valid().to_numpy(zero_copy_only=False))
        if len(changed):
            new = []
            for i in changed.tolist():
                text, counts[i] = _kept(texts[i].as_py(), batch.column("_spans")[i])
                new.append(text)
            mask = np.zeros(len(batch), bool)
            mask[changed] = True
            texts = pa.compute.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
        names = [x for x in batch.schema.names if x != "_spans"]
        yield pa.RecordBatch.from_arrays([*(texts if x == text_col else batch.column(x) for x in names),
                                          pa.array(counts)], [*names, "lines_removed"])


@keeps_columns
def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each line covered by a three-line window that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    Returns the columns of ``docs`` with the lines left in the text column, and
    ``lines_removed``; an input column of that name is replaced.  Texts of fewer than
    three filled lines, and NULL, stay as they are.  A text of copies alone becomes
    empty (or its empty lines).  Ids that are NULL or repeat are treated as in
    ``rows.named``: rows equal in id and text are one document.
    """
    docs = docs.drop(*{"lines_removed"} - {id_col, text_col})
    spans = by_document(later_places(bare(docs, id_col, text_col).mapInArrow(_windows, FINDINGS)))
    joined = named(docs, id_col, text_col).join(spans, [ID, MARK], "left")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + ["lines_removed long"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, "_spans").mapInArrow(partial(_removed, text_col), schema)
