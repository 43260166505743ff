"""Quality rules and a likeness score for every document.

The score compares two multinomials over hashed sequences of ``GRAM`` bytes: that of
trusted texts and that of the whole corpus.  A text's score is the mean, over its
sequences, of the log-likelihood ratio of the two.  Text like the trusted texts scores
about 0 or more; text made of sequences that they lack scores well below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm import words as w

GRAM = 5
BUCKETS = 1 << 16
UNIT = 1 << 24                  # scores are summed in whole steps of 1 / UNIT, so that no neighbouring text changes them
TRUSTED_DOCUMENTS = 20_000   # trusted texts are at most so many, chosen by a hash of their id
THRESHOLD = -0.25            # the least score of a document that is kept
PRIOR = 0.5                  # added to each count

LEAST_WORDS = 20
MOST_REPEATED = 30           # per cent of words in repeated windows
WINDOW = 8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _buckets(part: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte sequence, and where each row's begin."""
    starts = w.gram_starts(part.bounds, GRAM)
    grams = (w.eight_bytes(part.data) << np.uint64(64 - 8 * GRAM)) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.maximum(np.diff(part.bounds) - GRAM + 1, 0)
    return (grams >> np.uint64(48)).astype(np.int32)[starts], np.concatenate([[0], np.cumsum(counts)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trusted, corpus = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        chosen = batch.column(1).to_numpy(zero_copy_only=False)
        for part in w.texts(batch.column(0)):
            buckets, bounds = _buckets(part)
            corpus += np.bincount(buckets, minlength=BUCKETS)
            mine = np.repeat(chosen[part.rows], np.diff(bounds))
            trusted += np.bincount(buckets[mine], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(trusted[used]), pa.array(corpus[used])],
                                     ["bucket", "trusted", "corpus"])


def likeness_model(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of each bucket, from counts over all documents.

    ``trusted_ids`` has the ids of trusted documents in its first column.  Without trusted text all ratios are 0."""
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("_trusted")).dropna().distinct()
    ids = ids.orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS)
    marked = docs.join(F.broadcast(ids), F.col(f"`{id_col}`") == F.col("_trusted"), "left")
    counts = (marked.select(F.col(f"`{text_col}`").cast("string"), F.col("_trusted").isNotNull())
              .mapInArrow(_counted, "bucket int, trusted long, corpus long")
              .groupBy("bucket").agg(F.sum("trusted"), F.sum("corpus")).toPandas().to_numpy())
    trusted, corpus = np.zeros(BUCKETS), np.zeros(BUCKETS)
    if len(counts):
        trusted[counts[:, 0]], corpus[counts[:, 0]] = counts[:, 1], counts[:, 2]
    if not trusted.sum():
        return np.zeros(BUCKETS)
    ratio = lambda x: np.log((x + PRIOR) / (x.sum() + PRIOR * BUCKETS))
    return ratio(trusted) - ratio(corpus)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measures(part: w.Texts) -> list[np.ndarray]:
    """RULES for each row."""
    words = w.split(part)
    inside = ~w.SPACES[part.data]
    characters = (part.data & 0xC0) != 0x80
    lines = w.split(part, _NEWLINE)
    filled = np.concatenate([[0], np.cumsum(inside)])
    filled = filled[lines.end] > filled[lines.begin]
    row = lines.row_of_each()
    again = np.zeros(len(row), np.int64)
    again[filled] = w.copies_in_row(lines.hashes[filled], row[filled])[0] > 0
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    starts = w.gram_starts(words.bounds, WINDOW)
    if len(starts):
        repeated = starts[w.copies_in_row(w.grams(words.hashes, WINDOW)[starts], words.row_of_each()[starts])[1] > 1]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW, -1)
    return [np.diff(words.bounds), _sums(inside & characters, part.bounds), _sums(_SYMBOLS[part.data], part.bounds),
            _sums(again, lines.bounds), _sums(np.cumsum(covered[:-1]) > 0, words.bounds)]


def _judged(text_col: str, model: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures, scores = [], []
        for part in w.texts(batch.column(text_col)):
            measures.append(np.stack(_measures(part)))
            buckets, bounds = _buckets(part)
            scores.append(_sums(model[buckets], bounds) / (np.maximum(np.diff(bounds), 1) * UNIT))
        measures = np.concatenate(measures or [np.zeros((len(RULES), 0), np.int64)], 1).astype(np.int64)
        score = np.concatenate(scores or [np.zeros(0)])
        failed = (measures[0] < LEAST_WORDS) | (100 * measures[4] > MOST_REPEATED * measures[0])
        more = dict(zip(RULES, measures)) | {"base_failed": failed, "score": score, "kept": ~failed & (score >= THRESHOLD)}
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, more.values())], [*batch.schema.names, *more])


def judge(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its measures, its score and whether it is kept.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (filled lines equal to an
    earlier one), ``n_repeat_words`` (words in eight-word windows that the text holds twice or
    more), ``base_failed``, ``score`` and ``kept``, replacing input columns of these names.  A
    NULL or empty text has no words, scores 0 and fails.  Ids may be NULL or repeat; each row
    is judged by itself.
    """
    added = [f"{c} long" for c in RULES] + ["base_failed boolean", "score double", "kept boolean"]
    docs = docs.drop(*{x.split()[0] for x in added} - {id_col, text_col})
    model = np.round(likeness_model(docs, trusted_ids, id_col, text_col) * UNIT).astype(np.int64)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + added)
    return docs.mapInArrow(partial(_judged, text_col, model), schema)
