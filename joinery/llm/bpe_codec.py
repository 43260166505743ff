"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

Text is encoded one pre-token at a time, and where a pre-token ends can depend on the
text before it.  After a letter and before a non-letter, or after a non-space and before
a space, one ends whatever came before.  A long text is cut into overlapping chunks; each
task looks for the first such place in the overlap at either end of its chunk, and as
neighbours see the same overlap, their pieces meet exactly there.  Where an overlap has no
such place, both chunks hand on their text, and it is encoded when the document is joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.rows import ID, MARK, TEXT, keeps_columns, named

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16     # characters
OVERLAP = 1 << 9

_MEETING = regex.compile(r"(?<=\p{L})(?=[^\p{L}\p{Cn}])|(?<=\S)(?= )")


def read_ranks(path: str) -> bytes:
    """A rank file: lines of a base64 token and its id."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs},
                             special_tokens={})


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32)))


def _parts(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in smaller ones, so that tokens of few rows are held at a time."""
    rows = max(1, int(len(batch) * most / max(most, batch.column(column).nbytes)))
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def _whole(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoding(ranks).encode_to_numpy
    for batch in batches:
        for part in _parts(batch, TEXT):
            tokens = _lists([encode(t, disallowed_special=()) for t in part.column(TEXT).to_pylist()])
            names = [c for c in part.schema.names if c != TEXT]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), tokens], [*names, "tokens"])


def piece(text: str, first: bool, last: bool, chunk: int = CHUNK, overlap: int = OVERLAP) -> tuple[str, bool]:
    """What a chunk and the overlap after it contribute, and whether it can be encoded by itself."""
    begin = None if first else _MEETING.search(text, 1, overlap)
    end = None if last else _MEETING.search(text, chunk + 1, chunk + overlap)
    whole = (first or begin is not None) and (last or end is not None)
    return text[begin.start() if begin else 0:end.start() if end else len(text) if last else chunk], whole


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each text with the overlap after them, some at a time."""
    for batch in batches:
        for own, mark, text in zip(*(batch.column(c) for c in (ID, MARK, TEXT))):
            text = text.as_py()
            last = (len(text) - 1) // CHUNK
            for k in range(0, last + 1, 32):
                some = range(k, min(k + 32, last + 1))
                chunks = [text[i * CHUNK:(i + 1) * CHUNK + OVERLAP] for i in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.as_py()] * len(some), pa.int64()), pa.array([mark.as_py()] * len(some), pa.int64()),
                     pa.array(some, pa.int32()), pa.array([last] * len(some), pa.int32()), pa.array(chunks, pa.string())],
                    [ID, MARK, "k", "last", "chunk"])


def _chunks(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoding(ranks).encode_to_numpy
    for batch in batches:
        texts, tokens = [], []
        for text, k, last in zip(*(batch.column(c).to_pylist() for c in ("chunk", "k", "last"))):
            text, whole = piece(text, k == 0, k == last)
            texts.append(None if whole else text)
            tokens.append(encode(text, disallowed_special=()) if whole else np.zeros(0, np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(ID), batch.column(MARK), batch.column("k"), pa.array(texts, pa.string()), _lists(tokens)],
                                         [ID, MARK, "k", "open", "tokens"])


def _joined(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoding(ranks).encode_to_numpy
    for batch in batches:
        rows = []
        for pieces in batch.column("pieces"):
            out, waiting = [], ""
            for x in sorted(pieces, key=lambda x: x["k"].as_py()):
                if x["open"].is_valid:
                    waiting += x["open"].as_py()
                    continue
                out += [encode(waiting, disallowed_special=()), x["tokens"].values.to_numpy()]
                waiting = ""
            rows.append(np.concatenate([*out, encode(waiting, disallowed_special=())]))
        yield pa.RecordBatch.from_arrays([batch.column(ID), batch.column(MARK), _lists(rows)], [ID, MARK, "tokens"])


@keeps_columns
def encode(docs: DataFrame, ranks: bytes | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of each whole text, replacing an input column of that name.

    Strings that look like special tokens are ordinary text.  A NULL or empty text has no
    tokens.  Ids may be NULL or repeat.  ``ranks`` defaults to the multilingual rank file of
    the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or default_ranks()
    docs = docs.drop(*{"tokens"} - {id_col, text_col})
    columns = [F.col(f"`{c}`") for c in docs.columns]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    rows, size = named(docs, id_col, text_col), F.char_length(TEXT)
    short = rows.where(size <= CHUNK).select(*columns, TEXT).mapInArrow(partial(_whole, ranks), f"{schema}, tokens array<int>")

    long = rows.where(size > CHUNK)
    chunks = long.dropDuplicates([ID, MARK]).select(ID, MARK, TEXT).mapInArrow(
        _cut, f"{ID} long, {MARK} long, k int, last int, chunk string").repartition(ID, MARK, "k")
    pieces = chunks.mapInArrow(partial(_chunks, ranks), f"{ID} long, {MARK} long, k int, open string, tokens array<int>")
    pieces = pieces.groupBy(ID, MARK).agg(F.collect_list(F.struct("k", "open", "tokens")).alias("pieces"))
    tokens = pieces.mapInArrow(partial(_joined, ranks), f"{ID} long, {MARK} long, tokens array<int>")
    return short.unionAll(long.join(tokens, [ID, MARK]).select(*columns, "tokens"))


def _decoded(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decode = encoding(ranks).decode_bytes
    for batch in batches:
        for part in _parts(batch, "tokens", 8 << 20):
            names = [c for c in part.schema.names if c != "decoded"]
            data = pa.array([decode(t.values.to_numpy().tolist()) if t.is_valid else None for t in part.column("tokens")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), data], [*names, "decoded"])


def decode(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for; NULL for NULL."""
    encoded = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(partial(_decoded, ranks or default_ranks()), f"{schema}, decoded binary")
