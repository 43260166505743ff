"""Token files: the ids of a corpus as Parquet lists, in ascending order of document.

Each row holds a document's id, its number of tokens and its ids.  Ids are dictionary
encoded; row groups and pages are kept small enough, and page indexes are written, so that
a reader can take the metadata alone or the tokens of a few documents.

Encoding works on small parts of a text, and each distinct part is given to the tokenizer
once and then looked up.  Texts are cut where a pre-token always ends: before a space,
after a letter and before a mark, and around a line break between words.  Texts with longer
white space around a space are encoded whole.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SLICE_BYTES = 6 << 20         # text encoded at a time
END = 0                       # the id that closes each document
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2_000
REMEMBERED = 400_000          # distinct parts that a task remembers before it starts anew

_WHITE = r"\s\p{Z}\x{0b}\x{85}\x{1c}-\x{1f}"
_WHOLE = rf"[{_WHITE}] ([{_WHITE}]|$)|\x00"
_CUTS = [(r"(\pL)([^\pL" + _WHITE + "]+)", "\\1\0\\2"), (rf"([^{_WHITE}])\n(\pL)", "\\1\0\n\0\\2")]
SCHEMA = "doc_id long, part int, row long, n_tokens int, tokens array<int>"


class Encoder:
    """Encodes text columns; remembers the ids of each distinct part."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a line, and their number for each."""
        ids, counts = array("i"), []
        for i in range(0, len(texts), 20_000):
            for found in self.tokenizer.encode_batch_fast(texts[i:i + 20_000], add_special_tokens=False):
                own = found.ids
                ids.extend(own)
                counts.append(len(own))
        return np.array(ids, np.int32), np.array(counts, np.int64)

    def _places(self, parts: list[str]) -> np.ndarray:
        """Where the ids of each part are kept; new ones are encoded first."""
        new = [p for p in parts if p not in self.known]
        ids, counts = self.ids_of(new)
        self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a line, each text's followed by END, and the number for each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _WHOLE)
        cut = pc.if_else(whole, "", texts)
        for pattern, parted in _CUTS:
            cut = pc.replace_substring_regex(cut, pattern, parted)
        split = pc.split_pattern(pc.replace_substring(cut, " ", "\0 "), "\0")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        bounds, places = bounds - bounds[0], self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        first, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        taken = np.cumsum(sizes)
        counts = np.diff(np.concatenate([[0], taken])[bounds]) + 1
        at = np.repeat(first - taken + sizes, sizes) + np.arange(taken[-1] if len(taken) else 0)
        ids = np.insert(self.ids[at], np.cumsum(counts - 1), END)
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rows):
            own = np.split(ids, np.cumsum(counts)[:-1])
            found, sizes = self.ids_of(texts.take(pa.array(rows)).to_pylist())
            for row, some in zip(rows.tolist(), np.split(found, np.cumsum(sizes)[:-1])):
                own[row], counts[row] = np.append(some, END), len(some) + 1
            ids = np.concatenate(own)
        return ids.astype(np.int32), counts


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def _encoded(tokenizer: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode, part, row = encoder(tokenizer), TaskContext.get().partitionId(), 0
    for batch in batches:
        rows = max(1, int(len(batch) * SLICE_BYTES / max(SLICE_BYTES, batch.nbytes)))
        for some in (batch.slice(i, rows) for i in range(0, len(batch), rows)):
            ids, counts = encode(some.column(1))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                some.column(0), pa.array(np.full(len(some), part, np.int32)), pa.array(np.arange(row, row + len(some))),
                pa.array(counts.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                ["doc_id", "part", "row", "n_tokens", "tokens"])
            row += len(some)


def default_tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def write(docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each whole text and write the token files to a new folder.

    ``tokenizer`` is a tokenizer's JSON text.  Documents lie in ascending order of id, NULL
    last; of rows that share an id, in order of text.  A NULL or empty text has END alone.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("text")]
    rows = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    (rows.mapInArrow(partial(_encoded, tokenizer or default_tokenizer()), SCHEMA).write
     .option("compression", "zstd").option("parquet.enable.dictionary", "true").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the token files; select columns and filter ids to read only those."""
    return spark.read.schema(SCHEMA).parquet(folder)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each one.  Sums of the parts, one row
    each, are added up first, and then documents within each part."""
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("skipped"))
    before = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return rows.withColumn("inner", inner).join(parts, "part").withColumn("start", F.col("inner") + F.col("skipped")).drop("inner", "skipped")


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        data = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
        ends = tokens.offsets.to_numpy().tolist()
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
        counts = np.diff(ends).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("row"), pa.array(counts), pa.array(sums, pa.int64())],
                                         ["doc_id", "part", "row", "n_tokens", "ids_crc32"])


def checksums(rows: DataFrame) -> DataFrame:
    """The number of tokens read for each document and their CRC-32 as little-endian 32-bit numbers."""
    return rows.mapInArrow(_checked, "doc_id long, part int, row long, n_tokens int, ids_crc32 long")
