"""Finding benchmark items in documents, despite small edits, by the q-gram lemma.

A stretch of text within ``e`` edits of an item of ``m`` characters shares at least
``m - q + 1 - q * e`` of its sequences of ``q`` characters, and they all lie within
``e`` diagonals of each other (position in the text less position in the item).  Every
document's shared sequences are therefore counted in overlapping bands of diagonals;
bands with enough of them are aligned with the item, and the alignment decides.

Letters are compared without ASCII case and runs of white space as one space.  Characters
are code points, so a changed letter is one edit in any script.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.llm.align import least_edits
from joinery.llm.rows import ID, MARK, bare, keeps_columns, named
from joinery.session import new_run_folder

Q = 12
EDITS = 0.05                # edits allowed, as a share of an item's characters
BLOCK_BYTES = 2 << 20       # item text held by each task at a time, with an index of 64 MB; more items take more passes
FILTER_BITS = 22

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[w.SPACES] = 32


def plain(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower case and single spaces, with the new bounds of the rows."""
    data = _PLAIN[data]
    space = data == 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return data[keep], kept[bounds]


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 text begins, the end last, and its bytes as one number."""
    begin = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    values = data[begin[:-1]].astype(np.uint64)
    if len(values) < len(data):
        for i in range(1, 4):
            longer = np.flatnonzero(np.diff(begin) > i)
            values[longer] = values[longer] << np.uint64(8) | data[begin[longer] + i]
    return begin, values


def _grams(characters: np.ndarray) -> np.ndarray:
    """Hash of each ``Q`` characters, from those of halves as long as that works."""
    hashes, size = characters, 1
    for bit in bin(Q)[3:]:
        hashes, size = hashes[:-size] * _FACTOR ** np.uint64(size) + hashes[size:], 2 * size
        if bit == "1":
            hashes, size = hashes[:-1] * _FACTOR + characters[size:], size + 1
    return hashes * _FACTOR if len(characters) >= Q else characters[:0]


@dataclass
class Items:
    """Benchmark items and an index of their character sequences."""

    ids: np.ndarray
    texts: list[str]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray      # sorted, each once
    first: np.ndarray      # gram i stands at places first[i]:first[i + 1]
    item: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray      # whether any gram has these leading bits

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> "Items":
        texts = []
        for _, text in rows:
            data = np.frombuffer((text or "").strip().encode(), np.uint8)
            texts.append(plain(data, np.array([0, len(data)]))[0].tobytes().decode())
        sizes = np.array([len(t) for t in texts], np.int64)
        edits = np.maximum(np.minimum((sizes * EDITS).astype(np.int64), (sizes - Q) // Q), 0)
        grams = [_grams(_characters(np.frombuffer(t.encode(), np.uint8))[1]) for t in texts]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        flat = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        unique, first = np.unique(flat[order], return_index=True)
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[unique >> np.uint64(64 - FILTER_BITS)] = True
        return cls(np.array([i for i, _ in rows], np.int64), texts, edits,
                   sizes - Q + 1 - Q * edits, unique, np.append(first, len(flat)), item[order], offset[order], maybe)

    def found_in(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """The least edits of each item found in each row, by (row, item)."""
        begin, characters = _characters(data)
        bounds = np.searchsorted(begin, bounds)
        grams = _grams(characters)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[place] == grams[at]
        at, place = at[real], place[real]
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + Q <= bounds[row + 1]
        at, place, row = at[inside], place[inside], row[inside]
        times = self.first[place + 1] - self.first[place]
        each = np.repeat(self.first[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, at, row = self.item[each], np.repeat(at, times), np.repeat(row, times)
        reach = self.edits[item] + 1
        diagonal = at - self.offset[each] + len(characters)   # above zero
        band = diagonal // reach
        keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        new = np.ones(keys.shape[1], bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
        start = np.flatnonzero(new)
        counts = np.diff(np.append(start, keys.shape[1]))
        enough = counts >= self.needed[keys[1, start]]
        found: dict[tuple[int, int], int] = {}
        for r, i, b in keys[:, start[enough]].T.tolist():
            if found.get((r, i)) == 0:
                continue
            edits, text = int(self.edits[i]), self.texts[i]
            low = b * (edits + 1) - len(characters)
            first, last = max(bounds[r], low - edits), min(bounds[r + 1], low + 3 * (edits + 1) + len(text))
            region = data[begin[first]:begin[last]].tobytes().decode("utf-8", "replace")
            distance = 0 if text in region else least_edits(text, region, edits) if edits else None
            if distance is not None:
                found[r, i] = min(distance, found.get((r, i), distance))
        return found


def _search(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.texts(batch.column(2)):
            found = items.found_in(*plain(part.data, part.bounds))
            if found:
                own = batch.take(pa.array([part.rows.start + r for r, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(items.ids[[i for _, i in found]]), pa.array(list(found.values()), pa.int32())],
                    [ID, MARK, "item_id", "edits"])


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: ``_row_id`` and ``_row_mark`` (see
    ``rows.named``), ``item_id`` and ``edits``.

    ``benchmark`` has ``item_id`` and ``text``.  Items under ``Q`` characters, NULL among them,
    name nothing and are left out.  Items are held in blocks of about ``BLOCK_BYTES``; each
    block is searched for in all documents, and its findings are written before the next is read.  Without items or documents the result is empty.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.char_length(F.trim("text")) >= Q)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, schema = size // BLOCK_BYTES + 1, f"{ID} long, {MARK} long, item_id long, edits int"
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        search = partial(_search, Items.of([tuple(r) for r in rows])) if rows else _nothing
        bare(docs, id_col, text_col).mapInArrow(search, schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _nothing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return iter(())


@keeps_columns
def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item."""
    found = find_items(docs, benchmark, id_col, text_col).select(ID, MARK).distinct()
    return named(docs, id_col, text_col).join(found, [ID, MARK], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
