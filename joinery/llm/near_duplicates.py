"""Near-duplicate documents by Order MinHash (Marçais et al. 2019).

A document's sketch takes, for each of ``SKETCHES`` hash functions, the
``PICKED`` three-word sequences with the lowest hashes and keeps them in text order.
Repeated sequences are told apart by their occurrence number.  Documents alike in
edit distance, not just in their set of words, therefore agree in sketch values.
Documents that share a value are candidates; a banded alignment of their words
decides.  Similarity is 1 - edits / words of the longer text.  Single words changed all over
a text cost the most sequences: a pair with 20% of its words changed so still becomes a
candidate with a chance of over 0.99, and of about 0.98 if the changes lie evenly.  Texts under
50 words have few sequences, so theirs are of two words; of those under ten words, all pairs
with one word changed, added or left out are candidates.

Exact copies are one node from the start.  Documents that share a sketch value are a group
of candidates.  In each turn, every group has one leader, and those of its members that no
link has joined to the leader yet are aligned with it, so comparisons grow with a group's
size and not with its square.  The next turn takes each group's most successful member as
leader: an original whose copies are alike only to it is alike to every leader that they
had, and so leads them next.  Turns end when they join nothing more.  Few groups then hold
several classes, and all pairs between these are compared.  So no link between candidates is lost.

How often words occur in two texts bounds their edits from below.  Pairs that this rules out
are never joined with their texts; only the others are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.llm.align import banded_distance
from joinery.llm.rows import ID, MARK, TEXT, bare, keeps_columns, named
from joinery.session import new_run_folder

SHINGLE = 3
PICKED = 2
SKETCHES = 64
SIMILARITY = 0.8
LEAST_WORDS = 5                                # with fewer, one changed word is too much
BINS, FINE_BINS = 256, 2048                    # parts of all words whose occurrences are counted, for few pairs of a text and for many
LEVELS = 8                                     # occurrences in each part that a first, quick test tells apart
BLOCK = 500                                    # members of a group that meet those of another block in one task
SLICE_BYTES = 1 << 20                          # bytes of text that are sketched or counted at a time
ROWS_AT_A_TIME, PAIRS_AT_A_TIME, COUNTED_AT_A_TIME = 2_000, 25_000, 1_000    # what a task pairs and compares in one step; bounds its memory
SIZES = [(2, 8, 50), (SHINGLE, 40, np.inf)]    # words of a sequence, for texts from and below these numbers of words

_FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketches(words: w.Words, size: int = SHINGLE, least: int = 0, below: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have a sketch, and a line of sketch values for each.

    Rows of ``least`` words or more, but fewer than ``below``, have one, if they hold a sequence of ``size`` words."""
    starts = w.gram_starts(words.bounds, size)
    row, lengths = words.row_of_each()[starts], np.diff(words.bounds)
    chosen = (lengths[row] >= least) & (lengths[row] < below)
    starts, row = starts[chosen], row[chosen]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, SKETCHES), np.uint64)
    grams = w.grams(words.hashes, size)[starts]
    grams = w.mix(grams + w.copies_in_row(grams, row)[0].astype(np.uint64))
    rows, first, counts = np.unique(row, return_index=True, return_counts=True)
    own = np.repeat(np.arange(len(rows)), counts)
    out = np.empty((len(rows), SKETCHES), np.uint64)
    for k, factor in enumerate(_FACTORS[:SKETCHES]):
        ranks, at = grams * factor, []
        for _ in range(PICKED):
            lowest = np.minimum.reduceat(ranks, first)
            places = np.flatnonzero(ranks == lowest[own])
            places = places[np.unique(own[places], return_index=True)[1]]
            at.append(places)
            ranks[places] = np.where(counts > 1, np.uint64(2**64 - 1), ranks[places])
        value = np.full(len(rows), k, np.uint64)
        for places in np.sort(np.stack(at), 0):
            value = w.mix(value * np.uint64(31) + grams[places])
        out[:, k] = value
    return rows, out


def _with_a_word_left_out(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the shortest texts, whole and without each one of their words.

    Two of these texts are alike if one word differs at most, and then they share a hash."""
    lengths, rows, values = np.diff(words.bounds), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for n in range(LEAST_WORDS, 2 * LEAST_WORDS):
        own = np.flatnonzero(lengths == n)
        table = words.hashes[words.bounds[own][:, None] + np.arange(n)]
        for part in (table, *[np.delete(table, i, 1) for i in range(n)]):
            value = np.zeros(len(own), np.uint64)
            for column in part.T:
                value = w.mix(value * np.uint64(31) + column)
            rows.append(own)
            values.append(value)
    return np.concatenate(rows), np.concatenate(values)


def candidate_keys(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """All values by which rows become candidates, row after row, and their number for each row."""
    rows, values = _with_a_word_left_out(words)
    rows, values = [rows], [values]
    for size, least, below in SIZES:
        own, lines = sketches(words, size, least, below)
        rows.append(np.repeat(own, lines.shape[1]))
        values.append(lines.ravel())
    rows, values = np.concatenate(rows), np.concatenate(values)
    return values[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(words.bounds) - 1)


def word_counts(words: w.Words, parts: int = BINS) -> pa.ListArray:
    """For each row, how often words of each of ``parts`` parts of all words occur in it, 65,535 at most, four counts to a number."""
    n = len(words.bounds) - 1
    bins = words.row_of_each() * parts + (w.mix(words.hashes) % np.uint64(parts)).astype(np.int64)
    counts = np.minimum(np.bincount(bins, minlength=n * parts), 65535).astype(np.uint16).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (parts // 4)), pa.array(counts))


def _unpacked(counts: pa.ListArray) -> np.ndarray:
    return counts.flatten().to_numpy().view(np.uint16).reshape(len(counts), -1)


def _differing_words(counts_a: np.ndarray, counts_b: np.ndarray) -> np.ndarray:
    """The sum of all differences between two texts' counts, line by line.

    This and the difference of their lengths add up to twice the edits between them at most."""
    return (np.maximum(counts_a, counts_b) - np.minimum(counts_a, counts_b)).sum(1, dtype=np.int64)


def _most_differing(words_a: np.ndarray, words_b: np.ndarray) -> np.ndarray:
    """The most that ``_differing_words`` can be for alike texts of these lengths."""
    return 2 * (1 - SIMILARITY) * np.maximum(words_a, words_b) + 1e-6 - np.abs(words_a - words_b)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.texts(batch.column(TEXT), SLICE_BYTES):
            words = w.split(part)
            values, counts = candidate_keys(words)
            own = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([own.column(ID), own.column(MARK), own.column("node"),
                                              pa.array(np.diff(words.bounds).astype(np.int32)), word_counts(words), keys], [ID, MARK, "node", "words", "counts", "keys"])


def _finely_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.texts(batch.column(TEXT), SLICE_BYTES):
            own = batch.column("node").slice(part.rows.start, part.rows.stop - part.rows.start)
            yield pa.RecordBatch.from_arrays([own, word_counts(w.split(part), FINE_BINS)], ["node", "counts"])


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each cell, whose rows follow one another; a cell may go on in the next batch."""
    left = None
    for batch in (b.slice(first, ROWS_AT_A_TIME) for b in batches for first in range(0, len(b), ROWS_AT_A_TIME)):
        table = pa.Table.from_batches([batch] if left is None else [left, batch]).combine_chunks()
        last = (table.column("key")[-1], table.column("cell")[-1])
        same = pc.and_(pc.equal(table.column("key"), last[0]), pc.equal(table.column("cell"), last[1]))
        whole = len(table) - pc.sum(same).as_py()
        left = table.slice(whole).combine_chunks().to_batches()[0]
        if whole:
            yield from _pairs_of_cells(table.slice(0, whole).combine_chunks().to_batches()[0])
    if left is not None:
        yield from _pairs_of_cells(left)


def _pairs_of_cells(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    key, cell, own, words, block, blocks = (rows.column(c).to_numpy() for c in ("key", "cell", "class", "words", "block", "blocks"))
    counts = _unpacked(rows.column("counts"))
    coarse = counts.reshape(len(rows), min(BINS, counts.shape[1]), -1).sum(2)
    bits = np.packbits(np.hstack([coarse > level for level in range(LEVELS)]), axis=1).view(np.uint64)
    keys = [frozenset(k) for k in rows.column("keys").to_pylist()]
    ends = np.append(np.flatnonzero((key[1:] != key[:-1]) | (cell[1:] != cell[:-1])) + 1, len(rows))
    at = np.arange(len(rows))
    after = ends[np.searchsorted(ends, at, "right")] - at - 1      # rows of the same cell that follow each one
    before = np.append(0, np.cumsum(after))
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS_AT_A_TIME, "right")) - 1)
        a = np.repeat(at[first:last], after[first:last])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[first])
        low, high = np.minimum(block[a], block[b]), np.maximum(block[a], block[b])
        most = _most_differing(words[a], words[b])
        chosen = (own[a] != own[b]) & (cell[a] == low * blocks[a] + high) & (most >= np.abs(words[a] - words[b]))
        a, b, most = a[chosen], b[chosen], most[chosen]
        chosen = np.bitwise_count(bits[a] ^ bits[b]).sum(1) <= most
        a, b, most = a[chosen], b[chosen], most[chosen]
        chosen = np.array([k == min(keys[i] & keys[j]) for k, i, j in zip(key[a].tolist(), a.tolist(), b.tolist())], bool)
        a, b, most = a[chosen], b[chosen], most[chosen]
        for some in np.split(np.arange(len(a)), range(COUNTED_AT_A_TIME, len(a), COUNTED_AT_A_TIME)):
            near = some[_differing_words(counts[a[some]], counts[b[some]]) <= most[some]]
            yield pa.RecordBatch.from_arrays([rows.column("node").take(pa.array(x[near])) for x in (a, b)], ["a", "b"])
        first = last


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        most = _most_differing(*(batch.column(f"words_{x}").to_numpy() for x in "ab"))
        near = _differing_words(*(_unpacked(batch.column(f"counts_{x}")) for x in "ab")) <= most
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for a, b in zip(batch.column("text_a"), batch.column("text_b")):    # one pair at a time: a batch can hold much text
            a, b = a.as_py().encode().split(), b.as_py().encode().split()
            most = int(round((1 - SIMILARITY) * max(len(a), len(b)), 9))
            alike.append(banded_distance(a, b, most) is not None)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """The frame written to shared storage and read back, so that lost executors cost no recomputation."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node (``low``) of each node's component, by alternating large and small
    stars (Kiveris et al. 2014).  Single nodes are absent.

    The lowest neighbours are written before they are joined, so that Spark can split the
    join where many edges meet in one node."""
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = _kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/round-0")
    before, turn = state(edges), 0
    while True:
        turn += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{folder}/low-{turn}")
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = _kept(small.unionAll(low.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/round-{turn}")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("low"))
        before = now


def _led(groups: DataFrame, nodes: DataFrame, folder: str, turn: int) -> DataFrame:
    """Pairs (a, b) of each group's leader with the members that are not in its class yet.

    The leader is the member found alike in the largest share of its comparisons so far.
    From the second turn on, only groups count in which the turn before joined something."""
    members = groups.join(nodes, "node")
    share = (F.col("alike") + 1) / (F.col("met") + 2)
    tops = members.groupBy("key").agg(F.max_by(F.struct("node", "low", "words"), F.struct(share, F.xxhash64("node"))).alias("top"),
                                      F.min("low").alias("lowest"), F.max("low").alias("highest"), F.max("joined").alias("last"))
    tops = _kept(tops.where((F.col("lowest") != F.col("highest")) & (F.col("last") >= turn - 1)).select("key", "top"), f"{folder}/tops-{turn}")
    longer = F.greatest("words", "top.words")
    met = members.join(tops, "key").where((F.col("low") != F.col("top.low"))
                                          & (longer - F.least("words", "top.words") <= longer * (1 - SIMILARITY) + 1e-6))
    return met.select(F.greatest("node", "top.node").alias("a"), F.least("node", "top.node").alias("b")).distinct()


def _still_apart(groups: DataFrame, nodes: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """All pairs (a, b) of candidates in different classes that may be alike by their word ``counts``, each once.

    Large groups are dealt in blocks, and each two blocks meet in a cell of their own, so no task gets a whole
    group.  Texts that share several groups are paired in the first of these."""
    members = groups.join(nodes.select("node", "low", "words"), "node")
    apart = members.groupBy("key").agg(F.min("low").alias("lowest"), F.max("low").alias("highest"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = _kept(members.join(apart.where("lowest != highest").select("key", "blocks"), "key"), f"{folder}/members")
    own = members.groupBy("node").agg(F.collect_set("key").alias("keys")).join(counts.toDF("node", "counts"), "node")
    members = members.join(own, "node").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    members = members.withColumn("cell", F.explode(F.expr("transform(sequence(0, blocks - 1), x -> least(x, block) * blocks + greatest(x, block))")))
    cells = members.select("key", "cell", "node", F.xxhash64("low").alias("class"), "words", "block", "blocks", "counts", "keys")
    pairs = cells.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(_paired, "a binary, b binary")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _with_both(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs with the columns of ``nodes`` for each of their ends, named ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(*[F.col(c).alias(f"{c}_{side}" if c != "node" else side) for c in nodes.columns]), side)
    return pairs


def _aligned(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs with ``alike``: whether an alignment of their texts shows them to be near-duplicates.

    ``pairs`` are read from storage.  Texts in none of them are left out before any text is shuffled, where
    the pairs are few enough to be broadcast."""
    ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b"))
    texts = texts.select("node", F.col(TEXT).alias("text")).join(ends, "node", "left_semi")
    return _kept(_with_both(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a binary, b binary, alike boolean"), folder)


def _tried(pairs: DataFrame, texts: DataFrame, folder: str, turn: int) -> DataFrame:
    """As ``_aligned``, but pairs that their word counts show to be unlike are not aligned."""
    both = _with_both(pairs, texts.select("node", "words", "counts")).select("a", "b", "words_a", "words_b", "counts_a", "counts_b")
    weighed = _kept(both.mapInArrow(_weighed, "a binary, b binary, near boolean"), f"{folder}/weighed-{turn}")
    near = _kept(weighed.where("near").select("a", "b"), f"{folder}/near-{turn}")
    return _aligned(near, texts, f"{folder}/tried-{turn}").unionAll(weighed.where("not near"))


def find_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document: ``_row_id`` and ``_row_mark`` name it (see ``rows.named``),
    ``class_id`` and ``class_mark`` name the first document of its class.

    Two documents are in one class if they are equal, or alike by ``SIMILARITY`` or more, or
    linked through others.  Texts under five words have equal copies only; all texts without
    a character, NULL among them, are equal.  There is one row for each id and text; an empty
    table gives an empty result.
    """
    folder = new_run_folder(docs.sparkSession, "near_duplicates")
    texts = bare(docs, id_col, text_col).withColumn("node", F.unhex(F.md5(TEXT)))
    rows = _kept(texts.mapInArrow(_sketch_rows, f"{ID} long, {MARK} long, node binary, words int, counts array<long>, keys array<long>"), f"{folder}/sketches")
    own = F.struct(F.col(ID).alias("id"), F.col(MARK).alias("mark"))
    copies = rows.groupBy("node").agg(F.min(own).alias("first"), *[F.first(c).alias(c) for c in ("words", "counts", "keys")])
    copies = _kept(copies, f"{folder}/copies")

    keys = copies.select("node", F.explode("keys").alias("key"))
    several = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    groups = _kept(keys.join(several, "key"), f"{folder}/groups")
    nodes = copies.select("node", "words").join(groups.select("node").distinct(), "node")
    nodes = _kept(nodes.select("*", F.col("node").alias("low"), *[F.lit(0).alias(c) for c in ("met", "alike", "joined")]), f"{folder}/nodes-0")
    first = copies.join(nodes.select("node"), "node").select("node", F.col("first.id").alias(ID), F.col("first.mark").alias(MARK), "words", "counts")
    texts = texts.drop("node").join(first, [ID, MARK]).dropDuplicates([ID, MARK])
    texts = _kept(texts.select("node", "words", "counts", TEXT), f"{folder}/texts")   # one text for each node that has a candidate
    unlike, turn = None, 0
    while True:
        turn += 1
        pairs = _led(groups, nodes, folder, turn)
        pairs = _kept(pairs if unlike is None else pairs.join(unlike, ["a", "b"], "left_anti"), f"{folder}/pairs-{turn}")
        if pairs.isEmpty():
            break
        tried = _tried(pairs, texts, folder, turn)
        new = tried.where("not alike").select("a", "b")
        unlike = new if unlike is None else unlike.unionAll(new)
        nodes = _joined(nodes, tried, folder, turn)
        if turn == 1:   # most groups are one class by now and stay so
            apart = groups.join(nodes, "node").groupBy("key").agg(F.min("low").alias("low"), F.max("low").alias("high")).where("low != high")
            groups = _kept(groups.join(apart.select("key"), "key"), f"{folder}/apart")

    if unlike is not None:
        counts = texts.select("node", TEXT).mapInArrow(_finely_counted, "node binary, counts array<long>")
        rest = _kept(_still_apart(groups, nodes, counts, folder), f"{folder}/rest")
        rest = _kept(rest.join(unlike, ["a", "b"], "left_anti"), f"{folder}/untried")
        nodes = _joined(nodes, _aligned(rest, texts, f"{folder}/tried-last"), folder, turn)

    lows = copies.join(nodes.select("node", "low"), "node", "left").withColumn("low", F.coalesce("low", "node"))
    firsts = _kept(lows.groupBy("low").agg(F.min("first").alias("class")), f"{folder}/firsts")
    named_rows = rows.select(ID, MARK, "node").dropDuplicates([ID, MARK]).join(_kept(lows.select("node", "low"), f"{folder}/lows"), "node")
    return named_rows.join(firsts, "low").select(ID, MARK, F.col("class.id").alias("class_id"), F.col("class.mark").alias("class_mark"))


def _joined(nodes: DataFrame, tried: DataFrame, folder: str, turn: int) -> DataFrame:
    """The nodes after a turn's comparisons: classes that a link joins take the lowest name of them."""
    lows = nodes.select("node", "low")
    links = tried.where("alike").select("a", "b")
    for side in ("a", "b"):
        links = links.join(lows.toDF(side, f"low_{side}"), side)
    merged = connected(links.select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).where("a != b"), f"{folder}/classes-{turn}")
    ends = tried.select(F.explode(F.array("a", "b")).alias("node"), F.col("alike").cast("int").alias("hit"))
    counts = ends.groupBy("node").agg(F.count("*").alias("new"), F.sum("hit").alias("hits"))
    now = (nodes.join(counts, "node", "left")
           .join(merged.select(F.col("node").alias("low"), F.col("low").alias("lower")), "low", "left")
           .select("node", "words", F.coalesce("lower", "low").alias("low"), (F.col("met") + F.coalesce("new", F.lit(0))).alias("met"),
                   (F.col("alike") + F.coalesce("hits", F.lit(0))).alias("alike"),
                   F.when(F.coalesce("hits", F.lit(0)) > 0, F.lit(turn)).otherwise(F.col("joined")).alias("joined")))
    return _kept(now, f"{folder}/nodes-{turn}")


def _first_of_each_class(docs: DataFrame, versions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The names of the documents that come first in their class, where all versions of a document are in one class."""
    folder = new_run_folder(docs.sparkSession, "near_duplicates")
    texts = docs.select(f"`{id_col}`", f"`{text_col}`").unionAll(versions.select(f"`{id_col}`", "version"))
    classes = find_classes(texts, id_col, text_col).select(ID, MARK, F.struct("class_id", "class_mark").alias("class"))
    classes = _kept(classes, f"{folder}/classes")
    links = named(versions, id_col, text_col).select(ID, MARK, F.xxhash64("version").alias("other"))
    links = links.join(classes.withColumnRenamed("class", "a"), [ID, MARK]).select(ID, F.col("other").alias(MARK), "a")
    links = links.join(classes.withColumnRenamed("class", "b"), [ID, MARK]).where("a != b")
    merged = connected(links.select("a", "b"), f"{folder}/merged").withColumnRenamed("node", "class")
    own = classes.join(bare(docs, id_col, text_col).select(ID, MARK), [ID, MARK], "left_semi").join(merged, "class", "left")
    firsts = own.groupBy(F.coalesce("low", "class")).agg(F.min(F.struct(ID, MARK)).alias("first"))
    return firsts.select(f"first.{ID}", f"first.{MARK}")


@keeps_columns
def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", versions: DataFrame | None = None) -> DataFrame:
    """The documents without those that are near-duplicates of an earlier one.

    The first document of each class stays, by id (NULL last).  Rows equal in id and text are
    one document and stay or go together.  ``versions`` names, by id and text, documents that had
    another text (``version``) before; documents are near-duplicates if any of their texts are."""
    if versions is None:
        first = find_classes(docs, id_col, text_col).where(f"{ID} = class_id and {MARK} = class_mark").select(ID, MARK)
    else:
        first = _first_of_each_class(docs, versions, id_col, text_col)
    return named(docs, id_col, text_col).join(first, [ID, MARK], "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
