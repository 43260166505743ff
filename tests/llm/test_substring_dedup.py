"""Passage removal against a plain search through all earlier windows."""

import random
from collections import Counter

import pyarrow as pa

from joinery.llm import substring_dedup
from joinery.llm.substring_dedup import WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out.append((doc_id, b" ".join(x for i, x in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return out


def corpus():
    rng = random.Random(5)
    def words(n, kinds=5000):
        return [f"w{rng.randrange(kinds)}é" for _ in range(n)]
    passages = [words(n) for n in (19, 20, 21, 45, 300)]
    rows = []
    for i in range(150):
        text = words(rng.randrange(0, 120))
        for _ in range(rng.randrange(4)):
            at, p = rng.randrange(len(text) + 1), rng.choice(passages)
            cut = rng.randrange(max(1, len(p) - 25))
            text[at:at] = p[cut:] if rng.random() < .5 else p[:len(p) - cut]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(200 + i, "a " * n) for i, n in enumerate((19, 20, 21, 60, 5000))]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "x y " * 30), (304, rows[3][1]), (305, rows[3][1])]
    return rows


def test_matches_plain_search(spark):
    rows = corpus()
    for parts, batch in ((1, "10000"), (7, "11")):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(parts)
        got = remove_repeats(docs).select("doc_id", "kept_text", "n_words", "n_removed", "repeats").collect()
        assert sorted(tuple(r)[:4] for r in got) == expected(rows)
        words = {i: (t or "").encode().split() for i, t in rows}
        for r in got:
            assert r.n_removed == len({i for f in r.repeats for i in range(f.start, f.end)})
            for f in r.repeats:
                size = f.end - f.start
                assert size >= WINDOW and (f.source, f.source_start) < (r.doc_id, f.start)
                assert words[f.source][f.source_start:f.source_start + size] == words[r.doc_id][f.start:f.end]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeats(spark.createDataFrame([(None, text, ""), (1, text, ""), (1, text, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 99, r.n_removed) for r in got) == [(1, 0), (1, 0), (99, 30)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_copied_passage_is_one_factor(spark):
    rng = random.Random(2)
    passage = [f"p{rng.randrange(999)}" for _ in range(400)]
    own = [[f"{name}{rng.randrange(999)}" for _ in range(50)] for name in "abcd"]
    rows = [(1, " ".join(own[0] + passage + own[1]), ""), (2, " ".join(own[2] + passage[13:390] + own[3]), "")]
    for parts in 1, 2:
        found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts, "doc_id")).where("doc_id = 2").first().repeats
        assert [tuple(f) for f in found] == [(50, 427, 1, 63)]


def test_common_phrase_in_many_contexts_sends_few_rows_to_its_task(spark):
    rng = random.Random(3)
    phrase = [f"common{i}" for i in range(15)]
    def words():
        return [f"w{rng.randrange(10**6)}" for _ in range(30)]
    texts = [" ".join(words() + phrase + words()) for _ in range(300)]
    texts += texts[:20]
    batch = pa.record_batch([pa.array(range(320)), pa.array([0] * 320), pa.array(texts)], ["id", "mark", "text"])
    anchors = Counter(x for out in substring_dedup._blocks(iter([batch])) for x in out.column("anchor").to_pylist())
    assert max(anchors.values()) <= 2
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    got = remove_repeats(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(3))
    assert sorted(map(tuple, got.select("doc_id", "kept_text", "n_words", "n_removed").collect())) == expected(list(enumerate(texts)))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
