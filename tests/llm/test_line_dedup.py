"""Line removal against a plain search through all earlier windows."""

import random

from joinery.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, lines_removed string"


def expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out.append((doc_id, None, 0))
            continue
        lines = text.split("\n")
        filled, gone = [i for i, x in enumerate(lines) if x], set()
        for k in range(len(filled) - 2):
            three = filled[k:k + 3]
            window = tuple(lines[i] for i in three)
            if window in seen:
                gone.update(three)
            seen.add(window)
        out.append((doc_id, "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["", "a", "b b", "é", "d ", "e\r"]) for _ in range(rng.randrange(12)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "same\n" * 4000), (504, "a\nb b")]
    for parts in (1, 9):
        docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(parts)
        assert sorted(map(tuple, remove_repeated_lines(docs).collect())) == expected(rows)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    got = remove_repeated_lines(spark.createDataFrame([(None, "a\nb\nc", "")] + [(1, "a\nb\nc", "")] * 3, SCHEMA)).collect()
    assert sorted((r.doc_id or 99, r.lines_removed) for r in got) == [(1, 0)] * 3 + [(99, 3)]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
