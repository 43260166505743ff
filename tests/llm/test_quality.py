import random
from collections import Counter

from joinery.llm.quality import RULES, judge


def measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, x in enumerate(windows):
        if counts[x] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(x.decode()) for x in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def rows():
    rng = random.Random(6)
    good = ["river", "stone", "über", "garden", "evening", "walked", "slowly", "letter", "bread", "window"]
    out = []
    for i in range(300):
        words = [rng.choice(good) + rng.choice(["", "s", ","]) for _ in range(rng.randrange(1, 90))]
        if i % 5 == 4:
            words = [x.upper() + "###" for x in words]
        out.append((i, "".join(x + rng.choice([" ", " ", "\n", " \t"]) for x in words), "clash"))
    return out + [(None, None, ""), (900, "", ""), (901, "a b c d e f g h\n" * 9000, ""), (901, "\n \n", "")]


def test_measures_and_verdicts(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, kept string").repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 7) if i % 5 != 4], "doc_id long")
    got = judge(docs, trusted).collect()
    assert len(got) == len(rows())
    for r in got:
        assert tuple(r[c] for c in RULES) == measures(r.text), r.text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        if r.doc_id is not None and r.doc_id < 300 and not r.base_failed:
            assert r.kept == (r.doc_id % 5 != 4)


def test_without_trusted_texts_or_documents(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, kept string")
    none = spark.createDataFrame([], "doc_id long")
    assert all(r.kept != r.base_failed for r in judge(docs, none).collect())
    assert judge(docs.limit(0), none).count() == 0
