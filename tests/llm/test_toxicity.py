"""The insults here are made up for the test."""

import random

from joinery.llm import toxicity


def test_the_grammar_tells_clauses_apart(spark):
    rows = [(1, "You are an idiot."), (2, "The lamp is worthless."), (3, "He is not stupid, really"), (4, "she said they are scum"),
            (5, "I will strangle you"), (6, "you will see! A murder story"), (7, None), (8, "")]
    model = toxicity.start_model()
    import pyarrow as pa
    from joinery.llm import words
    counts = [toxicity.matches(p, model) for p in words.texts(pa.array([t for _, t in rows]))][0]
    marks = [[toxicity.FEATURES[i] for i in line.nonzero()[0]] for line in counts]
    assert marks == [[("aimed", "insult")], [("plain", "insult")], [("denied", "insult")], [("reported", "insult")],
                     [("aimed", "threat")], [("plain", "threat")], [], []]


def test_learns_threats_from_the_targets_that_follow_them(spark):
    rows = [(i, f"soon i will {'zorglify you all' if i % 3 == 0 else 'visit the old town'} on day {i} " + " ".join(f"w{(i * k) % 97}" for k in range(1, 9)))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int"))
    term = toxicity._hashes(["zorgli"])[0]
    assert toxicity.SYMBOLS[model.symbols[list(model.terms).index(term)]] == "threat"


def test_learns_unknown_insults_and_keeps_clean_texts(spark):
    rng = random.Random(3)
    good = [f"{a}{b}" for a in ("gar", "ler", "mon", "tis", "vel") for b in ("den", "to", "iga", "us", "ola", "rem")]
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(good) for _ in range(rng.randrange(20, 60))]
        if i % 6 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "zorgl" + rng.choice(["ig", "us", "a"]))
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(i % 6 == 0)))
    docs = spark.createDataFrame(rows + [(None, None, ""), (5, "", "")], "doc_id long, text string, score string").repartition(3)
    table = spark.createDataFrame(labels[:600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, table)).collect()
    assert len(got) == 902 and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id >= 600]
    assert sum((r.score >= 0.7) == (r.doc_id % 6 == 0) for r in held_out) >= 0.97 * len(held_out)
    none = toxicity.train(docs.limit(0), table.limit(0))
    assert toxicity.score(docs.limit(0), none).count() == 0
