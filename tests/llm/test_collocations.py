import random
import re
from collections import Counter, defaultdict

import pytest

from joinery.llm import collocations
from joinery.llm.collocations import find_collocations


def by_hand(rows, least, most):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                around = [n for q, n in f.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and n >= least]
                if not any(100 * n >= 50 * a for n in around):
                    scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng, rows = random.Random(3), []
    phrases = ["new york", "New York City", "ad hoc", "über alles", "a.b", "x\ty z"]
    for i in range(300):
        parts = [rng.choice(phrases) if rng.random() < .3 else "w" + str(int(rng.paretovariate(1))) for _ in range(rng.randrange(120))]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", "  ", ", ", "\n"]) for p in parts)))
    return rows + [("en", rows[0][1])] * 40 + [("en", None), ("de", ""), ("en", "new york"), ("en", " ".join(f"v{i % 50}" for i in range(30_000)))]


@pytest.mark.parametrize("chunk", [1, 8, 32])
def test_collocations_match_plain_counting(spark, texts, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, `group` int").repartition(4)
    got = sorted(tuple(r) for r in find_collocations(docs, 5, 40).collect())
    assert got == by_hand(texts, 5, 40)


def test_saturated_bits_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 7)
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert sorted(tuple(r) for r in find_collocations(docs, 5, 40).collect()) == by_hand(texts, 5, 40)
    assert find_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    one = spark.range(1).selectExpr("cast(4000000007 as bigint) a", "cast(5000000011 as bigint) l")
    got = one.selectExpr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(l as decimal(15))) s").first().s
    assert got == 10**6 * 4000000007**2 // 5000000011**2
