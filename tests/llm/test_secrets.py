"""The secrets here are made up for the test."""

import random
import re

from joinery.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_finds_known_forms_and_random_strings(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    words = ["customer", "order_history", "of_the_customer", "internationalise", "relation_to", "internationalisation", "é🙂", "secret", "token", "AKIA", "the", "value = 3", "connection_pool_size_limit"]
    key = lambda n, of=letters: "".join(rng.choice(of) for _ in range(n))
    rows = []
    for i in range(400):
        parts = [rng.choice(words) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            parts.append(rng.choice(["Password: '%s'" % key(rng.randrange(3, 12)), "API_KEY=%s" % key(20), "AKIA" + key(rng.randrange(14, 19), letters[:26]),
                                     key(rng.randrange(20, 42), "0123456789abcdef"), "secret=token : abcdefg", "key " + key(40)]))
        rows.append((i, rng.choice([" ", "", "\n"]).join(parts), "clash"))
    rows += [(900, None, ""), (None, "", ""), (901, "token=abcdef " * 2000, ""), (901, "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)
    ratios = secrets.likelihood_ratios(secrets.labelled_samples(docs))
    got = secrets.find_secrets(docs, ratios).collect()
    assert len(got) == len(rows)
    found = 0
    for r in got:
        assert [(s.start, s.order, s.end) for s in r.known_secrets] == known(r.text or "")
        assert all(s in r.secrets for s in r.known_secrets)
        for s in r.secrets:
            assert r.text[s.start:s.end] == s.value
            found += s.kind == secrets.RANDOM
    assert found > 40
    plain = spark.createDataFrame([(1, "order_history_of_the_customer and internationalisation"), (2, "see q8Zt0LxW4vKpR7mB2nYc9HdF3sJg")], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.secrets)) for r in secrets.find_secrets(plain, ratios).collect()) == [(1, 0), (2, 1)]
    assert secrets.find_secrets(docs.limit(0), secrets.likelihood_ratios(secrets.labelled_samples(docs.limit(0)))).count() == 0
