"""Each job's result for whole tables, compared with a plain version of what it states."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from joinery.llm import jobs
from joinery.llm.bpe_codec import PATTERN

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    docs = pq.read_table(os.path.join(base, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return base, [(d["doc_id"], d["text"] or "") for d in docs]


def bag(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_token_round_trip(spark, tables):
    base, docs = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encode = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    ids = [(i, encode(text), text) for i, text in docs]
    assert bag(jobs.token_round_trip(spark, base), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == \
        Counter((i, len(t), sha(",".join(map(str, t))), sha(text)) for i, t, text in ids)


def test_token_file_checksums(spark, tables):
    base, docs = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    wanted, start = Counter(), 0
    for i, text in sorted(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        wanted[i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))] += 1
        start += len(ids)
    assert bag(jobs.token_file_checksums(spark, base), "doc_id", "start", "n_tokens", "ids_crc32") == wanted


def test_repeated_passages(spark, tables):
    base, docs = tables
    seen, wanted = set(), Counter()
    for i, text in sorted(docs):
        words, gone = WORD.findall(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        wanted[i, len(words), len(gone), sha(" ".join(x for k, x in enumerate(words) if k not in gone))] += 1
    assert bag(jobs.documents_without_repeated_passages(spark, base), "doc_id", "n_words", "n_removed", "kept_sha256") == wanted


def test_quality_measures(spark, tables):
    base, docs = tables
    wanted = Counter()
    for i, text in docs:
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({at + k for at, x in enumerate(windows) if often[x] > 1 for k in range(8)})
        wanted[i, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated,
               len(words) < 20 or 100 * repeated > 30 * len(words)] += 1
    got = jobs.document_quality(spark, base)
    assert bag(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == wanted
    assert got.where("kept and base_failed").isEmpty() and got.where("kept is null").isEmpty()


def test_known_secrets(spark, tables):
    base, docs = tables
    kinds = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    wanted, spans = Counter(), {}
    for i, text in docs:
        found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least) in enumerate(kinds)
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        own = [x for *_, x in sorted(found)]
        wanted[(i, *(sum(k == n for _, k, _ in found) for n in range(3)), sha(",".join(own)))] += 1
        spans[i] = set(own)
    got = jobs.secrets_in_documents(spark, base)
    assert bag(got, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == wanted
    assert all(spans[r.doc_id] <= set(r.spans.split(",")) for r in got.collect())


def test_toxicity_columns(spark, tables):
    base, docs = tables
    rows = jobs.document_toxicity(spark, base).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_pipeline_stages_keep_whole_documents(spark, tables):
    base, texts = tables
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    originals = Counter(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.schema == docs.schema, name
        if name != "line dedup":
            assert not Counter((r.doc_id, r.text or "") for r in kept.collect()) - originals, name
        assert stage(spark, docs.limit(0), base).isEmpty(), name
    coded = corpus_pipeline.encode_tokens(spark, docs, base)
    assert bag(coded, "doc_id", "decoded_sha256") == Counter((i, sha(text)) for i, text in texts)


def test_pipeline_drops_copies_with_every_fifth_word_changed(spark, tables):
    docs = spark.read.parquet(os.path.join(tables[0], "documents.parquet"))
    first = [f"w{i}" for i in range(200)]
    copy = [f"x{i}" if i % 5 == 2 else word for i, word in enumerate(first)]
    other = [f"x{i}" if i % 4 == 2 else word for i, word in enumerate(first)]
    texts = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(copy)), (3, " ".join(reversed(other)))], "doc_id long, text string")
    rows = docs.limit(0).unionByName(texts, allowMissingColumns=True)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_near_duplicate(spark, rows, tables[0]).collect()) == [1, 3]


def test_pipeline_drops_near_copies_that_lost_their_shared_lines(spark, tables, tmp_path):
    docs = spark.read.parquet(os.path.join(tables[0], "documents.parquet"))
    first = [[f"w{i}x{k}" for k in range(8)] for i in range(40)]
    copy = [[f"y{i}", *line[1:]] if i % 8 < 2 else line for i, line in enumerate(first)]
    other = [[f"z{i}x{k}" for k in range(8)] if i >= 20 else line for i, line in enumerate(first)]
    texts = [(n, "\n".join(map(" ".join, lines))) for n, lines in enumerate((first, copy, other), 1)]
    rows = docs.limit(0).unionByName(spark.createDataFrame(texts, "doc_id long, text string"), allowMissingColumns=True)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    left = corpus_pipeline.drop_repeated_lines(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert {r.doc_id: r.text.count("\n") + 1 for r in left.collect()} == {1: 40, 2: 10, 3: 20}
    kept = corpus_pipeline.keep_one_near_duplicate(spark, left, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_pipeline_runs_from_documents_to_tokens(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "tokens", "decoded_sha256"} <= set(rows.columns) and "text" not in rows.columns
    assert rows.count() > 50 and rows.where("size(tokens) = 0").isEmpty()
