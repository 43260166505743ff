import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from joinery.llm import bpe_codec, token_files

ODD = ["", " ", "  ", "   a", "a   b", "a \n b", "a\n \nb", "x  \n", "\n\n b", "it's  they'll'd ", "é  b", "a   b",
       "<|endoftext|> x", "12ab'S ..!! \t\tq", "a" * 3000, "日本語の文章です。" * 40, "a\x1c b \x1c", "🙂 🙂  🙂"]


def texts():
    rng = random.Random(4)
    return ODD + ["".join(rng.choice(["a", "bc", " ", " ", "\n", "'s", "é", "7", ".", " ", "\t"]) for _ in range(rng.randrange(80))) for _ in range(300)]


def test_chunks_meet_at_the_same_places():
    encode = bpe_codec.encoding(bpe_codec.default_ranks()).encode_ordinary
    for text in texts():
        text, chunk, overlap = text * 3, 16, 5
        last, out, waiting = max(0, len(text) - 1) // chunk, [], ""
        for k in range(last + 1):
            own, whole = bpe_codec.piece(text[k * chunk:(k + 1) * chunk + overlap], k == 0, k == last, chunk, overlap)
            if whole:
                out += encode(waiting) + encode(own)
                waiting = ""
            else:
                waiting += own
        assert out + encode(waiting) == encode(text), text


def test_round_trip_of_short_and_long_texts(spark):
    long = " ".join(texts()) * 40
    rows = [(i, t, 1) for i, t in enumerate([*texts(), long, "x" * 200_000, None])] + [(None, long, 1), (None, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(4)
    encode = bpe_codec.encoding(bpe_codec.default_ranks()).encode_ordinary
    got = bpe_codec.decode(bpe_codec.encode(docs)).collect()
    assert len(got) == len(rows) and len(long) > 2 * bpe_codec.CHUNK
    for r in got:
        assert r.decoded == (r.text or "").encode() and r.tokens == encode(r.text or "")
    assert bpe_codec.encode(docs.limit(0)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [(i * 3, t) for i, t in enumerate([*texts(), None])] + [(None, "last one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    token_files.write(docs, str(tmp_path / "tokens"))
    files = token_files.read(spark, str(tmp_path / "tokens"))
    assert files.where("doc_id = 3").select("n_tokens").first()[0] == 2
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.with_starts(token_files.checksums(files)).collect()}
    start = 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    token_files.write(docs.limit(0), str(tmp_path / "none"))
    assert token_files.with_starts(token_files.checksums(token_files.read(spark, str(tmp_path / "none")))).count() == 0
