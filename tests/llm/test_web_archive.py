import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from joinery.llm import web_archive

ROWS = [(3, "http://a/ b", "<p>é</p>", "x"), (1, "http://c", "<p>é</p>", "x"), (5, None, None, "x"), (4, "http://d", "", "x"),
        (None, "http://e", "<p>é</p>", "x"), (7, "http://f", "one\r\n\r\ntwo", "x"), (7, "http://f", "one\r\n\r\ntwo", "x"), (8, "http://g", "y" * 300_000, "x")]


def test_records_come_back_with_their_payload_and_refer_to_the_first(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, sha256 string").repartition(3)
    web_archive.write(pages, str(tmp_path / "a"))
    first = {}
    for page_id, _, html, _ in ROWS:
        first[html or ""] = min(first.get(html or "", 10**9), page_id or 10**9)
    expected = []
    for page_id, _, html, _ in ROWS:
        data, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, data, len(data), digest, *(("response", None) if origin == page_id else ("revisit", origin))))
    rows = web_archive.read(spark, str(tmp_path / "a"))
    got = rows.select("page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(repr, ((i, bytes(p), *rest) for i, p, *rest in got))) == sorted(map(repr, expected))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == len(first)


def test_exported_files_hold_whole_records(spark, tmp_path):
    web_archive.write(spark.createDataFrame(ROWS, "page_id long, url string, html string, own string"), str(tmp_path / "a"))
    web_archive.export(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    found = []
    for path in (tmp_path / "b").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            block, data = rest[:size], rest[size + 4:]
            if fields[b"WARC-Type"] == b"response":
                found.append(block.partition(b"\r\n\r\n")[2].decode())
    assert sorted(found) == sorted(["<p>é</p>", "", "one\r\n\r\ntwo", "one\r\n\r\ntwo", "y" * 300_000])


def test_damaged_payloads_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, own string")
    web_archive.write(pages.limit(0), str(tmp_path / "none"))
    assert web_archive.read(spark, str(tmp_path / "none")).count() == 0
    web_archive.write(pages, str(tmp_path / "a"))
    store = spark.read.parquet(str(tmp_path / "a/payloads"))
    store.withColumn("payload", F.encode(F.lit("other"), "UTF-8")).write.parquet(str(tmp_path / "bad/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "bad/headers"))
    try:
        web_archive.read(spark, str(tmp_path / "bad")).select("payload_digest").collect()
        raise AssertionError("the damage went unnoticed")
    except Exception as error:
        assert "damaged payload" in str(error)
