"""A content-addressed web archive: WARC records whose payloads are stored once.

Payloads lie in one table under their SHA-256, record headers, exactly as they stand in a
WARC file, in another.  Of records with equal payloads one is a response and the others are
revisits that refer to it.  Joining the tables gives back every record with its payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADERS = "page_id long, sha256 binary, header string"
PAYLOADS = "sha256 binary, first_id long, payload binary"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of bytes in upper-case base 32, as WARC headers give it."""
    digits = F.sha1(data)
    fours = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(date: str) -> Column:
    """Both header blocks of a record: WARC's own and the HTTP answer's."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("size"), F.lit(_END * 2))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_id")), F.lit(f"{_END}WARC-Profile: {profile}"))),
             F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), length)]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), http)


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = UNKNOWN_DATE) -> None:
    """Archive each page as one record in a new folder.

    Of pages with equal payloads the one with the smallest id is the response; rows that repeat
    both are all responses.  A NULL id counts as the largest, a NULL html is an empty payload, a
    NULL url an empty one, and white space and control characters in a url are left out.
    ``date`` is the time of capture.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    store = rows.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
    store.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    firsts = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads").select("sha256", "first_id")
    sized = rows.select("page_id", "url", "sha256", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    sized.join(firsts, "sha256").select("page_id", "sha256", _header(date).alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``page_id``, ``header``, ``record_type``, ``refers_to`` (a page's id), ``payload``, ``payload_bytes``
    and ``payload_digest``.  The payload of a revisit is that of its response.

    Payloads are checked against the SHA-256 under which they lie; a damaged one stops the
    job.  Without the column ``payload`` only sizes and digests are shuffled.
    """
    sound = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    payload = F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("sha256"))).cast("binary"))
    store = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads").select(
        "sha256", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    headers = spark.read.schema(HEADERS).parquet(f"{folder}/headers")

    def found(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))

    return headers.join(store, "sha256").select(
        "page_id", "header", found(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        found(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"), "payload", "payload_bytes", "payload_digest")


def export(spark: SparkSession, folder: str, to: str) -> None:
    """Write the archive as WARC files, compressed by gzip, to a new folder."""
    body = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    read(spark, folder).select(F.concat("header", body)).write.option("lineSep", _END * 2).option("compression", "gzip").text(to)
