"""The corpus jobs: each applies one operator to the tables of a folder and returns its findings for each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.llm import (
    bpe_codec,
    collocations,
    decontamination,
    line_dedup,
    near_duplicates,
    quality,
    secrets,
    substring_dedup,
    token_files,
    toxicity,
    web_archive,
)
from joinery.llm.rows import ID, LAST_ID
from joinery.session import new_run_folder, table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "documents").select("doc_id", "text")


def _id(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(LAST_ID))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its lines repeat earlier ones, and the text without them."""
    docs = line_dedup.remove_repeated_lines(_documents(spark, base_dir))
    return docs.select("doc_id", "lines_removed", F.col("text").alias("kept_text"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the id of the first document that it equals or nearly equals, its own if there is none."""
    found = near_duplicates.find_classes(_documents(spark, base_dir))
    return found.select(_id(ID).alias("doc_id"), _id("class_id").alias("class_id"))


def benchmark_items_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document and benchmark item that it holds, with the edits between them."""
    found = decontamination.find_items(_documents(spark, base_dir), _table(spark, base_dir, "benchmark"))
    return found.select(_id(ID).alias("doc_id"), "item_id", "edits")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the number and a hash of its token ids, and a hash of the bytes they decode to."""
    coded = bpe_codec.decode(bpe_codec.encode(_documents(spark, base_dir)).drop("text"))
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return _table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the rules, its likeness to trusted text and the verdict."""
    return quality.judge(_documents(spark, base_dir), trusted_documents(spark, base_dir)).drop("text")


def token_file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and return, read back from them, each document's place, size and checksum."""
    folder = new_run_folder(spark, "token_files")
    token_files.write(_documents(spark, base_dir), folder)
    rows = token_files.with_starts(token_files.checksums(token_files.read(spark, folder)))
    return rows.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages that repeat, and a hash of those kept."""
    kept = substring_dedup.remove_repeats(_documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, from labels of two thirds of the ids; ``held_out`` marks the rest."""
    docs = _documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, a hash of their places, and the places of all secrets."""
    docs = _documents(spark, base_dir)
    found = secrets.find_secrets(docs, secrets.likelihood_ratios(secrets.labelled_samples(docs)))

    def places(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(places("known_secrets"), 256).alias("base_sha256"), places("secrets").alias("spans"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and return, read back, each one's payload size and digest and the page that holds its payload."""
    folder = new_run_folder(spark, "web_archive")
    web_archive.write(_table(spark, base_dir, "pages"), folder)
    return web_archive.read(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language, with the counts that they rest on."""
    found = collocations.find_collocations(_table(spark, base_dir, "documents"))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
