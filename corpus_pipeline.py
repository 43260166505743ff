"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's
result to shared storage and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.llm import bpe_codec, decontamination, line_dedup, near_duplicates, quality
from joinery.llm.jobs import trusted_documents
from joinery.session import new_run_folder, table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are unlike trusted text."""
    return quality.judge(docs, trusted_documents(spark, sf_dir)).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated from earlier documents, and documents of which nothing is left."""
    left = line_dedup.remove_repeated_lines(docs)
    left = left.where("lines_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def shortened_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Id and text of the documents that lost lines, with their whole text (``version``).

    Only the texts of ids whose text changed are joined.  An original counts if it holds all lines that are left."""
    folder, originals = new_run_folder(spark, "shortened_documents"), spark.read.parquet(table_path(sf_dir, "documents"))
    marks = [x.select("doc_id", F.xxhash64("text").alias(name)) for x, name in ((docs, "now"), (originals, "before"))]
    marks[0].join(marks[1], "doc_id").where("now != before").select("doc_id").distinct().write.parquet(f"{folder}/ids")
    ids = spark.read.schema(docs.select("doc_id").schema).parquet(f"{folder}/ids")
    now = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    before = originals.select("doc_id", F.col("text").alias("version")).join(ids, "doc_id", "left_semi")
    both = now.join(before, "doc_id").where("text != version and size(array_except(split(text, '\\n'), split(version, '\\n'))) = 0")
    both.write.parquet(f"{folder}/texts")
    return spark.read.schema(both.schema).parquet(f"{folder}/texts")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    A near copy shares most lines with its original and has lost them by now, so whole texts count too."""
    return near_duplicates.keep_one_of_each_class(docs, versions=shortened_documents(spark, docs, sf_dir))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, with a hash of the bytes that they decode to."""
    coded = bpe_codec.decode(bpe_codec.encode(docs).drop("text"))
    return coded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
