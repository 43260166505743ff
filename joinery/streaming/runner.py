"""Running Structured Streaming jobs to a durable, exactly-once output.

Every job writes with Spark's file sink: a micro-batch's files become part
of the output only when the batch is recorded in the sink's
``_spark_metadata`` log, and progress is kept in a checkpoint.  A job
stopped at any point (mid-batch included) and started again with the same
checkpoint resumes where it left off, and readers of the output folder see
each row exactly once.  Both folders live under the shared work root.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from joinery.session import STREAM_FILES_CONF, conf_int

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@dataclass
class StreamOutput:
    """Where a streaming job writes its rows and keeps its progress."""

    folder: str

    @property
    def data(self) -> str:
        return f"{self.folder}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the parquet files arriving in ``folder`` as a stream.

    ``file_glob`` keeps only files whose names match it, for a folder that
    receives several tables' files.
    """
    reader = spark.readStream.schema(schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a whole table as a stream, whether it is one file or a folder of part files.

    A file source lists what its path matches; the pattern matches the table's own path
    alone, so no other table's files are read.  With ``joinery.stream.maxFiles`` set, a batch takes that many
    files at most, oldest first, so that a large backlog is worked off, and can resume, in steps.
    Joins with a watermark need files that were written in order of time then."""
    most = max_files_per_trigger or conf_int(spark, STREAM_FILES_CONF, 0) or None
    return read_stream(spark, f"{base_dir}/{name}.parque[t]", schema, max_files_per_trigger=most)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large join state in RocksDB (on local disk, checkpointed) instead
    of the JVM heap, unless the session already chose a provider."""
    current = spark.conf.get(_STATE_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        # Checkpoint each batch's changes, not whole state snapshots.
        spark.conf.set(_CHANGELOG_CONF, "true")


def start(stream: DataFrame, out: StreamOutput, name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to ``out`` until all data now available is processed."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", out.checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start(out.data)


def run(stream: DataFrame, out: StreamOutput, name: str | None = None) -> None:
    """Run the stream over everything available, then return."""
    q = start(stream, out, name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def read_output(spark: SparkSession, out: StreamOutput, schema: T.StructType) -> DataFrame:
    """The committed rows of a file-sink output (files of unfinished batches are ignored)."""
    return spark.read.schema(schema).parquet(out.data)


def run_with_stop(build, out: StreamOutput, stop_after_batches: int = 0, timeout_s: float = 600.0) -> StreamOutput:
    """Start a stream, stop it part-way, then restart it from its checkpoint
    and let it finish; return where its committed output is.

    ``build()`` returns the streaming DataFrame (a new one per start).  The
    first run is stopped once ``stop_after_batches`` micro-batches have
    completed; with 0 it is stopped while its first batch is processing,
    after that batch's offsets were logged, which interrupts the batch.

    A stream stopped while it was writing its very first offsets cannot
    restart from that checkpoint.  Nothing had been committed then, so the
    stream starts afresh in a new attempt folder beside the old one.
    """
    first = start(build(), out)
    deadline = time.monotonic() + timeout_s
    while first.isActive and time.monotonic() < deadline:
        done = len([p for p in first.recentProgress if p.get("numInputRows") is not None])
        processing = first.status.get("message") == "Processing new data"
        if (stop_after_batches == 0 and processing) or (stop_after_batches > 0 and done >= stop_after_batches):
            break
        time.sleep(0.02)
    first.stop()
    return resume(build, out, committed=first.lastProgress is not None)


def resume(build, out: StreamOutput, committed: bool) -> StreamOutput:
    """Restart a stopped stream from its checkpoint and run it to the end.

    ``committed`` says whether the stopped run finished any micro-batch.  If
    it did not, and the stop caught Spark writing its first offsets, the
    checkpoint cannot be resumed; nothing was committed, so the stream runs
    afresh in a new attempt folder beside the old one.  Returns the output
    that holds the committed rows.
    """
    try:
        run(build(), out)
        return out
    except StreamingQueryException as err:
        if committed or "STATE_STORE_CHECKPOINT_LOCATION_NOT_EMPTY" not in str(err):
            raise
    fresh = StreamOutput(f"{out.folder}/attempt-{uuid.uuid4().hex[:8]}")
    run(build(), fresh)
    return fresh
