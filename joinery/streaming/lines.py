"""Typing delivered lines as they land.

Lines are judged exactly as in ``plans.lines`` while they stream in.  Valid
rows go to the typed table and invalid ones, with their reason, to the
quarantine.  Each output is its own streaming query with its own file sink
and checkpoint, so each is exactly-once on its own and a restart writes no
line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinery.plans.lines import invalid_lines, judge_lines, valid_lines
from joinery.session import run_folder
from joinery.sources.tables import LANDED_LINES_SCHEMA
from joinery.streaming.runner import StreamOutput, read_output, read_table_stream, run


def stream_typed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed_lines into a typed table and a quarantine; return the typed rows.

    Started again under the same run name (``session.run_folder``), it continues from its
    checkpoints: after a stop, or when more lines have landed."""
    folder = run_folder(spark, "stream_typed_lines")
    typed_out, quarantine_out = StreamOutput(f"{folder}/typed"), StreamOutput(f"{folder}/quarantine")
    typed = valid_lines(judge_lines(read_table_stream(spark, base_dir, "landed_lines", LANDED_LINES_SCHEMA)))
    quarantined = invalid_lines(judge_lines(read_table_stream(spark, base_dir, "landed_lines", LANDED_LINES_SCHEMA)))
    run(typed, typed_out)
    run(quarantined, quarantine_out)
    return read_output(spark, typed_out, typed.schema)
