"""Student lines parsed from a stream and appended to a table, invalid lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverbed.plans.catalog_jobs import parse_students
from riverbed.sinks.tables import with_batch_id
from riverbed.streaming.runner import run_available


def students_to_table(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                      timeout_seconds: float | None = None):
    """Each micro-batch's valid rows go to ``table_dir`` and its invalid lines to ``quarantine_dir``,
    both under ``batch_id=<id>`` folders that a replayed batch overwrites (no duplicates)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_students(batch)
        with_batch_id(good, batch_id).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        with_batch_id(bad, batch_id).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return run_available(writer, timeout_seconds)
