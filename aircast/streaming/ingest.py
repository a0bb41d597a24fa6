"""Streaming ingest of landed primary-provider responses into readings.

Each micro-batch parses its bodies with the declared schema, writes the
readings and the quarantined bodies into folders named after the batch
(overwrite, so a replayed batch after a failure rewrites the same files) and
the checkpoint records which files were consumed, so every response is
counted once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.sources import payloads as pl

READING_COLUMNS = ["response_id", "pos", "station_id", "timestamp", "aqi", "pm2_5", "pm10", "source"]


def primary_readings(responses: DataFrame) -> DataFrame:
    """Readings of parseable status-200 primary bodies (history and snapshots)."""
    rec = pl.primary_records(responses, kind=None)
    flat = pl.flatten_primary(rec)
    return flat.select(*READING_COLUMNS)


def start_ingest(responses: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query over a streaming responses DataFrame."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        primary_readings(batch).write.mode("overwrite").parquet(f"{out}/readings/batch_id={batch_id}")
        pl.quarantine(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    writer = responses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/readings").select(*READING_COLUMNS)
