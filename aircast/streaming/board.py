"""Live observation board: each station's newest reading as readings stream in.

The board is a streaming aggregate keyed by station (``max_by`` on
``(timestamp, ingest_seq)``), so a late row with an older timestamp never
replaces a newer one.  Its state lives in the checkpoint; the whole board
(one row per station) is written per micro-batch into a folder named after
the batch, so a replayed batch rewrites the same folder and a restart resumes
from the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions import aqi as aqi_fn

BOARD_FIELDS = ["timestamp", "ingest_seq", "aqi", "us_aqi"]


def board_aggregate(readings: DataFrame) -> DataFrame:
    g = readings.groupBy("station_id").agg(
        F.max_by(F.struct(*BOARD_FIELDS), F.struct("timestamp", "ingest_seq")).alias("_r"))
    return g.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in BOARD_FIELDS])


def start_board(readings: DataFrame, board_path: str, checkpoint: str, available_now: bool = True):
    """Start the board query over a streaming readings DataFrame."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{board_path}/batch_id={batch_id}")

    writer = (board_aggregate(readings).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The latest complete board with the display value and its health level."""
    all_batches = spark.read.parquet(board_path)
    latest = all_batches.agg(F.max("batch_id").alias("batch_id"))
    board = all_batches.join(latest, "batch_id", "left_semi")
    x = F.coalesce(F.col("us_aqi"), F.col("aqi"))
    return board.select("station_id", "timestamp", "ingest_seq", x.alias("x"), aqi_fn.aqi_level(x).alias("level"))
