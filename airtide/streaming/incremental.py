"""Incremental loads of the landing feeds with Structured Streaming.

The landing folder is read as a Parquet file stream; every micro-batch is
loaded with the same code as the batch job (parse, clean, quarantine,
upsert). The stream's checkpoint records which files were processed, so a
restart skips them. There is no watermark and no row is refused for being
late: the upsert keeps the reading of the newest fetch for every key, so a
reply that lands late never overwrites a newer reading, and a micro-batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airtide.plans.common import utc_now
from airtide.plans.loads import load_air_quality, load_weather
from airtide.schemas import FEED

_LOADERS = {"weather": load_weather, "air_quality": load_air_quality}


def ingest_incremental(spark: SparkSession, landing_dir: str, table: str, quarantine: str, checkpoint: str,
                       feed: str = "weather", max_files_per_trigger: int | None = None,
                       run_clock: dt.datetime | None = None) -> dict:
    """Process every landed file not seen before, then stop (``availableNow``).

    ``feed`` is 'weather' or 'air_quality'. Every micro-batch rewrites the days
    it touches, so a large backlog should go in few of them: without
    ``max_files_per_trigger`` it is one. Returns the number of micro-batches run
    and the rows they inserted and updated.
    """
    load = _LOADERS[feed]
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    totals = {"batches": 0, "inserted": 0, "updated": 0}

    def each(batch: DataFrame, batch_id: int) -> None:
        stats = load(batch.sparkSession, batch, table, quarantine, run_clock or utc_now())
        totals["batches"] += 1
        totals["inserted"] += stats["inserted"]
        totals["updated"] += stats["updated"]

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return totals
