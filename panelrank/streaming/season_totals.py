"""Running per-player season totals over a stream of result files, restartable without loss or doubling.

The stream reads result files as they land, cleans each row, drops repeated
cells by ``seq`` with Spark's streaming de-duplication (state kept in the
checkpoint, so a re-delivered cell counts once across batches and restarts),
and keeps ``count / sum / max`` per (id, season) in update mode, so a late row
for an old season updates that season. Each micro-batch writes the groups it
changed to its own folder of an append-only change log; the current table is
the latest version of every group. Re-running a batch after a failure
rewrites the same folder, so the log stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.session import work_path
from panelrank.sources.results import CLEAN_RESULTS_SQL, clean_results
from panelrank.sources.schema import RESULTS_LONG_SCHEMA
from panelrank.sources.tables import stream_source

KEY = ("ttfi_id", "season_year")


def season_totals_stream(raw_stream: DataFrame) -> DataFrame:
    """The streaming aggregate: distinct-seq row count, points sum and max total per (id, season)."""
    cells = clean_results(raw_stream).select("seq", "ttfi_id", "season_year", "points", "total")
    return (
        cells.dropDuplicates(["seq"])
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.sum("points").alias("points_sum"),
            F.max("total").alias("max_total"),
        )
    )


def run_season_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> None:
    """Process every result file now under ``source`` (matching ``file_pattern``) and stop.

    Progress lives in ``checkpoint``: a later run picks up only files that arrived since.
    """
    reader = spark.readStream.schema(RESULTS_LONG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = season_totals_stream(reader.parquet(source))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}"
        )

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every (id, season) in the change log written by :func:`run_season_totals`."""
    log = spark.read.parquet(output)
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    return (
        log.withColumn("_v", F.row_number().over(latest))
        .where(F.col("_v") == 1)
        .select(*KEY, "n_results", "points_sum", "max_total")
    )


def streaming_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the results table of ``folder`` through the running totals job and return the final table."""
    base = work_path(spark, "streaming_season_totals")
    source, pattern = stream_source(spark, folder, "results_long")
    run_season_totals(spark, source, f"{base}/checkpoint", f"{base}/changes", file_pattern=pattern)
    return current_totals(spark, f"{base}/changes")


SEASON_TOTALS_SQL = f"""WITH {CLEAN_RESULTS_SQL}
SELECT ttfi_id, season_year, count(*) AS n_results, sum(points) AS points_sum, max(total) AS max_total
FROM r GROUP BY ALL"""
