"""Exports in files of bounded size that resume after a stop without losing or repeating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.sources.tables import read_if_present

STEP_COL = "_step"


def resumable_export(df: DataFrame, path: str, rows_per_file: int = 1_000_000, steps: int = 8,
                     stop_after: int | None = None) -> DataFrame:
    """Export ``df`` under ``path`` in files of at most ``rows_per_file`` rows; returns all exported rows read back.

    The first run stages the rows under ``path``, dealt evenly into ``steps`` folders. Each step then reads its own
    folder alone, writes its files (over those of a stopped attempt) and is recorded as done. A restart uses
    the staged rows and skips recorded steps. ``stop_after`` ends a run after so many steps, as a stop would;
    an unfinished export returns no rows.
    """
    spark = df.sparkSession
    staged, done_path = f"{path}/_staged", f"{path}/_done"
    plan = read_if_present(spark, "steps int", f"{path}/_plan")
    if plan is None:
        # random places spread equal rows too; they are drawn once, since later runs read what is staged
        df.withColumn(STEP_COL, F.floor(F.rand() * steps).cast("int")).write.mode("overwrite").partitionBy(STEP_COL).parquet(staged)
        spark.createDataFrame([(steps,)], "steps int").coalesce(1).write.mode("overwrite").parquet(f"{path}/_plan")
    else:
        steps = plan.first()[0]
    marks = read_if_present(spark, f"{STEP_COL} int", done_path)
    done = set() if marks is None else {r[0] for r in marks.distinct().collect()}
    for step in [s for s in range(steps) if s not in done][:stop_after]:
        rows = read_if_present(spark, df.schema, f"{staged}/{STEP_COL}={step}")
        if rows is not None:
            files = -(-rows.count() // rows_per_file)
            rows.repartition(files).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
                f"{path}/data/{STEP_COL}={step}")
        spark.createDataFrame([(step,)], f"{STEP_COL} int").coalesce(1).write.mode("append").parquet(done_path)
        done.add(step)
    back = read_if_present(spark, df.schema, f"{path}/data/*") if len(done) == steps else None
    return spark.createDataFrame([], df.schema) if back is None else back
