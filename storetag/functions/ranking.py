"""Exact ranks and order statistics without funnelling data through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single task.
These helpers instead range-partition the rows on the sort key (Spark samples the
key to pick balanced bounds, so one hot group is spread over several tasks), number
the rows inside each partition, and add per-partition offsets from a small table of
partition counts. The numbered rows are checkpointed to the shared checkpoint folder
so the numbering is computed once and stays stable if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetag.session import checkpointed, shared_dir

_PID = "_rank_pid"
_MID = "_rank_mid"
_LOCAL = "_rank_local"


def _as_sort(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``rank_col`` within each group of ``group_cols`` following ``order``.

    ``order`` should make the order total (end it with a key) for a result that does
    not depend on partitioning. ``size_col``, if given, receives the group's row count.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in group_cols] + [_as_sort(c) for c in order]
    numbered = (
        df.repartitionByRange(n_parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PID, F.spark_partition_id().cast("long"))
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID), 33))
        .drop(_MID)
        .checkpoint(eager=True)
    )
    keys = [_PID, *group_cols]
    counts = numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rank_n"), F.min(_LOCAL).alias("_rank_first")
    )
    w = Window.partitionBy(*group_cols).orderBy(_PID)
    offsets = counts.withColumn(
        "_rank_offset",
        F.coalesce(F.sum("_rank_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_rank_size", F.sum("_rank_n").over(Window.partitionBy(*group_cols)))
    if not group_cols:
        # one row per partition: a size bounded by the partition count
        offsets = F.broadcast(offsets)
    out = numbered.join(offsets, keys, "inner").withColumn(
        rank_col, F.col("_rank_offset") + F.col(_LOCAL) - F.col("_rank_first")
    )
    if size_col:
        out = out.withColumn(size_col, F.col("_rank_size"))
    return out.drop(_PID, _LOCAL, "_rank_n", "_rank_first", "_rank_offset", "_rank_size")


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]) -> DataFrame:
    """``df`` with ``<column>_upto`` and ``<column>_all`` for each of ``sum_cols``: its sum over the group's rows up
    to this one, by ascending ``order_col``, and over the whole group.

    A group holds each value of ``order_col`` once. Rows are range-partitioned, summed up inside their partition
    and shifted by the sums of the partitions before it, so a large group is spread over tasks.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n_parts, *group_cols, order_col).withColumn(_PID, F.spark_partition_id()))
    keys, group = [*group_cols, _PID], Window.partitionBy(*group_cols)
    parts = ranged.groupBy(*keys).agg(*[F.sum(c).alias(f"_{c}_part") for c in sum_cols]).select(
        *keys, *[(F.sum(f"_{c}_part").over(group.orderBy(_PID)) - F.col(f"_{c}_part")).alias(f"_{c}_before") for c in sum_cols],
        *[F.sum(f"_{c}_part").over(group).alias(f"{c}_all") for c in sum_cols])
    inside = Window.partitionBy(*keys).orderBy(order_col)
    return ranged.join(parts, keys).select(
        *df.columns, *[(F.col(f"_{c}_before") + F.sum(c).over(inside)).alias(f"{c}_upto") for c in sum_cols],
        *[f"{c}_all" for c in sum_cols])


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group: the mean of the two middle values for
    an even count. Rows with a NULL value are ignored; groups without values are absent.

    Equal values are counted first, so a value that most rows share is one row from then on."""
    counted = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    summed = running_sums(counted, group_cols, value_col, ["_n"])
    at_low, at_high = (F.min(F.when(F.col("_n_upto") > F.floor(at / 2), F.col(value_col)))
                       for at in (F.col("_n_all") - 1, F.col("_n_all")))
    return summed.groupBy(*group_cols).agg(((at_low + at_high) / 2).alias(out_col))
