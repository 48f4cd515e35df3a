"""Words that tell groups of stores apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.functions.ranking import global_rank


def _n_log_n(n: Column) -> Column:
    return F.when(n > 0, n * F.log(n)).otherwise(0.0)


def type_keywords(stores: DataFrame, least: int = 10, most_share: float = 0.75, dropped: float = 0.2) -> DataFrame:
    """Words ranked by how much their presence says about the store type, for the information they carry.

    ``stores`` has ``storetype`` and ``words`` (distinct per store, at least one). Words that fewer than ``least``
    stores or more than ``most_share`` of them have are left out, and so is the ``dropped`` share of the others with
    the lowest gain ratio. Returns ``word``, ``stores`` and ``gain_ratio``.
    """
    types = stores.groupBy("storetype").agg(F.count("*").alias("of_type"))
    n, of_types = types.agg(F.sum("of_type"), F.sum(_n_log_n(F.col("of_type")))).first()
    if not n:
        return stores.sparkSession.createDataFrame([], "word string, stores long, gain_ratio double")
    pairs = stores.select("storetype", F.explode("words").alias("word")).groupBy("word", "storetype").agg(F.count("*").alias("both"))
    # types without the word count fully among the stores that lack it, so only the others are looked at
    words = pairs.join(types, "storetype").groupBy("word").agg(
        F.sum("both").alias("stores"),
        F.sum(_n_log_n(F.col("both"))).alias("with"),
        F.sum(_n_log_n(F.col("of_type")) - _n_log_n(F.col("of_type") - F.col("both"))).alias("less"),
    ).filter((F.col("stores") >= least) & (F.col("stores") / n <= most_share))
    split = _n_log_n(F.lit(n)) - _n_log_n(F.col("stores")) - _n_log_n(n - F.col("stores"))
    gain = split - of_types + F.col("with") + of_types - F.col("less")
    rated = words.select("word", "stores", (gain / split).alias("gain_ratio"))
    ranked = global_rank(rated, [F.round("gain_ratio", 9), F.col("word")], rank_col="_r", size_col="_m")
    return ranked.filter(F.col("_r") >= F.floor(F.col("_m") * dropped)).select("word", "stores", "gain_ratio")
