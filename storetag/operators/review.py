"""Comparisons between published labels, fresh votes and earlier runs, for people who review them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetag.functions.exprs import not_blank, threshold, usable
from storetag.functions.ranking import global_rank
from storetag.operators.ensemble import DEFAULT_STACK_MODELS, unique_labeled, unique_model_rows
from storetag.vocab import FLAG_COLUMNS, LABELS, PRED_COLUMNS, SCORE_COLUMNS


def store_type_drift(stores: DataFrame, categories: DataFrame) -> DataFrame:
    """Each store's type beside its latest non-blank prediction, and whether they differ (NULL if either is missing)."""
    latest = categories.filter(not_blank("predict_category")).groupBy(F.col("store_id").alias("id")).agg(
        F.max_by("predict_category", "labeled_at").alias("predicted_type"), F.max("labeled_at").alias("predicted_at"))
    changed = F.when(not_blank("storetype"), F.col("storetype") != F.col("predicted_type"))
    return stores.select("id", F.col("category1_new").alias("storetype")).join(latest, "id", "left").select(
        "id", "storetype", "predicted_type", "predicted_at", changed.alias("changed"))


def latest_run(published: DataFrame) -> DataFrame:
    """The rows of the last publication run, copies once."""
    last = published.agg(F.max("published_at")).first()[0]
    return published.filter(F.col("published_at") == F.lit(last)).dropDuplicates(["id"])


def label_drift(votes: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per store and label of either run with both flags; ``disagrees`` is NULL unless both are known."""
    old = previous.select("id", F.struct(*PRED_COLUMNS).alias("_old"))
    new = votes.select("id", F.struct(*PRED_COLUMNS).alias("_new"))
    cells = F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col("_old")[c].alias("previous"),
                 F.col("_new")[c].alias("current")) for i, c in enumerate(PRED_COLUMNS)]))
    return old.join(new, "id", "full").select("id", cells).withColumn("disagrees", F.col("previous") != F.col("current"))


def label_history(published: DataFrame) -> DataFrame:
    """Periods per store in which its nine flags stayed the same; ``valid_to`` is NULL for the last one."""
    by_time = Window.partitionBy("id").orderBy("published_at")
    flags = F.struct(*PRED_COLUMNS)
    runs = published.dropDuplicates(["id", "published_at"]).select(
        "id", "published_at", flags.alias("_flags"), (~F.lag(flags).over(by_time).eqNullSafe(flags)).alias("_new"))
    periods = runs.withColumn("_period", F.count_if("_new").over(by_time)).groupBy("id", "_period").agg(
        F.min("published_at").alias("valid_from"), F.count(F.lit(1)).alias("runs"), F.first("_flags").alias("_flags"))
    after = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select("id", "valid_from", after.alias("valid_to"), "runs", "_flags.*")


def labeling_queue(scores: DataFrame, labeled: DataFrame, models: Sequence[str] = DEFAULT_STACK_MODELS) -> DataFrame:
    """Stores without hand labels, those with the most labels that the models disagree on first."""
    flags = {c: F.when(usable(c), threshold(c)) for c in SCORE_COLUMNS}
    disputed = sum((F.coalesce((F.max(f) != F.min(f)).cast("int"), F.lit(0)) for f in flags.values()), F.lit(0))
    preference = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model"))
    rows = unique_model_rows(scores, models).join(labeled.select("id"), "id", "left_anti").groupBy("id").agg(
        F.min_by(F.struct("name", "storetype"), preference).alias("_a"), F.count(F.lit(1)).cast("int").alias("models"),
        disputed.alias("disputed"))
    ranked = global_rank(rows, [F.desc("disputed"), F.asc("id")], rank_col="_r")
    return ranked.select((F.col("_r") + 1).alias("position"), "id", "_a.name", "_a.storetype", "models", "disputed")


def _positions(sku_labels: DataFrame) -> DataFrame:
    """``sku_code`` and ``position`` of each vocabulary label that a named product has."""
    place = F.array_position(F.array(*[F.lit(v) for v in LABELS]), F.col("drink_label")).cast("int") - 1
    return sku_labels.filter(F.col("sku_name").isNotNull() & F.col("drink_label").isin(LABELS)).select(
        "sku_code", place.alias("position")).distinct()


def contradicted_labels(labeled: DataFrame, store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Hand labels of 0 in stores that were seen to stock a product with that label.

    Returns one row per store and label with the number of such products and of their observations, and the time of
    the latest one. The log is reduced to the hand-labeled stores, then to pairs of store and product, before it
    meets the labels.
    """
    zeros = unique_labeled(labeled).select("id", F.posexplode(F.array(*[F.struct(F.lit(f).alias("label"), F.col(f).alias("flag"))
                                                                       for f in FLAG_COLUMNS])).alias("position", "_c"))
    zeros = zeros.filter("_c.flag = 0").select("id", "position", "_c.label")
    log = store_skus.select(F.col("store_id").alias("id"), "sku_code", "log_id", "seen_at").join(zeros.select("id").distinct(), "id", "left_semi")
    stocked = log.distinct().groupBy("id", "sku_code").agg(F.count("*").alias("times"), F.max("seen_at").alias("seen_at"))
    evidence = stocked.join(_positions(sku_labels), "sku_code").groupBy("id", "position").agg(
        F.count("*").alias("products"), F.sum("times").alias("observations"), F.max("seen_at").alias("last_seen"))
    return zeros.join(evidence, ["id", "position"]).select("id", "position", "label", "products", "observations", "last_seen")


def label_coverage(published: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores that sell each drink category, per publication run and area: all stores, a state, or a city in its state.

    Stores missing from the master are left out; NULL states and cities are areas of their own. Cities are counted
    from the stores, states and totals from the cities.
    """
    placed = published.dropDuplicates(["id", "published_at"]).join(stores.select("id", "state", "city"), "id")
    counts = [f(F.col(c).isin(*values)).alias(f"{name}{i}") for i, c in enumerate(PRED_COLUMNS)
              for f, name, values in ((F.count_if, "n", (0, 1)), (F.count_if, "p", (1,)))]
    cities = placed.groupBy("published_at", "state", "city").agg(*counts)
    none = F.lit(None).cast("string")
    levels = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), state.alias("in_state"), city.alias("in_city")) for level, state, city in (
        ("all", none, none), ("state", F.col("state"), none), ("city", F.col("state"), F.col("city")))]))
    sums = [c for i in range(len(PRED_COLUMNS)) for c in (f"n{i}", f"p{i}")]
    areas = cities.select("published_at", levels, *sums).groupBy("published_at", "level", "in_state", "in_city").agg(
        *[F.sum(c).alias(c) for c in sums])
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), F.col(f"n{i}").alias("stores"),
                                        F.col(f"p{i}").alias("positives")) for i, c in enumerate(PRED_COLUMNS)]))
    return areas.select("published_at", "level", F.col("in_state").alias("state"), F.col("in_city").alias("city"), cells).withColumn(
        "share", F.when(F.col("stores") > 0, F.col("positives") / F.col("stores")))


def backtest(published: DataFrame, store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Whether labels predicted by each publication run came true later, against labels it didn't predict.

    A store is open for a label if no stock with that label was recorded up to the run, and confirmed if some was
    recorded later. So only the first record of each store and label matters. ``lift`` is the confirmed share of the
    predicted labels over that of the others, NULL if a divisor is 0.
    """
    first = store_skus.groupBy("store_id", "sku_code").agg(F.min("loaded_at").alias("at")).join(_positions(sku_labels), "sku_code")
    firsts = first.groupBy(F.col("store_id").alias("id")).agg(
        *[F.min(F.when(F.col("position") == i, F.col("at"))).alias(f"at{i}") for i in range(len(LABELS))])
    runs = published.dropDuplicates(["id", "published_at"]).join(firsts, "id", "left")
    counts, cells = [], []
    for i, c in enumerate(PRED_COLUMNS):
        later = F.coalesce(F.col(f"at{i}") > F.col("published_at"), F.lit(False))
        free = F.col(f"at{i}").isNull() | later
        names = [f"_{k}{i}" for k in ("predicted", "predicted_confirmed", "others", "others_confirmed")]
        counts += [F.count_if((F.col(c) == flag) & which).alias(n) for n, (flag, which) in
                   zip(names, ((1, free), (1, later), (0, free), (0, later)))]
        n, hits, rest, other_hits = map(F.col, names)
        lift = F.when((n > 0) & (rest > 0) & (other_hits > 0), (hits / n) / (other_hits / rest))
        cells.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("label"), n.alias("predicted"), hits.alias("predicted_confirmed"),
                              rest.alias("others"), other_hits.alias("others_confirmed"), lift.alias("lift")))
    return runs.groupBy("published_at").agg(*counts).select("published_at", F.inline(F.array(*cells)))
