"""Building training rows and scoring candidates from warehouse tables.

The stock log (``store_skus``) is the large, skewed input: one product can hold a
tenth of all rows and one store a few percent. Every plan here therefore reduces
the log to distinct (store_id, sku_code) pairs first. That aggregation combines
map-side before the shuffle, so a hot product or store costs one row per pair and
partition instead of one row per observation, and the later joins see no hot key
of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storetag.functions.exprs import blank_to_empty, is_blank, not_blank
from storetag.vocab import FLAG_COLUMNS, LABELS

STORE_COLUMNS = ["id", "name", "appcode", "channeltype_new", "category1_new", "state", "city"]
SKU_COLUMNS = ["brand_name", "series_name", "sku_name", "sku_code", "drink_label"]
EXTRACT_COLUMNS = STORE_COLUMNS + SKU_COLUMNS
CANDIDATE_COLUMNS = ["id", "name", "appcode", "category1_new", "state", "city", "predict_category", "drink_label"]
MULTI_SOURCE_PROVIDERS = ["高德", "腾讯", "百度"]


def stocked_pairs(store_skus: DataFrame) -> DataFrame:
    """Distinct (store_id, sku_code) pairs of the stock log."""
    return store_skus.select("store_id", "sku_code").distinct()


def labeled_skus(sku_labels: DataFrame) -> DataFrame:
    """SKU label rows usable for training: sku_name is not NULL ('' passes)."""
    return sku_labels.filter(F.col("sku_name").isNotNull()).select(
        "sku_code", "brand_name", "series_name", "sku_name", "drink_label"
    ).distinct()


def training_extract(store_skus: DataFrame, sku_labels: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct store x labeled-SKU rows: stocked pairs joined to labeled SKUs and stores.

    Both joins are inner equi-joins on exact strings, so unknown stores and SKUs drop.
    """
    pairs = stocked_pairs(store_skus)
    skus = labeled_skus(sku_labels)
    # store ids are unique, so the joins already yield distinct rows: no final DISTINCT
    st = stores.select(*STORE_COLUMNS).withColumnRenamed("id", "store_id")
    joined = pairs.join(skus, "sku_code", "inner").join(st, "store_id", "inner")
    return joined.select(F.col("store_id").alias("id"), *STORE_COLUMNS[1:], *SKU_COLUMNS)


def flag_columns(labels_col: str = "drink_label", labels: list[str] = LABELS, flags: list[str] = FLAG_COLUMNS):
    """One 0/1 column per vocabulary label: 1 when the label array holds exactly that value."""
    return [F.coalesce(F.array_contains(F.col(labels_col), F.lit(v)), F.lit(False)).cast("int").alias(f)
            for v, f in zip(labels, flags)]


def label_set(c: str = "drink_label"):
    """Sorted array of the distinct non-empty labels of a group, kept verbatim."""
    return F.array_sort(F.collect_set(F.when(not_blank(c), F.col(c))))


def training_table(extract: DataFrame, stages: Observation | None = None) -> DataFrame:
    """Collapse the extract to one multi-hot label row per (id, name, appcode, storetype).

    NULL text becomes ''; rows whose storetype is '' are dropped; drink_label is the
    sorted set of distinct non-empty labels and may be empty. ``stages``, if given, holds the
    counts of ``stage_counts`` once the table has been written.
    """
    base = extract.select(
        *[blank_to_empty(c).alias(c) for c in ("id", "name", "appcode")],
        blank_to_empty("category1_new").alias("storetype"),
        blank_to_empty("drink_label").alias("drink_label"),
    )
    keys = ["id", "name", "appcode", "storetype"]
    if stages is None:
        grouped = base.filter(F.col("storetype") != "").groupBy(*keys).agg(label_set().alias("drink_label"))
    else:
        groups = base.groupBy(*keys).agg(
            label_set().alias("drink_label"), F.count(F.lit(1)).alias("_rows"), F.max((F.col("drink_label") == "").cast("int")).alias("_blank"))
        grouped = groups.observe(
            stages, F.coalesce(F.sum("_rows"), F.lit(0)).alias("extract"),
            F.coalesce(F.sum(F.size("drink_label") + F.col("_blank")), F.lit(0)).alias("distinct"),
            F.count(F.lit(1)).alias("grouped"), F.count_if(F.col("storetype") != "").alias("kept"),
        ).filter(F.col("storetype") != "")
    flags = flag_columns()
    return grouped.select(
        "id", "name", "appcode", "storetype", "drink_label", *flags,
        F.array(*[F.coalesce(F.array_contains("drink_label", F.lit(v)), F.lit(False)).cast("int") for v in LABELS])
        .alias("labels_token"),
    )


def stage_counts(extract: DataFrame) -> DataFrame:
    """Row counts of each stage of training_table, computed in one aggregation pass.

    extract: rows of the extract; distinct: distinct (id, name, appcode, category1_new,
    drink_label) after NULL becomes ''; grouped: distinct (id, name, appcode,
    category1_new); kept: those groups whose category1_new is not ''.
    """
    keys4 = [blank_to_empty(c).alias(c) for c in ("id", "name", "appcode", "category1_new")]
    d5 = extract.groupBy(*keys4, blank_to_empty("drink_label").alias("drink_label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    d4 = d5.groupBy("id", "name", "appcode", "category1_new").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d")
    )
    totals = d4.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("extract"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distinct"),
        F.count(F.lit(1)).cast("long").alias("grouped"),
        F.count_if(F.col("category1_new") != "").cast("long").alias("kept"),
    )
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows"))
                            for s in ("extract", "distinct", "grouped", "kept")])).alias("s")
    ).select("s.stage", "s.rows")


def multi_source(appcode: str = "appcode", providers: list[str] = MULTI_SOURCE_PROVIDERS):
    """appcode lists several sources (has a comma) and names one of ``providers`` as a substring."""
    c = F.col(appcode)
    any_provider = F.lit(False)
    for p in providers:
        any_provider = any_provider | c.contains(p)
    return c.isNotNull() & c.contains(",") & any_provider


def known_labels(store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Distinct (store_id, drink_label) of stocked, labeled SKUs."""
    skus = sku_labels.filter(F.col("sku_name").isNotNull()).select("sku_code", "drink_label").distinct()
    return stocked_pairs(store_skus).join(skus, "sku_code", "inner").select("store_id", "drink_label").distinct()


def candidate_extract(
    stores: DataFrame, store_categories: DataFrame, store_skus: DataFrame, sku_labels: DataFrame
) -> DataFrame:
    """Multi-source stores with any earlier predicted category and any known SKU labels.

    One row per matching category row (or one with NULL predict_category), times one
    row per known label (or one with NULL drink_label).
    """
    cand = stores.filter(multi_source()).select("id", "name", "appcode", "category1_new", "state", "city")
    cats = store_categories.select(F.col("store_id").alias("id"), "predict_category")
    known = known_labels(store_skus, sku_labels).withColumnRenamed("store_id", "id")
    return cand.join(cats, "id", "left").join(known, "id", "left").select(*CANDIDATE_COLUMNS)


def fallback_category(category: str = "category1_new", other: str = "predict_category"):
    """The category, or ``other`` where the category is blank."""
    return F.when(is_blank(category), F.col(other)).otherwise(F.col(category))


def candidate_table(extract: DataFrame, use_fallback: bool = False) -> DataFrame:
    """One row per distinct (id, name, appcode, storetype, drink_label) with NULL read as ''.

    storetype is category1_new; with ``use_fallback`` a '' storetype takes predict_category.
    """
    base = extract.select(
        *[blank_to_empty(c).alias(c) for c in ("id", "name", "appcode", "category1_new", "predict_category",
                                                "drink_label")]
    )
    storetype = (
        F.when(F.col("category1_new") == "", F.col("predict_category")).otherwise(F.col("category1_new"))
        if use_fallback else F.col("category1_new")
    )
    return base.select("id", "name", "appcode", storetype.alias("storetype"), "drink_label").distinct()


def candidate_known_flags(table: DataFrame) -> DataFrame:
    """Per candidate id, the sorted set of known non-empty labels and the nine flags."""
    g = table.groupBy("id").agg(label_set().alias("known"))
    return g.select("id", "known", (F.size("known") > 0).alias("has_known"), *flag_columns("known"))


def latest_predicted_category(store_categories: DataFrame) -> DataFrame:
    """Per store, the non-blank predict_category with the latest labeled_at (ties: smallest category)."""
    rows = store_categories.filter(not_blank("predict_category"))
    key = F.struct((-F.unix_micros("labeled_at")).alias("t"), F.col("predict_category").alias("c"))
    return rows.groupBy("store_id").agg(F.min_by("predict_category", key).alias("predicted"))


def fill_missing_category(stores: DataFrame, store_categories: DataFrame) -> DataFrame:
    """Give stores with a blank category the latest category an earlier model predicted."""
    latest = latest_predicted_category(store_categories).withColumnRenamed("store_id", "id")
    j = stores.select("id", "category1_new").join(latest, "id", "left")
    blank = is_blank("category1_new")
    return j.select(
        "id", "category1_new",
        F.when(blank, F.col("predicted")).otherwise(F.col("category1_new")).alias("storetype"),
        (blank & F.col("predicted").isNotNull()).alias("filled"),
    )


def stock_orphans(store_skus: DataFrame, stores: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Stock log rows whose store or SKU is unknown, one row per log_id.

    The check runs on the distinct pairs of store and SKU, which are far fewer than the log's rows; only
    the few orphan pairs are then matched back to the log, and only the matching rows are deduplicated.
    A NULL id or code matches nothing, so it is unknown.
    """
    known_stores = stores.select(F.col("id").alias("store_id"), F.lit(False).alias("unknown_store")).distinct()
    known_skus = sku_labels.select("sku_code", F.lit(False).alias("unknown_sku")).distinct()
    pairs = stocked_pairs(store_skus).join(known_stores, "store_id", "left").join(known_skus, "sku_code", "left")
    orphans = pairs.select(
        F.col("store_id").alias("_store"), F.col("sku_code").alias("_sku"),
        F.coalesce("unknown_store", F.lit(True)).alias("unknown_store"), F.coalesce("unknown_sku", F.lit(True)).alias("unknown_sku"),
    ).filter(F.col("unknown_store") | F.col("unknown_sku"))
    same = F.col("store_id").eqNullSafe(F.col("_store")) & F.col("sku_code").eqNullSafe(F.col("_sku"))
    out = store_skus.join(orphans, same).select(
        "log_id", "store_id", "sku_code", "seen_at", "loaded_at", "unknown_store", "unknown_sku")
    return out.dropDuplicates(["log_id"])


def sku_label_conflicts(sku_labels: DataFrame) -> DataFrame:
    """SKUs (with non-NULL name) carrying two or more distinct non-empty labels."""
    g = sku_labels.filter(F.col("sku_name").isNotNull()).groupBy("sku_code").agg(label_set().alias("labels"))
    return g.filter(F.size("labels") >= 2).select("sku_code", "labels", F.size("labels").cast("int").alias("n_labels"))


def preview(df: DataFrame, key: str = "id", n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key; a distributed top-k, not a sort of the table."""
    return df.orderBy(F.col(key).asc()).limit(n)


def find_name_pattern(stores: DataFrame, pattern: str = "茶|咖啡", storetype: str = "奶茶店") -> DataFrame:
    """Stores of one exact store type whose name matches a regular expression."""
    return stores.filter(
        (F.col("category1_new") == F.lit(storetype)) & F.col("name").isNotNull() & F.col("name").rlike(pattern)
    ).select("id", "name", "category1_new")
