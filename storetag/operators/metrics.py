"""Quality of 0/1 predictions and scores against hand labels.

All metrics are whole-table aggregates: one ``groupBy`` of counts per group (model,
store type, ...), combined map-side, followed by column arithmetic. Nothing is
averaged over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.functions.exprs import is_binary_flag, threshold, usable
from storetag.functions.ranking import running_sums
from storetag.session import checkpointed
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS


def _ratio(num: Column, den: Column, zero=None) -> Column:
    r = F.when(den != 0, num / den)
    return r if zero is None else F.coalesce(r, F.lit(zero))


def _f1(p: Column, r: Column, zero=None) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r, zero)


def binary_metrics(pairs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS,
                   flags: Sequence[str] = FLAG_COLUMNS, group: str = "model") -> DataFrame:
    """TP, TN, FP, FN per group and label, with accuracy, precision, recall and F1.

    Cells whose flag is not 0 or 1 are skipped; a zero denominator gives NULL.
    """
    aggs = []
    for c, f in zip(columns, flags):
        p, y, ok = threshold(c), F.col(f), is_binary_flag(f)
        aggs += [F.count_if(ok & (p == 1) & (y == 1)).alias(f"tp_{f}"), F.count_if(ok & (p == 0) & (y == 0)).alias(f"tn_{f}"),
                 F.count_if(ok & (p == 1) & (y == 0)).alias(f"fp_{f}"), F.count_if(ok & (p == 0) & (y == 1)).alias(f"fn_{f}")]
    g = pairs.groupBy(group).agg(*aggs)
    cells = []
    for f in flags:
        tp, tn, fp, fn = (F.col(f"{k}_{f}").cast("long") for k in ("tp", "tn", "fp", "fn"))
        prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        cells.append(F.struct(F.lit(f).alias("label"), tp.alias("tp"), tn.alias("tn"), fp.alias("fp"), fn.alias("fn"),
                              _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), prec.alias("precision"),
                              rec.alias("recall"), _f1(prec, rec).alias("f1")))
    return g.select(group, F.explode(F.array(*cells)).alias("_u")).select(group, "_u.*")


def all_binary(flags: Sequence[str]) -> Column:
    ok = F.lit(True)
    for f in flags:
        ok = ok & is_binary_flag(f)
    return ok


def multilabel_metrics(pairs: DataFrame, preds: Sequence[Column], flags: Sequence[str] = FLAG_COLUMNS,
                       group: Sequence[str] = ("model",)) -> DataFrame:
    """Per-cell accuracy and support-weighted precision, recall and F1 per group.

    ``preds`` are 0/1 prediction expressions aligned with ``flags``. Only rows whose
    flags are all 0 or 1 count; per-label zero denominators give 0, and the weighted
    averages are 0 when no label has support.
    """
    rows = pairs.filter(all_binary(flags))
    g_aggs = [F.sum("_correct").alias("_correct_sum")]
    cells = rows.select(*group, *[p.alias(f"_p{j}") for j, p in enumerate(preds)], *flags)
    for j, f in enumerate(flags):
        p, y = F.col(f"_p{j}"), F.col(f)
        g_aggs += [F.count_if((p == 1) & (y == 1)).alias(f"_tp{j}"), F.count_if((p == 1) & (y == 0)).alias(f"_fp{j}"),
                   F.count_if((p == 0) & (y == 1)).alias(f"_fn{j}")]
    correct = sum((F.when(F.col(f"_p{j}") == F.col(f), 1).otherwise(0) for j, f in enumerate(flags)), F.lit(0))
    g = cells.withColumn("_correct", correct).groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), *g_aggs)
    n = len(flags)
    support = [F.col(f"_tp{j}") + F.col(f"_fn{j}") for j in range(n)]
    prec = [_ratio(F.col(f"_tp{j}"), F.col(f"_tp{j}") + F.col(f"_fp{j}"), 0.0) for j in range(n)]
    rec = [_ratio(F.col(f"_tp{j}"), support[j], 0.0) for j in range(n)]
    f1 = [_f1(prec[j], rec[j], 0.0) for j in range(n)]
    total = sum(support, F.lit(0))

    def weighted(ms):
        return _ratio(sum((support[j] * ms[j] for j in range(n)), F.lit(0.0)), total, 0.0)

    return g.select(*group, F.col("rows").cast("long").alias("rows"),
                    (F.col("_correct_sum") / (F.col("rows") * F.lit(n))).alias("accuracy"),
                    weighted(prec).alias("weighted_precision"), weighted(rec).alias("weighted_recall"),
                    weighted(f1).alias("weighted_f1"))


def model_multilabel_metrics(pairs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS,
                             flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    return multilabel_metrics(pairs, [threshold(c) for c in columns], flags, ("model",))


def accuracy_by(pairs: DataFrame, group: Sequence[str], preds: Sequence[Column],
                flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Rows and per-cell accuracy per group, over rows whose flags are all 0 or 1."""
    rows = pairs.filter(all_binary(flags))
    correct = sum((F.when(p == F.col(f), 1).otherwise(0) for p, f in zip(preds, flags)), F.lit(0))
    g = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.sum(correct).alias("_c"))
    return g.select(*group, F.col("rows").cast("long"), (F.col("_c") / (F.col("rows") * F.lit(len(flags)))).alias("accuracy"))


def cell_log_loss(p: Column, y: Column, w: Column) -> Column:
    """-w (y ln p + (1 - y) ln(1 - p)), +Infinity for a confident miss."""
    inf = F.lit(float("inf"))
    pos = F.when(p == 0, inf).otherwise(-F.ln(p))
    neg = F.when(p == 1, inf).otherwise(-F.ln(F.lit(1.0) - p))
    return w * F.when(y == 1, pos).otherwise(neg)


def weighted_log_loss(pairs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS, flags: Sequence[str] = FLAG_COLUMNS,
                      weights: Sequence[float] | None = None, group: str = "model") -> DataFrame:
    """Mean binary cross-entropy over cells with a 0/1 flag and a score in [0, 1]."""
    ws = weights or [1.0] * len(flags)
    cells_n, loss_sum = [], []
    for c, f, w in zip(columns, flags, ws):
        ok = is_binary_flag(f) & usable(c) & (F.col(c) >= 0) & (F.col(c) <= 1)
        cells_n.append(F.when(ok, 1).otherwise(0))
        loss_sum.append(F.when(ok, cell_log_loss(F.col(c), F.col(f), F.lit(float(w)))).otherwise(0.0))
    g = pairs.groupBy(group).agg(F.sum(sum(cells_n, F.lit(0))).alias("_n"), F.sum(sum(loss_sum, F.lit(0.0))).alias("_l"))
    return g.select(group, F.col("_n").cast("long").alias("cells"), F.when(F.col("_n") > 0, F.col("_l") / F.col("_n")).alias("loss"))


def recall_against_known(votes: DataFrame, known: DataFrame, preds: Sequence[str] = PRED_COLUMNS,
                         flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Per label: joined stores, stores known to stock it, and how many of those the vote finds."""
    j = votes.join(known.filter("has_known"), "id", "inner")
    aggs = [F.count(F.lit(1)).alias("_stores")]
    for k, (p, f) in enumerate(zip(preds, flags)):
        aggs += [F.count_if(F.col(f) == 1).alias(f"_k{k}"), F.count_if((F.col(f) == 1) & (F.col(p) == 1)).alias(f"_f{k}")]
    g = j.agg(*aggs)
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias("position"), F.lit(p).alias("label"),
                 F.col("_stores").cast("long").alias("stores"), F.col(f"_k{k}").cast("long").alias("known"),
                 F.col(f"_f{k}").cast("long").alias("found"),
                 F.when(F.col(f"_k{k}") > 0, F.col(f"_f{k}") / F.col(f"_k{k}")).alias("recall"))
        for k, p in enumerate(preds)
    ])).alias("_u")).select("_u.*")


def score_calibration(pairs: DataFrame, columns: Sequence[str] = SCORE_COLUMNS, flags: Sequence[str] = FLAG_COLUMNS,
                      bins: int = 10) -> DataFrame:
    """Reliability table: per model, label and score bin (0..bins-1, equal width on [0, 1]),
    the cells, their mean score and the share of them whose flag is 1.

    Cells count when the flag is 0 or 1 and the score is present (not NULL or NaN) and
    within [0, 1]; a score of exactly 1 falls in the top bin.
    """
    cells = pairs.select("model", F.explode(F.array(*[
        F.struct(F.lit(f).alias("label"), F.col(c).alias("score"), F.col(f).alias("flag"))
        for c, f in zip(columns, flags)])).alias("_c")).select("model", "_c.*")
    ok = is_binary_flag("flag") & usable("score") & (F.col("score") >= 0) & (F.col("score") <= 1)
    binned = cells.filter(ok).withColumn("bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int"))
    return binned.groupBy("model", "label", "bin").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("score").alias("mean_score"),
        F.avg(F.col("flag").cast("double")).alias("positive_rate"))


def tune_thresholds(pairs: DataFrame, split: DataFrame, columns: Sequence[str] = SCORE_COLUMNS,
                    flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """The score threshold with the best F1 per model and label, out of 0 and all scores of 'train' ids.

    A cell is predicted positive if its score is strictly above the threshold; NULL and NaN never are. The highest of
    equally good thresholds wins. F1 on 'holdout' ids, at that threshold and at 0.5, shows whether the choice holds up.
    Scores are counted before they are ranked, so all thresholds are judged in one pass.
    """
    cells = pairs.join(split, "id").select("model", "split", F.inline(F.array(*[
        F.struct(F.lit(f).alias("label"), F.when(usable(c), F.col(c)).alias("threshold"), F.col(f).alias("flag"))
        for c, f in zip(columns, flags)]))).filter(is_binary_flag("flag"))
    counts = checkpointed(cells.groupBy("model", "label", "split", "threshold").agg(
        F.count("*").alias("n"), F.sum("flag").alias("hits")))
    key = ["model", "label"]
    train, holdout = counts.filter("split = 'train'"), counts.filter("split = 'holdout'")
    positives = train.groupBy(*key).agg(F.sum("hits").alias("positives"))
    zero = positives.select(*key, F.lit(0.0).alias("threshold"), F.lit(0).alias("n"), F.lit(0).alias("hits"))
    ranked = running_sums(
        train.filter("threshold IS NOT NULL").select(*key, "threshold", "n", "hits").union(zero)
        .groupBy(*key, "threshold").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), key, "threshold", ["n", "hits"])

    def f1(hits: Column, predicted: Column, actual: Column) -> Column:
        return F.coalesce(_ratio(2 * hits, predicted + actual), F.lit(0.0))

    value = f1(F.col("hits_all") - F.col("hits_upto"), F.col("n_all") - F.col("n_upto"), F.col("positives"))
    best = ranked.join(positives, key).groupBy(*key).agg(F.max(F.struct(value.alias("train_f1"), "threshold")).alias("_b")).select(
        *key, "_b.threshold", "_b.train_f1")

    def held_out(at: Column) -> Column:
        above = F.coalesce(F.col("h.threshold") > at, F.lit(False))
        return f1(F.sum(F.when(above, F.col("hits")).otherwise(0)), F.sum(F.when(above, F.col("n")).otherwise(0)), F.sum("hits"))

    checked = holdout.alias("h").join(best.alias("b"), key).groupBy(*key).agg(
        held_out(F.col("b.threshold")).alias("holdout_f1"), held_out(F.lit(0.5)).alias("holdout_f1_half"))
    return best.join(checked, key, "left").select(*key, "threshold", "train_f1", "holdout_f1", "holdout_f1_half")
