"""Easy-data-augmentation of short texts: synonym replacement, synonym insertion and
random swaps, applied to every row of a table.

Each variant is computed per row with Spark's higher-order array functions
(``aggregate``, ``transform``, ``filter``), so augmentation is a narrow map with no
shuffle of its own. Every random draw is the seeded hash of (seed, id, variant, step,
purpose), so reruns and repartitioning give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.functions.exprs import seeded_uniform

SWAP_TRIES = 3
INSERT_TRIES = 10


def edits(words: Column, alpha: float) -> Column:
    """n = max(1, floor(alpha x number of words))."""
    return F.greatest(F.lit(1), F.floor(F.size(words) * F.lit(alpha)).cast("int"))


def _u(seed, key: Column, variant: Column, *parts) -> Column:
    return seeded_uniform(seed, key, variant, *[p if isinstance(p, Column) else F.lit(p) for p in parts])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; array lambdas otherwise re-evaluate
    a captured expression (such as a seeded hash) for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pick_index(u: Column, r: Column, ascending: bool) -> Column:
    """Index in 0..r-1 drawn with weights 1..r (``ascending``) or r..1, from a uniform ``u``.

    Uses the closed-form cumulative weights, so no nested loop is needed.
    """
    def pick(v):
        target, n = v["t"], v["r"]
        ks = F.sequence(F.lit(0), n - 1)
        if ascending:
            return F.size(F.filter(ks, lambda k: (k + 1) * (k + 2) / 2 <= target))
        return F.size(F.filter(ks, lambda k: (k + 1) * n - k * (k + 1) / 2 <= target))

    return _let(F.struct((u * r * (r + 1) / 2).alias("t"), r.alias("r")), pick)


def random_swap(words: Column, key: Column, variant: Column, seed: int = 2023, alpha: float = 0.1) -> Column:
    """Swap two positions n times; a swap whose positions coincide three draws running is skipped."""
    n = F.size(words)

    def step(acc, s):
        i = F.floor(_u(seed, key, variant, s, "swap_i") * n).cast("int")
        tries = [F.floor(_u(seed, key, variant, s, f"swap_j{t}") * n).cast("int") for t in range(1, SWAP_TRIES + 1)]
        j = F.coalesce(*[F.when(t != i, t) for t in tries])

        def swap(p):
            a, b = p["i"], p["j"]
            swapped = F.transform(acc, lambda w, k: F.when(k == a, F.element_at(acc, b + 1))
                                  .when(k == b, F.element_at(acc, a + 1)).otherwise(w))
            return F.when(b.isNull(), acc).otherwise(swapped)

        return _let(F.struct(i.alias("i"), j.alias("j")), swap)

    return F.when(n < 2, words).otherwise(F.aggregate(F.sequence(F.lit(1), edits(words, alpha)), words, step))


def synonym_replace(words: Column, syns: Column, key: Column, variant: Column, seed: int = 2023,
                    alpha: float = 0.1) -> Column:
    """Replace up to n distinct words that have synonyms, every occurrence, by one synonym each.

    ``syns`` holds, per position, the synonyms of that word, nearest first. Words are
    picked one at a time, weighted toward later positions on odd steps and earlier ones
    on even steps; a synonym of rank r out of q is drawn with weight q - r + 1.
    """
    cand = F.array_distinct(F.filter(F.arrays_zip(words.alias("w"), syns.alias("s")),
                                     lambda x: F.size(x["s"]) > 0))
    start = F.struct(F.array().cast("array<struct<w:string,s:array<string>>>").alias("chosen"), cand.alias("left"))

    def step(state, s):
        left = state["left"]
        r = F.size(left)
        u = _u(seed, key, variant, s, "pick")
        idx = F.when(s % 2 == 1, _pick_index(u, r, True)).otherwise(_pick_index(u, r, False))

        def take(p):
            nxt = F.struct(F.concat(state["chosen"], F.array(p)).alias("chosen"),
                           F.array_remove(left, p).alias("left"))
            return F.when(p.isNull(), state).otherwise(nxt)

        return _let(F.try_element_at(left, idx + 1), take)

    chosen = F.aggregate(F.sequence(F.lit(1), edits(words, alpha)), start, step)["chosen"]

    def synonym_for(c):
        pick = _pick_index(_u(seed, key, variant, c["w"], "synonym"), F.size(c["s"]), False)
        return F.element_at(c["s"], pick + 1)

    mapping = F.map_from_arrays(F.transform(chosen, lambda c: c["w"]), F.transform(chosen, synonym_for))
    return _let(mapping, lambda m: F.transform(words, lambda w: F.coalesce(F.try_element_at(m, w), w)))


def synonym_insert(words: Column, syns: Column, key: Column, variant: Column, seed: int = 2023,
                   alpha: float = 0.1) -> Column:
    """n times: try up to 10 random input words for one with synonyms and insert one of its
    synonyms before a random position of the current text."""
    n = F.size(words)

    def step(acc, s):
        tries = F.transform(F.sequence(F.lit(1), F.lit(INSERT_TRIES)),
                            lambda t: F.floor(_u(seed, key, variant, s, "word", t) * n).cast("int"))
        hits = F.filter(tries, lambda p: F.size(F.element_at(syns, p + 1)) > 0)
        p = F.try_element_at(hits, F.lit(1))
        options = F.try_element_at(syns, p + 1)

        def insert(v):
            syn = F.try_element_at(v["o"], _pick_index(_u(seed, key, variant, s, "synonym"), F.size(v["o"]), False) + 1)
            pos = F.floor(_u(seed, key, variant, s, "position") * (F.size(acc) + 1)).cast("int")
            return F.when(v["o"].isNull(), acc).otherwise(F.array_insert(acc, pos + 1, syn))

        return _let(F.struct(options.alias("o")), insert)

    return F.when(n == 0, words).otherwise(F.aggregate(F.sequence(F.lit(1), edits(words, alpha)), words, step))


def attach_synonyms(rows: DataFrame, synonyms: DataFrame, words: str = "words", key: str = "id") -> DataFrame:
    """Add ``syns``: per position of ``words``, the word's synonyms (nearest first, [] if none).

    Words are exploded, looked up in the synonym table (adaptive execution
    broadcasts it or splits very common words), and regrouped by row key with one shuffle.
    """
    syn = synonyms.select(F.col("word").alias("_w"), F.col("synonyms").alias("_s"))
    others = [c for c in rows.columns if c != key]
    ex = rows.select(key, F.struct(*others).alias("_row"), F.posexplode_outer(words).alias("_p", "_w"))
    j = ex.join(syn, "_w", "left")
    g = j.groupBy(key).agg(
        F.first("_row").alias("_row"),
        F.array_sort(F.collect_list(F.when(F.col("_p").isNotNull(), F.struct(
            F.col("_p"), F.coalesce(F.col("_s"), F.array().cast("array<string>")).alias("_s"))))).alias("_ps"))
    return g.select(key, "_row.*", F.transform("_ps", lambda x: x["_s"]).alias("syns"))


def augment(rows: DataFrame, num_aug: float = 9, seed: int = 2023, alpha_sr: float = 0.1, alpha_rs: float = 0.1,
            words: str = "words", key: str = "id", carry: Sequence[str] = ()) -> DataFrame:
    """Replacement and swap variants of each row plus the original.

    Each method makes floor(num_aug / 4) + 1 variants; they are shuffled by a seeded key,
    the first num_aug are kept (below 1, each survives with probability num_aug /
    variants), and the original is added as variant 0. Rows without words keep only
    the original. ``rows`` needs ``syns`` (see ``attach_synonyms``). A variant's place in
    the shuffle is the number of its row's variant keys below its own, so no shuffle
    or window is needed.
    """
    per_method = int(num_aug / 4) + 1
    total = 2 * per_method
    k, w = F.col(key), F.col(words)
    base = rows.filter(F.size(w) > 0).withColumn("_vid", F.explode(F.sequence(F.lit(1), F.lit(total))))
    vid = F.col("_vid")
    my_key = _u(seed, k, vid, "shuffle")
    all_keys = F.transform(F.sequence(F.lit(1), F.lit(total)), lambda x: _u(seed, k, x, "shuffle"))
    place = F.size(F.filter(all_keys, lambda o: (o < my_key)))
    if num_aug >= 1:
        keep = place < F.lit(int(num_aug))
    else:
        keep = _u(seed, k, vid, "keep") < F.lit(num_aug / total)
    kept = base.withColumn("_place", place).filter(keep)
    made = F.when(vid <= per_method, synonym_replace(w, F.col("syns"), k, vid, seed, alpha_sr)).otherwise(
        random_swap(w, k, vid, seed, alpha_rs))
    if num_aug >= 1:
        variant = F.col("_place") + 1
    else:
        variant = F.size(F.filter(F.sequence(F.lit(1), F.lit(total)), lambda x: (
            _u(seed, k, x, "keep") < F.lit(num_aug / total)) & (_u(seed, k, x, "shuffle") < my_key))) + 1
    aug = kept.select(key, variant.cast("int").alias("variant"), F.lit(False).alias("is_original"),
                      made.alias("words"), *carry)
    orig = rows.select(key, F.lit(0).alias("variant"), F.lit(True).alias("is_original"), w.alias("words"), *carry)
    return orig.unionByName(aug)
