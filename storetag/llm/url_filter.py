"""URL filtering with exact set membership and no joins.

A Bloom filter cascade encodes a set of listed keys exactly, provided that every key it will
ever be asked about is known when it is built. The first level holds the listed keys; the second
holds the corpus keys that the first level passes by mistake; the third holds the listed keys
that the second passes by mistake; and so on until no mistake is left. The first level that
rejects a key decides: an odd level means "not listed", an even one "listed".

Levels are built with ordinary aggregations and tested with built-in expressions inside the scan,
so judging a page needs neither a join nor Python code.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import free_name, saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything after the first "://": the host, then the path up to "?" or "#".
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` holds its bits, 64 to a number."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")  # folded into one constant
        found = F.lit(True)
        for position in _positions(key, len(self.words) * 64, self.hashes, self.seed):
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            found = found & (F.getbit(word, (position % 64).cast("int")) == 1)
        return found


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def lists(self, key: Column) -> Column:
        """True when ``key`` is listed; exact for every key of the universe it was built over."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            verdict = F.when(self.levels[i].passes(key), verdict).otherwise(F.lit(i % 2 == 1))
        return verdict


def _encode(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    hashes = max(1, round(-math.log2(error)))
    n_words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    rows = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), n_words * 64, hashes, seed))).alias("p"))
        .groupBy(F.shiftright("p", 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("bits"))
        .collect()
    )
    words = dict(rows)
    return Level(tuple(words.get(i, 0) for i in range(n_words)), hashes, seed)


def build_cascade(universe: DataFrame, listed: Column) -> Cascade:
    """Encode the rows of ``universe`` (distinct ``key``) for which ``listed`` holds.

    The filter takes a few bytes per listed key, whatever the size of the corpus, and is the only
    thing that passes through the driver.
    """
    inside, outside = universe.where(listed), universe.where(~listed)
    n_in, n_out = inside.count(), outside.count()
    levels: list[Level] = []
    while n_in:
        error = min(0.5, max(n_in / max(n_out, 1) * 0.7, 2.0**-20)) if not levels else 0.5
        level = _encode(inside, n_in, error, len(levels))
        levels.append(level)
        # what this level passes by mistake is what the next one has to hold
        inside, outside = outside.where(level.passes(F.col("key"))), inside
        n_in, n_out = inside.count(), n_in
    return Cascade(tuple(levels))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is NULL or has no ``://``."""
    host = F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """The keys that could list a page: the last n labels of its host and m characters of its path."""
    return F.array_distinct(F.array(*[
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars)) for labels, chars in shapes
    ]))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    blocked_sites: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every page by its URL: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are ("allow" or "block", "host/path") pairs. A rule fits its host and all subdomains
    when the page's path starts with the rule's path; the longest fitting rule gives the verdict. Pages
    without a rule are blocked when their host or a parent domain is one of ``blocked_sites``, else
    allowed. A NULL URL or one without ``://`` has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged each on their own; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias(free_name(pages, "host")), path.alias(free_name(pages, "path")))
    parts = parts.toDF(id_col, "host", "path")
    split = [(rule.partition("/")[0], "/" + rule.partition("/")[2]) for _, rule in rules]
    rule_shapes = sorted({(h.count(".") + 1, len(p)) for h, p in split})
    site_shapes = sorted({(s.count(".") + 1, 0) for s in blocked_sites})
    listed = [(kind, rule) for kind, rule in rules] + [("site", s) for s in blocked_sites]
    if not listed:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    corpus = parts.select(F.explode(_keys(F.col("host"), F.col("path"), rule_shapes + site_shapes)).alias("key"))
    universe = saved(
        corpus.select("key", F.lit(None).cast("string").alias("kind"))
        .unionByName(spark.createDataFrame([(key, kind) for kind, key in listed], "key string, kind string"))
        .groupBy("key")
        .agg(F.max("kind").alias("kind")),
        "url-keys",
    )
    member = {
        kind: build_cascade(universe, F.coalesce(F.col("kind") == kind, F.lit(False)))
        for kind in ("allow", "block", "site")
    }

    def longest(kind: str) -> Column:
        if not rule_shapes:
            return F.lit(None).cast("string")
        fits = F.filter(_keys(F.col("host"), F.col("path"), rule_shapes), member[kind].lists)
        return F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))

    judged = parts.withColumns({"_allow": longest("allow"), "_block": longest("block")}) if rule_shapes else parts
    by_site = F.lit("allow")
    if site_shapes:
        on_list = F.exists(_keys(F.col("host"), F.lit(""), site_shapes), member["site"].lists)
        by_site = F.when(on_list, "block").otherwise("allow")
    if not rule_shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": by_site})
    best = F.greatest("_allow", "_block")
    verdict = F.when(best.isNull(), by_site).when(best == F.col("_allow"), "allow").otherwise("block")
    return judged.select(id_col, "host", "path", best["rule"].alias("rule"), verdict.alias("verdict"))
