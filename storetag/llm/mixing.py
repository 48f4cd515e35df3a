"""Mixing documents so that domains reach target shares of all tokens.

A classifier learned from labelled documents gives every document a probability for each domain. A
document's tokens count towards all domains in proportion. Each document then gets a rate (how often it
should appear) such that the expected tokens per domain match the targets. The rates solve a
least-squares problem with nonnegative rates, by projected gradient descent: each step is one distributed
sum over the corpus. Gradients are added up before they are projected, so a document's rate follows from its
probabilities and one number per domain, and nothing per document has to be stored between steps.

Only built-in expressions are used.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import free_name, saved

#: Labelled documents to learn from, in expectation.
SAMPLE_DOCS = 20_000
#: Information (in nats, over all documents that hold it) from which a feature is no coincidence. It doesn't grow with
#: the sample, so that what marks a domain in a small language counts too.
SIGNIFICANT = 10.0
#: How many times likelier a feature must be in one domain than in another.
TELLING = 10
#: How much a rate that differs from 1 counts against a missed target. It decides between rates that meet the targets equally
#: well, and keeps the others finite where no rates can meet them.
CALM = 3e-3


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{P}\p{S}]+")


def _described(docs: DataFrame, text_col: str) -> tuple[DataFrame, str, str]:
    """``docs`` with two more columns, whose names are returned: the words of the whole text, and its features:
    distinct words, how much of the text is new rather than repeated, and how much is made of symbols.

    Each column is built in a step of its own, so that the text is split only once.
    """
    words, distinct, features = free_name(docs, "_words"), free_name(docs, "_distinct"), free_name(docs, "_features")
    text = F.coalesce(F.col(text_col), F.lit(""))
    symbols = F.ceil(20 * (1 - F.length(F.translate(text, "!*$%&#|", "")) / F.greatest(F.length(text), F.lit(1))))
    fresh = F.floor(10 * F.size(distinct) / F.size(words))
    style = F.array(F.concat(F.lit("symbols="), symbols), F.concat(F.lit("fresh="), fresh))
    found = docs.withColumn(words, _words(text)).withColumn(distinct, F.array_distinct(words))
    return found.withColumn(features, F.concat(distinct, style)).drop(distinct), words, features


class DomainModel:
    """Naive Bayes over the presence of the features that clearly tell the domains apart."""

    def __init__(self, domains: Sequence[str], base: Sequence[float], weights: Mapping[str, Sequence[float]]):
        self.domains, self.base, self.weights = list(domains), list(base), dict(weights)

    def posteriors(self, features: Column) -> Column:
        """Probability of each domain, in the order of ``domains``."""
        known = F.from_json(F.lit(json.dumps(list(self.weights))), "array<string>")
        table = F.from_json(F.lit(json.dumps(self.weights)), "map<string,array<double>>")
        base = F.array(*map(F.lit, self.base))
        score = F.aggregate(
            F.array_intersect(features, known),
            base,
            lambda total, word: F.zip_with(total, F.element_at(table, word), lambda a, b: a + b),
            lambda total: F.transform(total, lambda x: F.exp(x - F.array_max(total))),
        )
        return F.transform(F.array(score), lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))[0]


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: Sequence[str], id_col: str = "doc_id",
                text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DomainModel:
    """Learn from ``labelled`` (``id_col``, ``domain``), of which about ``sample_docs`` rows are used.

    Rows with a NULL or other domain are ignored. Without labels all domains are equally likely.
    """
    labelled = labelled.where(F.col("domain").isin(*domains)).select(F.col(id_col).alias("_id"), "domain")
    share = min(1.0, sample_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("_id", F.lit("domains")), F.lit(1_000_000)) < 1_000_000 * share)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # the sample has a fixed expected size of two short columns
    described, _, features = _described(texts.join(F.broadcast(sample), "_id"), "_text")
    seen = saved(described.select("domain", F.col(features).alias("f")), "domain-sample")
    docs_in = {r[0]: r[1] for r in seen.groupBy("domain").count().collect()}
    total, k = sum(docs_in.values()), len(domains)
    if not total:
        return DomainModel(domains, [0.0] * k, {"": [0.0] * k})
    counts = seen.select("domain", F.explode("f").alias("f")).groupBy("f").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    )
    n = sum(F.col(f"n{i}") for i in range(k))
    # information that the feature's presence gives about the domain
    gain = sum(
        F.when(F.col(f"n{i}") > 0, F.col(f"n{i}") * F.log(F.col(f"n{i}") / n / (max(docs_in.get(d, 0), 1) / total))).otherwise(0.0)
        for i, d in enumerate(domains)
    )
    sizes = [docs_in.get(d, 0) for d in domains]
    # common words go together, and many weak hints that repeat each other would mislead
    p = [(F.col(f"n{i}") + 0.5) / (s + 1) for i, s in enumerate(sizes)]
    clear = F.greatest(*p) >= TELLING * F.least(*p) if k > 1 else F.lit(False)
    # the bounded sample bounds how many there are
    best = counts.where((F.col("f") != "") & (gain > SIGNIFICANT) & clear).orderBy("f").collect()
    base, weights = [math.log((s + 1) / (total + k)) for s in sizes], {}
    for row in best:
        p = [(row[i + 1] + 0.5) / (s + 1) for i, s in enumerate(sizes)]
        weights[row["f"]] = [math.log(x / (1 - x)) for x in p]
        base = [b + math.log(1 - x) for b, x in zip(base, p, strict=True)]
    return DomainModel(domains, base, weights or {"": [0.0] * k})


def _rate(p: Column, pull: Sequence[float]) -> Column:
    return F.greatest(F.lit(0.0), 1.0 - sum(p[i] * x for i, x in enumerate(map(float, pull))))


def fit_rates(rows: DataFrame, weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How strongly each domain pulls rates down (``_rate`` turns that into rates), and its wanted and reached tokens.

    ``rows`` has ``tokens`` and ``p``. Targets are ``weights`` times the token total for which the domain of largest
    weight appears just once; scarcer domains are repeated as often as their targets ask. Each gradient is scaled by how far
    the domains overlap among documents that are not left out. A step that overshoots is halved. Steps end when the best
    rates are found, however many it takes. Domains without tokens are left out.
    """
    k, p = len(weights), F.col("p")

    def sums(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Squared rates, tokens per domain, and tokens per pair of domains of documents that are not left out."""
        rated = rows.where("tokens > 0").select("p", "tokens", _rate(p, pull).alias("rate")).where("rate > 0")
        kept = [F.sum(F.col("tokens") * p[i] * p[j]) for i in range(k) for j in range(k)]
        found = rated.agg(F.sum(F.col("tokens") * F.col("rate") ** 2), *[F.sum(F.col("tokens") * F.col("rate") * p[i]) for i in range(k)], *kept).first()
        found = np.array([x or 0.0 for x in found])
        return found[0], found[1 : k + 1], found[k + 1 :].reshape(k, k)

    pull, share = np.zeros(k), np.asarray(weights, float)
    square, have, overlap = sums(pull)
    main = int(np.argmax(np.where(have > 0, share, -1.0)))
    wanted = share * (have[main] / share[main] if share[main] else 0.0) * (have > 0)
    if not wanted.any():
        return pull, wanted, have
    calm, tokens = CALM * have, have

    def cost(square: float, pull: np.ndarray) -> float:
        return square / 2 + wanted @ pull + calm @ pull**2 / 2

    while True:
        slope = wanted - tokens + calm * pull
        step = np.linalg.lstsq(overlap + np.diag(calm), -slope, rcond=None)[0]
        gain, size = -slope @ step, 1.0
        if gain <= 1e-12 * have.sum():
            break
        now = cost(square, pull)
        while True:
            square, tokens, overlap = sums(pull + size * step)
            if cost(square, pull + size * step) <= now - 1e-4 * size * gain:
                break
            size /= 2
            if size * gain <= 1e-12 * have.sum():  # as good as rounding allows
                return pull, wanted, sums(pull)[1]
        pull = pull + size * step
    return pull, wanted, tokens


class Mix:
    """A fitted mix: ``rows`` has one row per document, ``wanted`` and ``reached`` the tokens of each domain."""

    def __init__(self, rows: DataFrame, names: Sequence[str], wanted: Mapping[str, float], reached: Mapping[str, float]):
        self._rows, self._names = rows, list(names)
        self.wanted, self.reached = dict(wanted), dict(reached)

    def rates(self) -> DataFrame:
        """Kept columns with ``tokens`` (words), ``domains`` (probabilities by name), ``rate`` and ``copies``."""
        domains = F.map_from_arrays(F.array(*map(F.lit, self._names)), F.col("p"))
        return self._rows.select("kept.*", "tokens", domains.alias("domains"), "rate", "copies")

    def repeated(self) -> DataFrame:
        """Kept columns of the documents, each repeated as its rate asks, or left out."""
        return self._rows.select("kept", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("kept.*")


def classified(docs: DataFrame, model: DomainModel, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """``kept`` (a struct of the columns ``keep``), ``tokens`` and the probabilities ``p`` of every document."""
    kept = F.struct(*[docs[c] for c in keep])
    described, words, features = _described(docs.select(kept.alias("kept"), docs[text_col].alias("text")), "text")
    return described.select("kept", F.size(F.array_remove(words, "")).alias("tokens"), model.posteriors(F.col(features)).alias("p"))


def _copies(rate: Column, key: Column) -> Column:
    """The rate as a whole number of copies: its fraction is the chance of one more, drawn from a hash of the
    key. Rates within a hundredth of a whole number are rounded to it."""
    near = F.round(rate)
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return F.when(F.abs(rate - near) < 0.01, near).otherwise(F.floor(rate + draw)).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text",
        keep: Sequence[str] = ()) -> Mix:
    """Fit a mix that gives each domain its share of tokens in ``targets``.

    The result carries ``id_col`` and the other columns named in ``keep``. Each document is classified once and
    written with its probabilities. A warning names the domains that miss their target by more than 1 percent of all tokens, as happens
    where a domain only occurs within documents of others. NULL and empty texts have no tokens and get a rate like any other;
    repeated rows get equal rates. An empty table gives an empty result.
    """
    names, keep = list(targets), list(dict.fromkeys([id_col, *keep]))
    model = fit_domains(docs, labelled, names, id_col, text_col)
    rows = saved(classified(docs, model, keep, text_col), "classified")
    whole = sum(targets.values())
    pull, wanted, reached = fit_rates(rows, [targets[n] / whole for n in names])
    missed = [n for n, w, r in zip(names, wanted, reached, strict=True) if abs(w - r) > 0.01 * wanted.sum()]
    if missed:
        warnings.warn(f"no rates give these domains their share of tokens: {', '.join(missed)}", stacklevel=2)
    rows = rows.withColumn("rate", _rate(F.col("p"), pull)).withColumn("copies", _copies(F.col("rate"), F.col(f"kept.`{id_col}`")))
    return Mix(rows, names, dict(zip(names, wanted.tolist(), strict=True)), dict(zip(names, reached.tolist(), strict=True)))
