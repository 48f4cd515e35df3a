"""Corpus operators against brute force, the tokenizer libraries, round trips and held-out accuracy.

All texts, ids and URLs in here are made up for the tests.
"""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from storetag.llm import exact_dedup, huffman, language_id, language_model, mixing, sentencepiece_codec, simhash, token_counts, token_store, topk, url_filter
from storetag.session import fresh_path

LONG = "river stone " * 4000
ODD = [None, "", "  \t\n", "Alpha beta gamma delta", "alpha BETA  gamma\tdelta", "Alpha beta gamma delta", "Éa İ ΣΣ 你好 \U0001f600!!",
       "<|endoftext|> don't DON'T 12a", " \x1c\x85 a\x0bc ", LONG, LONG + "end"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a NULL id, a repeated row and columns named like the operators' own."""
    rows = [(i, t, "run", 1) for i, t in enumerate(ODD)] + [(None, "no id here", None, None), (3, ODD[3], "run", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, _copy int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def key(row):
    return (row.doc_id is None, row.doc_id or 0)


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(300)] + [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 340)]
    bad = [(900, None), (1000, [1.0, None, 0.0, 0.0]), (1100, [1.0, math.nan, 0.0, 0.0]), (1200, [math.inf] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in topk.top_k(table, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 340, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0
    assert topk.top_k(table.where("vec_id < 3"), F.lit(True), k=5).count() == 6


def test_equal_texts_keep_the_longest_then_the_smallest_id(docs):
    found = exact_dedup.group_copies(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].keep_id == by_id[1].keep_id == by_id[2].keep_id == 2
    assert by_id[3].keep_id == 3 and by_id[3].group_size == 3 and by_id[4].keep_id == 4
    assert by_id[3].text_sha256 == hashlib.sha256(b"Alphabetagammadelta").hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.text_sha256 for r in found})
    assert exact_dedup.group_copies(docs.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark, docs):
    texts = [" ".join(f"w{(i * 7 + j) % 90}" for j in range(60)) for i in range(20)]
    texts += [t + " tail" for t in texts] + ["", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = simhash.near_copies(table, 3, 2).collect()
    marks = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_copies(docs).count() == docs.count()
    assert simhash.drop_near_copies(docs).columns == docs.columns
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (2, text), (2, "another text"), (None, text), (None, "a third one")]
    kept = simhash.drop_near_copies(docs.sparkSession.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(str(r) for i, r in enumerate(rows) if i != 1)
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_token_counts_and_store_match_the_library(spark, docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path) as f:
        spec = f.read()
    library = Tokenizer.from_file(path)
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    want = [library.encode(r.text or "", add_special_tokens=False).ids for r in rows]
    counted = token_counts.count_tokens(docs, spec, 2048).collect()
    assert Counter((r.doc_id, r.n_tokens, r.over_limit) for r in counted) == Counter((r.doc_id, len(w), len(w) > 2048) for r, w in zip(rows, want, strict=True))
    store = fresh_path(spark, "test-store")
    token_store.write_store(docs, store, spec, 2)
    back = sorted(token_store.read_store(spark, store).collect(), key=lambda r: r.start)
    start = 0
    for row, ids, got in zip(rows, want, back, strict=True):
        ids = [*ids, 2]
        assert (got.doc_id, got.start, got.ids) == (row.doc_id, start, ids)
        assert got.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("n", [1, 2, 700])
def test_huffman_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, 3000), n).astype(np.uint32) * 3
    used, counts = np.unique(ids, return_counts=True)
    book = huffman.Codebook.fit(used, counts)
    assert (2.0 ** -book.lengths.astype(float)).sum() <= 1 and book.lengths.max() <= 18
    data, marks = huffman.encode(ids, book.encoder())
    assert (huffman.decode(data, marks, len(ids), book.decoder()) == ids).all()


def test_sentencepiece_parity(docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    original = SentencePieceProcessor(model_proto=model)
    coded = sentencepiece_codec.encode(docs, model)
    rows = sentencepiece_codec.decode(coded, model).collect()
    assert len(rows) == docs.count()
    assert all(r.token_ids == original.encode(r.text or "") and r.decoded == (r.text or "") and r.restored for r in rows)


def test_sentencepiece_has_the_last_word(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        encoder = sentencepiece_codec.WordEncoder(f.read())
    texts = ["one two  three ", " ", "  ", "two", "\u2581marked two", ""]
    want = [encoder.original.encode(t) for t in texts]
    space = {" ": encoder.encode([" "]) and encoder.known[" "]}
    wrong = Tokenizer(models.BPE({"?": 0}, [], unk_token="?"))  # made up for the test: knows no word
    for tokenizer in (encoder.word, wrong):
        encoder.word, encoder.known, encoder.changed = tokenizer, dict(space), set()
        for text, ids in zip(texts, want, strict=True):
            found, same = encoder.encode([text])
            assert found[0].tolist() == ids and same == [encoder.original.decode(ids) == text], text


def test_sentencepiece_encodes_new_words_together(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        encoder = sentencepiece_codec.WordEncoder(f.read())
    encoder.encode([" "])
    tokenizer, calls = encoder.word, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    encoder.word = Counting()
    # made up for the test: new words with accents, other scripts, line ends, control characters and several spaces
    texts = [f"w{i}ord é{i}\u4e2d \U0001f600{i}\n\tx{i} \x00{i}" for i in range(500)] + ["  two  spaces ", "end  ", "", " \n"]
    found, same = encoder.encode(texts)
    want = [encoder.original.encode(t) for t in texts]
    assert [f.tolist() for f in found] == want
    assert same == [encoder.original.decode(w) == t for w, t in zip(want, texts, strict=True)]
    assert len(calls) < len(encoder.known) / 10


def test_urls_match_brute_force(spark):
    rules = [("allow", "org/"), ("block", "a.org/es/"), ("block", "a.org/en/1"), ("block", "com/de/")]
    urls = [f"http://{h}{p}" for h in ("a.org", "X.A.org", "b.org", "bad.com", "ok.com", "org", "aorg") for p in ("", "/", "/es/1", "/en/12", "/en/2?x=/es/", "/de/#a", "?q")]
    urls += [None, "", "no scheme", "x://", "http://Bad.com/a://b"]
    rows = {i: u for i, u in enumerate(urls)}
    table = spark.createDataFrame(list(rows.items()), "page_id long, url string").withColumn("host", F.lit(1))
    for r in url_filter.judge_urls(table, rules, ["bad.com"]).collect():
        rest = (rows[r.page_id] or "").partition("://")[2]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = rest[:cut].lower()
        path = rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(t), t, k) for k, t in rules if ("." + host).endswith("." + t.partition("/")[0]) and path.startswith("/" + t.partition("/")[2])]
        want = max(fits)[1:] if fits else (None, "block" if ("." + host).endswith(".bad.com") else "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want), rows[r.page_id]


def test_language_accuracy_on_held_out_documents(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(table, F.col("doc_id") % 3 != 1)
    rows = language_id.identify(table, model, ["doc_id", "lang"]).where("doc_id % 3 = 1").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert np.mean([r.rejected for r in rows]) < 0.02
    odd = {r.doc_id: r for r in language_id.identify(docs, model, ["doc_id"]).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[2].lang_pred == "und" and odd[0].rejected
    faces = table.sparkSession.createDataFrame([(1, "\U0001f600 \U0001f389"), (2, "1234 !")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(faces, model, ["doc_id"]).collect()] == ["und", "und"]
    none = language_id.fit(table.limit(0), F.lit(True))
    assert language_id.keep_known(docs, none).count() == docs.count()
    assert language_id.identify(docs, none, ["doc_id"]).where("lang_pred != 'und'").count() == 0


def test_language_model_counts_and_scores(docs):
    learn = F.coalesce(F.col("doc_id"), F.lit(0)) % 2 == 1
    rows = language_model.score_texts(docs, learn).collect()
    texts = [(r.doc_id, [*(r.text or "").encode().lower().split(), b""]) for r in docs.collect()]
    count = Counter(w for i, words in texts if (i or 0) % 2 == 1 for w in words)
    n, v = sum(count.values()), len(count)
    want = Counter((i, len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), 4)) for i, w in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == n and r.score < 0 and math.isfinite(r.score) for r in rows)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_scoring_texts_keeps_words_in_few_rows(spark, monkeypatch):
    kept, save = [], language_model.saved
    monkeypatch.setattr(language_model, "saved", lambda df, name: kept.append(save(df, name)) or kept[-1])
    texts = [" ".join(f"w{i * 97 + j}" for j in range(200)) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = language_model.score_texts(table, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in rows) == [(i, 201, 201) for i in range(200)]
    assert all(df.count() <= language_model.BUCKETS + 1 for df in kept)  # one block of documents with 19,503 words


def test_word_probabilities_stay_below_one():
    draw = np.random.default_rng(3)
    mixer = language_model.Mixer(draw.integers(0, 50, (language_model.ORDERS, language_model.SLOTS, 2)))
    words = [b"", *(bytes([b]) for b in range(256) if b != 32)]
    assert 0 < np.exp2(mixer.log2(language_model._Bits(words))).sum() <= 1


def test_common_letters_take_few_predictions():
    texts = [b"the old boat drifts past green hills and into the rain", "où l'été s'achève".encode()]
    bits = language_model._Bits(texts)
    found = [byte for _, byte, _ in bits.digits()]
    assert set(found[0]) == set(range(len(bits.text)))  # every byte is predicted
    assert sum(map(len, found)) * 4 < 6 * len(bits.text)
    codes = {tuple(language_model._STEPS[:n, byte]) for byte, n in enumerate(language_model._LENGTHS)}
    assert len(codes) == 256  # no two bytes are spelt alike


def test_word_order_changes_the_score(spark):
    draw, order = np.random.default_rng(5), ["the", "old", "boat", "drifts", "past", "green", "hills"]
    texts = [" ".join(order * 3)] * 200 + [" ".join(draw.permutation(order * 3)) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") < 199).collect()}
    assert scores[199] > 0.5 * max(scores[i] for i in range(200, 220))
    assert abs(scores[0] - scores[199]) < 1e-6  # neither place nor neighbours matter


def test_mix_reaches_targets_and_keeps_good_documents(spark, docs):
    texts = [f"plain words number {i} in a quiet sentence" for i in range(60)] + [f"nasty words {i} you vandal" for i in range(40)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("_copy", F.lit(7))
    labels = table.select("doc_id", F.when(F.col("doc_id") < 60, "good").otherwise("bad").alias("domain"))
    fitted = mixing.mix(table, labels, {"good": 1.0, "bad": 0.0}, keep=table.columns)
    copies = {r.doc_id: r.copies for r in fitted.rates().collect()}
    assert all(copies[i] == 1 for i in range(60)) and sum(copies[i] for i in range(60, 100)) <= 2
    mixed = fitted.repeated()
    assert mixed.columns == table.columns and mixed.count() == sum(copies.values())
    assert mixing.mix(docs, labels.limit(0), {"good": 1.0, "bad": 0.0}).rates().count() == docs.count()
    assert mixing.mix(docs.limit(0), labels, {"good": 1.0, "bad": 0.0}).rates().count() == 0


def test_toxic_documents_are_found_in_every_language(spark):
    marks = {"es": ["malvado"] * 9, "de": ["fies"] * 10, "en": [f"slur{i % 120}" for i in range(960)]}
    rows = [(lang, "good", f"number {i}") for lang in marks for i in range(950)]
    rows += [(lang, "toxic", f"number {i} {word}") for lang, words in marks.items() for i, word in enumerate(words)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, domain string, text string")
    found = mixing.mix(table, table.select("doc_id", "domain"), {"good": 1.0, "toxic": 0.0}).rates().join(table, "doc_id")
    missed = found.where((F.col("domain") == "toxic") != (F.col("domains")["toxic"] > 0.5)).groupBy("lang", "domain").count().collect()
    assert not missed


def test_scarce_documents_are_repeated_until_the_target_is_met(spark):
    rows = [(i, "common" if i < 390 else "rare", f"number {i}" + " gem" * (i >= 390)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, domain string, text string")
    found = mixing.mix(table, table.select("doc_id", "domain"), {"common": 0.5, "rare": 0.5}).rates()
    tokens = {r[0]: r[1] for r in found.groupBy(F.col("doc_id") >= 390).agg(F.sum(F.col("tokens") * F.col("rate"))).collect()}
    assert 0.45 < tokens[True] / sum(tokens.values()) < 0.55


def test_overlapping_domains_reach_their_targets(spark):
    """Posteriors of about two thirds: no document belongs to one domain alone."""
    rows = spark.createDataFrame([(10, [0.65, 0.35])] * 70 + [(10, [0.34, 0.66])] * 30 + [(0, [0.5, 0.5])], "tokens long, p array<double>")
    pull, wanted, reached = mixing.fit_rates(rows, [0.5, 0.5])
    assert abs(reached - wanted).max() < 0.01 * wanted.max()
    p = np.array([r.p for r in rows.collect()])
    rate = np.maximum(0, 1 - p @ pull)
    tokens = np.array([r.tokens for r in rows.collect()])
    assert np.allclose((tokens * rate) @ p, reached)


def test_impossible_targets_are_met_as_far_as_possible(spark):
    rows = spark.createDataFrame([(10, [0.8, 0.2])] * 50 + [(10, [0.6, 0.4])] * 50, "tokens long, p array<double>")
    pull, wanted, reached = mixing.fit_rates(rows, [0.1, 0.9])
    rate = np.maximum(0, 1 - np.array([[0.8, 0.2], [0.6, 0.4]]) @ pull)
    assert rate[0] == 0 < rate[1]  # only the documents closer to the target stay


def test_classifier_stands_in_the_plan_once(spark, docs):
    model = mixing.DomainModel(["a", "b"], [0.0, 0.0], {f"feature{i}": [0.1, -0.1] for i in range(1000)})
    rows = mixing.classified(docs, model, docs.columns)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    full = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "extended")
    assert max(plan.count("from_json"), plan.count("feature999,"), full.split("Optimized Logical Plan")[1].count("feature998")) <= 4
