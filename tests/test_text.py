"""Text cleaning, segmentation, stop words and pair encoding on hand-made rows."""

import random
import re

from storetag.operators import text as TX


def _one(spark, expr, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text_cases(spark):
    cases = {
        "EXO店x铺excelAxB": "EXO店 铺excelA B",
        "好又多超市(南门店)": "好又多超市 ",
        "好又多超市（南门店）": "好又多超市 南门店 ",
        "茶丨咖啡": "茶 咖啡",
        "AxBxC": "A B C",
        "café 7-11": "caf  7 11",
        "a(b": "a b",
        "a(b\nc)d": "a b c d",
        "": "",
        "☕康安超市": " 康安超市",
    }
    got = _one(spark, TX.clean_text("t"), list(cases))
    assert got == list(cases.values())
    assert _one(spark, TX.clean_text("t"), [None]) == [None]


def test_segment_and_stop_words(spark):
    words = ["广州", "广州市", "便利", "便利店"]
    seg = TX.segment(TX.clean_text("t"), words)
    assert _one(spark, seg, ["广州市好便利店7", "广州市", "  ", "ab12 cd"]) == [
        ["广州市", "好", "便利店", "7"], ["广州市"], [], ["ab12", "cd"]]
    strip = TX.strip_stop_words(seg, ["广州市"])
    assert _one(spark, strip, ["广州市好便利店7", "广州市", ""]) == ["好 便利店 7", "广州市", ""]
    assert _one(spark, seg, [None]) == [None]


def test_segment_concatenation_law(spark):
    words = ["超市", "便利店", "烟酒"]
    names = ["好又多超市(南门店)", "李记便利店", "老街烟酒 x", "EXO店x铺excelAxB", "🍵鑫南批发部"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    rows = df.select(TX.clean_text("t").alias("c"), TX.segment(TX.clean_text("t"), words).alias("s")).collect()
    for r in rows:
        assert "".join(r["s"]) == "".join(r["c"].split())


def test_lexicon_load_trims_unicode_space(spark):
    # made-up lexicon rows for the test
    lex = spark.createDataFrame([(" 超市　", "retail"), ("超市", "retail"), ("", "stop"), (" ", "stop"),
                                 ("a b", "noise"), ("超市", "city")], "word string, kind string")
    got = sorted(tuple(r) for r in TX.lexicon_load(lex).collect())
    assert got == [("a b", "noise"), ("超市", "city"), ("超市", "retail")]


def test_encode_pairs_lengths(spark):
    vocab = spark.createDataFrame([("[PAD]", 0), ("[UNK]", 1), ("[CLS]", 2), ("[SEP]", 3), ("a", 4), ("b", 5)],
                                  "token string, token_id int")
    rows = [("a" * 4, "b" * 3), ("a" * 20, "b" * 3), ("a" * 3, "b" * 20), ("a" * 9, "b" * 9), ("A é", "b")]
    df = spark.createDataFrame(rows, "name string, storetype string")
    out = {(r["name"], r["storetype"]): (r["input_ids"], r["attention_mask"])
           for r in TX.encode_pairs(df, vocab).collect()}
    expect = {rows[0]: (4, 3), rows[1]: (8, 3), rows[2]: (3, 8), rows[3]: (6, 5)}
    for key, (ka, kb) in expect.items():
        ids, mask = out[key]
        assert len(ids) == 14 and len(mask) == 14
        assert ids[: 1 + ka + 1 + kb + 1] == [2] + [4] * ka + [3] + [5] * kb + [3]
        assert mask == [1] * (ka + kb + 3) + [0] * (14 - ka - kb - 3)
    ids, _ = out[("A é", "b")]
    assert ids[:6] == [2, 4, 1, 3, 5, 3]


def test_tokens_are_looked_up_by_code_point(spark):
    # a made-up vocabulary: an emoji above U+FFFF is one token, and a longer token never matches a character
    tokens = [("[PAD]", 0), ("[UNK]", 1), ("[CLS]", 2), ("[SEP]", 3), ("茶", 4), ("a", 5), ("🍵", 6), ("店店", 7)]
    vocab = spark.createDataFrame(tokens, "token string, token_id int")
    pairs = spark.createDataFrame([("A🍵茶店", "é🧃"), ("", None)], "name string, storetype string")
    rows = TX.encode_pairs(pairs, vocab).select("name", "input_ids").collect()
    assert {r["name"]: r["input_ids"] for r in rows}["A🍵茶店"] == [2, 5, 6, 4, 1, 3, 1, 1, 3, 0, 0, 0, 0, 0]


def test_large_dictionary_gives_longest_words(spark):
    # made-up dictionary: 20,000 words of one to four characters with many first characters
    rng = random.Random(5)
    letters = [chr(0x4E00 + i) for i in range(3000)] + list("ab19")
    words = {"".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(20_000)}
    names = ["".join(rng.choices(sorted(words), k=3)) + "".join(rng.choices(letters, k=5)) for _ in range(200)]

    def longest_first(text):
        out, at = [], 0
        while at < len(text):
            run = re.match("[A-Za-z0-9]+", text[at:])
            found = next((text[at:at + n] for n in (4, 3, 2, 1) if text[at:at + n] in words and len(text[at:at + n]) == n), None)
            out.append(found or (run.group() if run else text[at]))
            at += len(out[-1])
        return out

    assert _one(spark, TX.segment("t", sorted(words)), names) == [longest_first(n) for n in names]
