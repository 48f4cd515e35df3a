"""Short-text preparation for store names: lexicon loading, cleaning, segmentation,
stop-word removal and fixed-length token encoding.

Everything runs as built-in Spark string and array expressions. The dictionary and
the token vocabulary are small fixed lookup tables: they are read once on the driver
and baked into the expression as a regular expression or an array
literal, so the per-row work needs no join and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.functions.exprs import UNICODE_SPACE, unicode_trim

# Pass 1 of name cleaning: ASCII-bracketed text (shortest, not crossing a line feed),
# every character that is not an ASCII letter, ASCII digit or CJK ideograph U+4E00-U+9FA5,
# and the separator 丨.
CLEAN_PASS_1 = r"(?d)\(.*?\)|[^a-zA-Z0-9\x{4E00}-\x{9FA5}]|丨"
# Pass 2: an x or X between two CJK ideographs, and a lowercase x between two ASCII capitals.
CLEAN_PASS_2 = r"(?<=[\x{4E00}-\x{9FA5}])[xX](?=[\x{4E00}-\x{9FA5}])|(?<=[A-Z])x(?=[A-Z])"

# Special tokens of the pair encoding.
PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
PAIR_LENGTH = 14
CONTENT_LENGTH = PAIR_LENGTH - 3
MIN_NAME_TOKENS = 6


def lexicon_load(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, kind) with surrounding Unicode white space removed; empty words dropped."""
    t = lexicon.select(unicode_trim("word").alias("word"), unicode_trim("kind").alias("kind"))
    return t.filter(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def clean_text(c: str | Column) -> Column:
    """Blank bracketed text, symbols and separator letters, one space per match, no trimming."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, CLEAN_PASS_1, " "), CLEAN_PASS_2, " ")


def _char(c: str) -> str:
    return c if c.isalnum() and c.isascii() else "\\x{%x}" % ord(c)


def _trie(words: Sequence[str]) -> str:
    """A regular expression matching the longest dictionary word at a position.

    The words are laid out as a prefix tree: each character is matched once, and a
    word's end is an optional group tried longest first. Where many characters can follow, look-aheads
    halve them again and again, so matching costs little more with a large dictionary than with a small one.
    """
    root: dict = {}
    for w in words:
        node = root
        for c in w:
            node = node.setdefault(c, {})
        node[""] = {}

    def choice(alts: list[tuple[str, str]]) -> str:
        if len(alts) <= 4:
            return "|".join(_char(c) + rest for c, rest in alts)
        half = len(alts) // 2
        first, last = _char(alts[0][0]), _char(alts[half - 1][0])
        return f"(?=[{first}-{last}])(?:{choice(alts[:half])})|(?:{choice(alts[half:])})"

    def build(node: dict) -> str:
        alts = [(c, build(child)) for c, child in sorted(node.items()) if c]
        if not alts:
            return ""
        body = _char(alts[0][0]) + alts[0][1] if len(alts) == 1 else f"(?:{choice(alts)})"
        return f"(?:{body})?" if "" in node else body

    return build(root)


def segment_pattern(words: Sequence[str]) -> str:
    """Regex that matches, at each position, the longest dictionary word, else an ASCII
    letter-and-digit run, else one non-space character."""
    uniq = sorted(set(w for w in words if w))
    alts = ([_trie(uniq)] if uniq else []) + ["[A-Za-z0-9]+", r"[^\s]"]
    return "(?:" + "|".join(alts) + ")"


def dictionary_words(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """All dictionary words and the stop words of a lexicon."""
    rows = lexicon_load(lexicon).collect()
    words = sorted({r["word"] for r in rows})
    stops = sorted({r["word"] for r in rows if r["kind"] == "stop"})
    return words, stops


def segment(c: str | Column, words: Sequence[str]) -> Column:
    """Tokens of already-cleaned text: white space skipped, longest dictionary word first."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit(segment_pattern(words)), 0)


def strip_stop_words(tokens: str | Column, stops: Sequence[str]) -> Column:
    """Tokens other than stop words joined by single spaces; all tokens when none survive."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    stop_arr = F.array(*[F.lit(s) for s in stops]) if stops else F.array().cast("array<string>")
    kept = F.filter(t, lambda x: ~F.array_contains(stop_arr, x))
    return F.array_join(F.when(F.size(kept) > 0, kept).otherwise(t), " ")


def words_of(text: str | Column) -> Column:
    """Split joined words on single spaces; '' gives an empty array."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))


def text_tokens(c: str | Column) -> Column:
    """Characters of a text that are not white space, ASCII letters lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    lowered = F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"(?s)(?:(?!" + UNICODE_SPACE + r").)"), 0)


def vocab_table(token_vocab: DataFrame) -> tuple[Column, dict]:
    """Ids of one-character tokens, as an array literal indexed by code point, and the ids of all tokens by name."""
    rows = token_vocab.select("token", "token_id").collect()
    d = {r["token"]: int(r["token_id"]) for r in rows}
    missing = [t for t in (PAD, UNK, CLS, SEP) if t not in d]
    if missing:
        raise ValueError(f"token vocabulary lacks {missing}")
    points = {ord(k): v for k, v in d.items() if len(k) == 1}
    table = [points.get(i) for i in range(max(points, default=0) + 1)]
    return F.from_json(F.lit(json.dumps(table)), "array<int>"), d


def encode_pairs(pairs: DataFrame, token_vocab: DataFrame, name: str = "name", storetype: str = "storetype") -> DataFrame:
    """Encode (name, storetype) as [CLS] name [SEP] storetype [SEP], padded to 14 ids, with a mask.

    With a name of a tokens and a store type of b tokens, keep the first
    ka = min(a, max(11 - b, 6)) and kb = min(b, 11 - ka).
    """
    table, special = vocab_table(token_vocab)
    unk = F.lit(special[UNK])

    def ids(c):
        return F.transform(text_tokens(c), lambda t: F.coalesce(F.get(table, F.ascii(t)), unk))

    a_ids, b_ids = ids(name), ids(storetype)
    x = pairs.select("*", a_ids.alias("_a"), b_ids.alias("_b"))
    a, b = F.size("_a"), F.size("_b")
    ka = F.least(a, F.greatest(F.lit(CONTENT_LENGTH) - b, F.lit(MIN_NAME_TOKENS)))
    kb = F.least(b, F.lit(CONTENT_LENGTH) - ka)
    cls, sep, pad = (F.array(F.lit(special[t])) for t in (CLS, SEP, PAD))
    body = F.concat(cls, F.slice("_a", 1, ka), sep, F.slice("_b", 1, kb), sep)
    x = x.withColumn("_body", body)
    n = F.size("_body")
    input_ids = F.concat("_body", F.array_repeat(F.lit(special[PAD]), F.lit(PAIR_LENGTH) - n))
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(PAIR_LENGTH) - n))
    return x.withColumn("input_ids", input_ids).withColumn("attention_mask", mask).drop("_a", "_b", "_body")
