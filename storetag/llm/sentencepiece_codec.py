"""SentencePiece models run by the ``tokenizers`` library.

The model file is read directly: its pieces and scores, its normalisation table and its settings are
rebuilt as a tokenizer that encodes whole batches on several threads. Everything that it encodes, each distinct word
or else each text, is compared with the SentencePiece library, whose ids are taken where they differ.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from storetag.llm.frames import free_name
from storetag.llm.word_bpe import resident

MARK = "▁"  # stands for a space in pieces
_NORMAL, _UNKNOWN, _CONTROL, _DEFINED = 1, 2, 3, 4  # types of pieces
#: Words remembered between batches.
REMEMBERED = 500_000
#: New words encoded as one text.
TOGETHER = 50
#: A text that normalisation would change, unless it only marks spaces.
PROBE = "  \ufb01 \uff21\u00bd\t e\u0301  "
#: A word with the spaces before it, or the spaces at the end.
_WORD = re.compile(" *[^ ]+| +")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else 4 if kind == 5 else 8
            yield key >> 3, data[at : at + size]
            at += size


def build(model: bytes) -> Tokenizer:
    """A tokenizer equal to the SentencePiece ``model`` (the file's content), of unigram or BPE type."""
    pieces, trainer, normal = [], {}, {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, _NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normal = dict(_fields(value))
    ids = {text: i for i, (text, _, _) in enumerate(pieces)}
    unknown = next(i for i, p in enumerate(pieces) if p[2] == _UNKNOWN)
    fallback = bool(trainer.get(35, 0))
    if trainer.get(3, 1) == 1:
        out = Tokenizer(models.Unigram([(t, s) for t, s, _ in pieces], unknown, fallback))
    else:
        usable = {t: s for t, s, kind in pieces if kind in (_NORMAL, _DEFINED)}
        merges = [
            (-score, ids[text[:cut]], ids[text[cut:]], text[:cut], text[cut:])
            for text, score in usable.items()
            for cut in range(1, len(text))
            if text[:cut] in usable and text[cut:] in usable
        ]
        out = Tokenizer(models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    steps = [normalizers.Precompiled(normal[2])] if normal.get(2) else []
    if normal.get(4, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    prefix = bool(normal.get(3, 1))
    out.normalizer = normalizers.Sequence(steps + [normalizers.Prepend(MARK)] * prefix + [normalizers.Replace(" ", MARK)])
    if not any(MARK in text.lstrip(MARK) for text, _, kind in pieces if kind == _NORMAL):
        # no piece spans the start of a word, so words can be encoded (and remembered) one by one
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    own = [AddedToken(t, normalized=False) for t, _, kind in pieces if kind == _DEFINED]
    if own:
        out.add_tokens(own)
    back = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    out.decoder = decoders.Sequence(back + [decoders.Strip(" ", 1, 0)] * prefix)
    return out


class WordEncoder:
    """Encodes texts with a tokenizer from ``build``, each distinct word once.

    This holds where no piece spans the start of a word and texts are only changed by marking spaces. Other models
    and texts with a mark of their own are encoded whole.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.original = SentencePieceProcessor(model_proto=model)
        self.whole, self.word = build(model), build(model)
        plain = self.whole.normalizer.normalize_str(PROBE) == MARK + PROBE.replace(" ", MARK)
        self.by_word = plain and self.whole.pre_tokenizer is not None and not self.whole.get_added_tokens_decoder()
        self.word.normalizer = None  # its words come with marks for spaces
        size = self.original.get_piece_size()
        self.opens = np.array([self.original.id_to_piece(i).startswith(MARK) for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()  # words that decoding doesn't give back

    def _checked(self, tokenizer: Tokenizer, texts: list[str], originals: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids of ``texts`` and what they decode to; SentencePiece, which is given ``originals``, has the last word."""
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = tokenizer.decode_batch(ids, skip_special_tokens=False)
        for i, right in enumerate(self.original.encode(originals, num_threads=1)):
            if right != ids[i]:
                ids[i], back[i] = right, self.original.decode(right)
        return ids, back

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of distinct words.

        Words are joined to short texts, whose ids are cut where a piece opens a word. Words after several spaces are encoded
        one by one, and so are those of a text that SentencePiece encodes otherwise or that decoding doesn't give back.
        """
        alone = [w for w in words if w.startswith("  ")]
        words = [w for w in words if not w.startswith("  ")]
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        texts = ["".join(g) for g in groups]
        originals = [t[1:] for t in texts]  # SentencePiece marks the first space by itself
        found = [e.ids for e in self.word.encode_batch_fast([t.replace(" ", MARK) for t in texts], add_special_tokens=False)]
        back = self.word.decode_batch(found, skip_special_tokens=False)
        right = self.original.encode(originals, num_threads=1)
        for i, group in enumerate(groups):
            ids = np.array(found[i], "<i4")
            starts = np.flatnonzero(self.opens[ids])
            if found[i] == right[i] and back[i] == originals[i] and len(starts) == len(group):
                data = ids.tobytes()
                cuts = pairwise([*(starts * 4).tolist(), len(data)])
                self.known.update(zip(group, [data[a:b] for a, b in cuts], strict=True))
            else:
                alone += group
        each, back = self._checked(self.word, [w.replace(" ", MARK) for w in alone], [w[1:] for w in alone])
        self.known.update((w, np.array(i, "<i4").tobytes()) for w, i in zip(alone, each, strict=True))
        self.changed.update(w for w, b in zip(alone, back, strict=True) if w[1:] != b)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether decoding them gives the text back."""
        if not self.by_word or any(MARK in t for t in texts):
            ids, back = self._checked(self.whole, texts, texts)
            return [np.array(i, np.int32) for i in ids], [a == b for a, b in zip(back, texts, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known, self.changed = {}, set()
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        if " " not in self.known:  # one space at the end of a text; SentencePiece marks no empty text
            self.known[" "] = np.array(self.word.encode(MARK, add_special_tokens=False).ids, "<i4").tobytes()
        self._learn(list(set().union(*split).difference(self.known)))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]
        return found, [self.changed.isdisjoint(words) for words in split]


def encode(docs: DataFrame, model: bytes, text_col: str = "text", threads: int = 2, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text, and ``restored``: whether decoding them gives
    the text back.

    NULL and empty texts have no ids and count as restored. Begin and end marks are not added. Existing columns keep their values; the new ones get a free name if theirs is taken.
    """
    ids_col = free_name(docs, ids_col)
    same_col = free_name(docs, "restored")
    names, place = [*docs.columns, ids_col, same_col], docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        tokenizer = resident(shared, lambda: WordEncoder(shared.value["model"]))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(place).to_pylist()]
                ids, same = tokenizer.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, flat), pa.array(same, pa.bool_())], names=names
                )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kept}, `{ids_col}` array<int>, `{same_col}` boolean")


def decode(rows: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of their ids; NULL ids give a NULL text."""
    text_col = free_name(rows, text_col)
    names, place = [*rows.columns, text_col], rows.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build(model)
        for batch in batches:
            ids = batch.column(place).to_pylist()
            texts = tokenizer.decode_batch([i or [] for i in ids], skip_special_tokens=False)
            texts = pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kept}, `{text_col}` string")
