"""Fast, exact use of byte-pair tokenizers that never join words across white space.

The library spends most of its time on words it has seen before and on tracking character offsets.
Here each distinct word is encoded once: unknown words are cut into pre-tokens, all of which go to the
library's merge model in one call, and the result is remembered. Words of ASCII characters, nearly all in most
corpora, take this way as whole Arrow arrays, without Python code for each word.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from tokenizers import Tokenizer

#: Words of these characters alone are unchanged by NFC and cut alike by any Unicode version.
_PLAIN = regex.compile(r"[\x21-\x7e¡-ɏ]+").fullmatch
#: Words remembered between batches; the most frequent ones come early and stay.
REMEMBERED = 200_000


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 bytes stand
    for themselves, the others follow from code point 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in shown else next(rest)) for b in range(256)}


def resident(shared: Broadcast, build: Callable[[], object]):
    """What ``build`` returns, made once per Python worker: the broadcast dictionary outlives a task."""
    held = shared.value
    if "built" not in held:
        held["built"] = build()
    return held["built"]


class WordBPE:
    """Encodes texts like ``tokenizers`` does for the JSON text ``spec``, without added special tokens.

    Token ids are handled as bytes, four to an id, lowest first.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"].lower() for t in config["added_tokens"]]
        suffix = config["model"].get("end_of_word_suffix")
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s.get("invert")]
        if not suffix or len(patterns) != 1 or {"type": "Lowercase"} not in (config["normalizer"] or {}).get("normalizers", []):
            raise ValueError("the tokenizer must lower-case, split by one pattern and mark word ends")
        self.pattern, self.cut = regex.compile(patterns[0]), patterns[0]
        self.model = Tokenizer.from_str(json.dumps(config | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        self.alphabet = {b: c for b, c in _byte_alphabet().items() if b != 32}
        vocab = self.library.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for t, i in vocab.items() if t.endswith(suffix)]] = True
        self.known = pa.array([""])
        self.data, self.starts, self.sizes = b"", np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _whole(self, text: str) -> bytes:
        """Ids straight from the library."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merge(self, pretokens: list[str]) -> list[bytes]:
        """Ids of each pre-token, by the merge rules alone."""
        groups = [" ".join(pretokens[i : i + 500]) for i in range(0, len(pretokens), 500)]
        groups = [g.encode().decode("latin-1").translate(self.alphabet) for g in groups]
        found = self.model.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found]) if found else np.empty(0, "<u4")
        ends, data = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words."""
        lower = [w.lower() if _PLAIN(w) else None for w in words]
        cut = [w and ((w,) if w.isalpha() else self.pattern.findall(w)) for w in lower]
        parts = list(set(chain.from_iterable(filter(None, cut))))
        find = dict(zip(parts, self.merge(parts), strict=True))
        return [
            self._whole(w) if c is None else find[c[0]] if len(c) == 1 else b"".join([find[p] for p in c])
            for w, c in zip(words, cut, strict=True)
        ]

    def _learn_each(self, words: pa.Array) -> tuple[bytes, np.ndarray]:
        """The ids of some distinct words in a row, and how many each word has."""
        learned = self._learn(words.to_pylist())
        return b"".join(learned), np.fromiter(map(len, learned), np.int64, len(learned)) // 4

    def _learn_ascii(self, words: pa.Array) -> tuple[bytes, np.ndarray]:
        """The same for lower-case words of visible ASCII characters, which byte-level vocabularies hold as they are."""
        if not len(words):
            return b"", np.empty(0, np.int64)
        pretokens = pc.replace_substring_regex(words, self.cut, r"\0 ")
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(words), 500), len(words)], pa.int32()), pretokens)
        found = self.model.encode_batch_fast(pc.binary_join(groups, "").to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
        last = np.cumsum(pc.count_substring(pretokens, " ").to_numpy()) - 1
        return ids.tobytes(), np.diff(np.flatnonzero(self.ends[ids])[last] + 1, prepend=0)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time, the ids of all of them in a row and where each whole text ends in it.
        NULL counts as empty."""
        for at in range(0, len(texts), 2000):
            raw = pc.fill_null(texts.slice(at, 2000), "")
            lower = pc.ascii_lower(raw)
            # the library finds special strings in the raw text, before any other step
            special = np.zeros(len(raw), bool)
            for mark in self.special:
                special |= pc.match_substring(lower, mark).to_numpy(zero_copy_only=False)
            if special.any():
                lower = pc.if_else(pa.array(special), "", lower)
            ids, ends = self._join(pc.ascii_split_whitespace(lower))
            if special.any():
                parts = np.split(ids, ends[:-1])
                for i in np.flatnonzero(special):
                    parts[i] = np.frombuffer(self._whole(raw[i].as_py()), "<u4")
                ids, ends = np.concatenate(parts), np.cumsum(list(map(len, parts)))
            yield ids, ends

    def _join(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        found = texts.flatten().dictionary_encode()
        words, place = found.dictionary, found.indices.to_numpy()
        at = pc.index_in(words, value_set=self.known)
        new = np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False))
        fresh = words.take(pa.array(new))
        simple = pc.match_substring_regex(fresh, "^[!-~]+$")
        first, rest = fresh.filter(simple), fresh.filter(pc.invert(simple))
        (data, added), (more, others) = self._learn_ascii(first), self._learn_each(rest)
        # where the ids of each distinct word start, and how many there are
        held, added, fresh = len(self.data) // 4, np.concatenate([added, others]), pa.concat_arrays([first, rest])
        data = b"".join([self.data, data, more])
        starts, sizes = np.concatenate([self.starts, held + np.cumsum(added) - added]), np.concatenate([self.sizes, added])
        entry = at.fill_null(0).to_numpy().astype(np.int64)
        simple = simple.to_numpy(zero_copy_only=False)
        entry[np.concatenate([new[simple], new[~simple]])] = len(self.known) + np.arange(len(new))
        if len(self.known) < REMEMBERED:
            self.known, self.data, self.starts, self.sizes = pa.concat_arrays([self.known, fresh]), data, starts, sizes
        n = sizes[entry][place]
        ends = np.cumsum(n)
        take = np.repeat(starts[entry][place] - ends + n, n)
        take += np.arange(len(take))
        ends = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False))]
        return np.frombuffer(data, "<u4")[take], ends
