"""Token counts of whole texts, mostly without running the tokenizer.

Before the job starts, every vocabulary string is encoded on its own; those that come back as a single
token are proven shortcuts. In the job, a pre-token found among them counts one. Only the
rest goes through the merge rules, each distinct one once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.word_bpe import WordBPE, resident


#: Some token id.
ANY = bytes(4)


class TokenCounter(WordBPE):
    """Counts tokens like the tokenizer library does for the JSON text ``spec``."""

    def __init__(self, spec: str, single: frozenset[str] = frozenset()):
        super().__init__(spec)
        self.single = single

    def prove(self) -> frozenset[str]:
        """The vocabulary strings that the library encodes as one token when they stand alone."""
        back = {c: b for b, c in self.alphabet.items()}
        suffix = len(self.library.model.end_of_word_suffix)
        strings = []
        for token, i in self.library.get_vocab().items():
            raw = bytes(back.get(c, 0) for c in token[:-suffix]) if self.ends[i] else b""
            text = raw.decode("utf-8", "ignore")
            if text and text.encode() == raw and self.pattern.findall(text) == [text]:
                strings.append(text)
        alone = self.library.encode_batch_fast(strings, add_special_tokens=False)
        return frozenset(s for s, e in zip(strings, alone, strict=True) if len(e.ids) == 1)

    def merge(self, pretokens: list[str]) -> list[bytes]:
        """Ids of each pre-token, where all that matters is their number."""
        merged = iter(super().merge([p for p in pretokens if p not in self.single]))
        return [ANY if p in self.single else next(merged) for p in pretokens]

    _learn_ascii = WordBPE._learn_each  # merges only what is no shortcut


def count_tokens(docs: DataFrame, spec: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``spec`` is the JSON text of a tokenizer. NULL counts as empty: no bytes, no tokens. Repeated rows are
    each counted; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"spec": spec, "single": TokenCounter(spec).prove()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = resident(shared, lambda: TokenCounter(shared.value["spec"], shared.value["single"]))
        for batch in batches:
            ends = [ends for _, ends in counter.encode(batch.column(1))]
            counts = pa.array(np.concatenate([np.diff(e, prepend=0) for e in ends]) if ends else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], names=["id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col), F.col(text_col), size.alias("_n")).mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
