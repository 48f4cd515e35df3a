"""Length-limited canonical Huffman codes for token ids, with table-driven parallel decoding."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints. Decoding runs through all stretches between checkpoints side by side.
STRETCH = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive ``counts``, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        is_leaf.append(rank < n)
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for flags in reversed(is_leaf):
        used = int(flags[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Codes follow from the lengths alone: shorter first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = np.asarray(ids, np.uint32), np.asarray(lengths, np.uint8)

    @classmethod
    def fit(cls, ids: np.ndarray, counts: np.ndarray) -> Codebook:
        limit = max(16, int(np.ceil(np.log2(max(2, len(ids))))) + 2)  # at most 25 fit the decoder's window
        return cls(ids, code_lengths(np.asarray(counts), limit))

    def _codes(self) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.lexsort((self.ids, self.lengths))
        widest = int(self.lengths.max(initial=1))
        share = np.uint64(1) << (widest - self.lengths[order]).astype(np.uint64)
        first = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64) if len(order) else share
        return order, first, widest

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        order, first, widest = self._codes()
        size = int(self.ids.max(initial=0)) + 1
        code, length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        code[self.ids[order]] = first >> (widest - self.lengths[order]).astype(np.uint64)
        length[self.ids] = self.lengths
        return code, length

    def decoder(self) -> tuple[np.ndarray, np.ndarray, int]:
        order, first, widest = self._codes()
        repeats = 1 << (widest - self.lengths[order].astype(np.int64))
        ids, length = np.zeros(1 << widest, np.uint32), np.ones(1 << widest, np.int64)
        ids[: repeats.sum()] = np.repeat(self.ids[order], repeats)
        length[: repeats.sum()] = np.repeat(self.lengths[order], repeats)
        return ids, length, widest


def encode(ids: np.ndarray, encoder: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` and the bit offset of every ``STRETCH``-th one."""
    code, length = encoder[0][ids], encoder[1][ids]
    end = np.cumsum(length)
    start = end - length
    window = code << (32 - length - (start & 7)).astype(np.uint64)
    size = (int(end[-1]) if len(end) else 0) // 8 + 5
    out = np.zeros(size)
    for k in range(4):
        out += np.bincount((start >> 3) + k, weights=((window >> np.uint64(24 - 8 * k)) & np.uint64(255)).astype(np.float64), minlength=size)
    return out.astype(np.uint8).tobytes(), start[::STRETCH].astype("<u8")


def decode(data: bytes, checkpoints: np.ndarray, count: int, decoder: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``count`` ids that ``encode`` was given."""
    ids, length, widest = decoder
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    raw = np.concatenate([raw, np.zeros(4, np.uint32)])
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at, out = checkpoints.astype(np.int64), np.empty((len(checkpoints), STRETCH), np.uint32)
    last = len(window) - 1
    for step in range(min(STRETCH, count)):
        entry = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - widest)
        out[:, step] = ids[entry]
        at += length[entry]
    return out.ravel()[:count] if count >= STRETCH else out[:, :count].ravel()
