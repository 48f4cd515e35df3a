"""Near-duplicate detection on sets of word shingles, with SetSketch registers.

Each set gets a sketch (Ertl, 2021): for every register, the smallest of its shingles' hashed values, truncated to
exponentially spaced steps. Similar sets agree in many registers, so documents that agree in a whole band of
them are candidates. All registers of two candidates together give the likelihood of each possible similarity; pairs
that may be similar enough are confirmed on their full sets.

Documents of a band first meet its leader only. Bands that hold several groups after that are compared tile by tile, where a
task returns just enough links to join what belongs together. No step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.components import components
from storetag.llm.frames import saved

#: Candidates agree in all ROWS registers of one of the BANDS bands. A pair of similarity 0.85 does so in all but 1 of 100,000 cases.
BANDS, ROWS = 25, 6
REGISTERS = BANDS * ROWS
#: Steps between register values, and the rate of the hashed values.
BASE, RATE = 1.001, 20.0
#: How far (in log likelihood) a similarity may lie below the best one and still count as possible.
DOUBT = 8.0
#: Shingles whose registers are computed together; shingles in a tile, in expectation (a sketch counts as SKETCH of them).
CHUNK, TILE, SKETCH = 1 << 17, 1 << 17, 40
#: Leaders that each document is compared with at first.
LEADERS = 4


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted XXH64 values of the distinct runs of ``size`` words; a shorter text is one run, a blank one has none.

    Words are split at ASCII white space after lower-casing A-Z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = (ends[size - 1 :] - 1).tolist() or [len(joined)]
    first = [0, *ends[: len(last) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(first, last, strict=True)), np.uint64, len(last)))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Sketches of non-empty sets, one row each."""
    factors = np.random.default_rng(12).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full((len(sets), REGISTERS), 2**64 - 1, np.uint64)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    every = np.concatenate(sets)
    for low in range(0, len(every), CHUNK):
        part = every[low : low + CHUNK]
        some = np.arange(np.searchsorted(ends, low, "right"), np.searchsorted(ends, low + len(part), "left") + 1)
        starts = np.maximum(ends[some] - sizes[some] - low, 0)
        for i, factor in enumerate(factors):
            least[some, i] = np.minimum(least[some, i], np.minimum.reduceat(part * factor, starts))
    value = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _log_likelihood(similarity, more, less, same, u, v):
    """Of seeing so many registers that are more, less and the same, for sets with shares u and v of both sizes together."""
    def chance(x):
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    a, b = chance(u - v * similarity), chance(v - u * similarity)
    return more * np.log(a) + less * np.log(b) + same * np.log(np.maximum(1 - a - b, 1e-12))


def maybe_similar(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Estimated similarity of each pair of sketches; -1 where ``percent`` is out of the question."""
    found = np.full(len(a), -1.0)
    same = (a == b).sum(axis=1)
    # the sizes alone may rule a pair out, and so do too few equal registers
    fit = np.flatnonzero((100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)) & (200 * same >= percent * REGISTERS))
    if len(fit):
        more = (a[fit] > b[fit]).sum(axis=1)
        same, u = same[fit], size_a[fit] / (size_a[fit] + size_b[fit])
        v = 1 - u
        most = np.minimum(u / v, v / u)
        grid = np.linspace(0, 1, 65)[:, None] * most
        scores = _log_likelihood(grid, more, REGISTERS - more - same, same, u, v)
        wanted = _log_likelihood(np.minimum(percent / 100, most), more, REGISTERS - more - same, same, u, v)
        best = grid[scores.argmax(axis=0), np.arange(len(fit))]
        found[fit] = np.where((best >= percent / 100) | (scores.max(axis=0) - wanted <= DOUBT), best, -1.0)
    return found


def _sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, size of the shingle set, its ``digest`` and its ``sketch`` (NULL if empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            full = [s for s in sets if len(s)]
            rows = iter(registers(full)) if full else iter(())
            sketches = [next(rows).tobytes() if len(s) else None for s in sets]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            out = [pa.array(ids, kind), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            return pa.RecordBatch.from_arrays(out, names=["id", "size", "digest", "sketch"])

        for batch in batches:
            kind = batch.column(0).type
            ids, sets, held = [], [], 0
            for i, text in zip(*batch.columns, strict=True):
                ids.append(i.as_py())
                sets.append(shingle_set(text.as_py(), shingle))
                held += len(sets[-1])
                if held > CHUNK:
                    yield flush()
                    ids, sets, held = [], [], 0
            if ids:
                yield flush()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, size long, digest binary, sketch binary")


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``node`` and its shingle set, read from one document of each node."""
    texts = docs.select(F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"))
    wanted = nodes.select(F.xxhash64("first").alias("key"), "node", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for node, digest, text in zip(*batch.columns, strict=True):
                values = shingle_set(text.as_py(), shingle).tobytes()
                if xxhash.xxh3_128_digest(values) == digest.as_py():  # else another document with the same id
                    found.append((node.as_py(), values))
            nodes, sets = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    found = texts.join(wanted, "key").select("node", "digest", "text").mapInArrow(run, "node long, shingles binary")
    return saved(found, "shingle-sets")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` percent or more of all their values in common."""
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in (2, 3))
            keep = [similar(x, y, percent) for x, y in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(run, "a long, b long")


def _estimated(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
            guess = maybe_similar(a, batch["size_a"].to_numpy(), b, batch["size_b"].to_numpy(), percent)
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(guess)], names=["a", "b", "guess"])
            yield out.filter(pa.array(guess >= 0))

    return run


def _leader_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each node with the most similar leaders of its bands."""
    pairs = members.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    side = nodes.select("node", "size", "sketch")
    both = pairs.join(side.toDF("a", "size_a", "sketch_a"), "a").join(side.toDF("b", "size_b", "sketch_b"), "b")
    found = both.mapInArrow(_estimated(percent), "a long, b long, guess double")
    # a node has one leader for each band at most
    best = F.slice(F.sort_array(F.collect_list(F.struct("guess", "b")), asc=False), 1, LEADERS)
    return found.groupBy("a").agg(F.explode(best).alias("best")).select("a", "best.b")


def _links_in_tiles(percent: int):
    """Links between groups, confirmed on full sets: just enough to join what belongs together.

    A pair counts in the first band that it shares, and once only if both nodes ask.
    """
    def side(column: pa.StructArray):
        nodes, roots, sizes = (column.field(c).to_numpy() for c in ("node", "root", "size"))
        sketches = np.frombuffer(b"".join(column.field("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
        return nodes, roots, sizes, sketches, [np.frombuffer(s, np.uint64) for s in column.field("shingles").to_pylist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def group(root: int) -> int:
            while root in joined:
                root = joined[root]
            return root

        for batch in batches:
            links = []
            for band, largest, asking, listed in zip(batch["band"].to_pylist(), batch["largest"].to_pylist(), batch["asking"], batch["listed"], strict=True):
                nodes, roots, sizes, sketches, sets = side(asking.values)
                others = side(listed.values)
                for i, (node, root) in enumerate(zip(nodes.tolist(), roots.tolist(), strict=True)):
                    new = (others[1] != root) & ((others[1] == largest) | (others[0] > node))
                    new &= ~(others[3][:, :band] == sketches[i, :band]).all(axis=2).any(axis=1)
                    at = np.flatnonzero(new)
                    each = np.full(len(at), i)
                    guess = maybe_similar(sketches[each].reshape(-1, REGISTERS), sizes[each], others[3][at].reshape(-1, REGISTERS), others[2][at], percent)
                    for j in at[np.argsort(-guess, kind="stable")[: (guess >= 0).sum()]].tolist():
                        one, two = group(root), group(int(others[1][j]))
                        if one != two and similar(sets[i], others[4][j], percent):
                            joined[one] = two
                            links.append((node, int(others[0][j])))
            u, v = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["a", "b"])

    return run


def _links_left(members: DataFrame, nodes: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links that still join groups of a band. All but its largest group ask; all its members are listed."""
    here = members.join(roots, "node", "left").select("key", "band", "node", "weight", F.coalesce("root", "node").alias("root"))
    groups = here.groupBy("key", "root").agg(F.count("*").alias("c"))
    apart = groups.groupBy("key").agg(F.max_by("root", F.struct("c", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    here = here.join(apart.select("key", "largest"), "key").join(nodes.select("node", "size", "sketch"), "node").join(sets, "node")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / TILE)).alias("part")
    rows = saved(here.select("key", "band", part, "largest", F.struct("node", "root", "size", "sketch", "shingles").alias("row")), "bands-apart")
    listed = rows.groupBy("key", "part").agg(F.collect_list("row").alias("listed")).drop("part")
    asking = rows.where("row.root != largest").groupBy("key", "part", "band", "largest").agg(F.collect_list("row").alias("asking")).drop("part")
    return asking.join(listed, "key").select("band", "largest", "asking", "listed").mapInArrow(_links_in_tiles(percent), "a long, b long")


def similar_sets(docs: DataFrame, shingle: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by similar sets of ``shingle``-word runs of their whole texts.

    Two documents are linked when their sets have ``percent`` percent or more of all their runs in common. Returns one row
    per document: id, ``n_shingles`` (size of the set), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is its own). Texts with fewer words are one run; NULL and blank texts have none and are linked with
    nothing. NULL ids are ignored in the minimum unless there are no others. Rows that repeat an id are documents of
    their own; other columns are ignored.
    """
    rows = saved(_sketches(docs, shingle, id_col, text_col), "sketches")
    full = rows.where("size > 0").groupBy("digest", "size", "sketch").agg(F.min("id").alias("first"))
    nodes = saved(full.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    bands = F.posexplode(F.array(*[F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS) for i in range(BANDS)]))
    keys = nodes.select("node", "size", bands.alias("band", "values")).select("node", "size", "band", F.xxhash64("band", "values").alias("key"))
    shared = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.sum(F.col("size") + SKETCH).alias("weight"), F.min_by("node", F.xxhash64("key", "node")).alias("leader")
    ).where("n > 1")
    members = saved(keys.drop("size").join(shared, "key"), "bands")
    sets = _full_sets(docs, nodes.join(members.select("node").distinct(), "node"), shingle, id_col, text_col)
    links = saved(_confirmed(_leader_pairs(members, nodes, percent), sets, percent), "similar-pairs")
    links = links.union(saved(_links_left(members, nodes, sets, components(links), percent), "similar-pairs"))
    roots = components(links)
    found = nodes.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root"))
    least = found.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = found.join(least, "root").select("digest", "component_id")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    out = rows.drop("sketch").join(groups, "digest", "left").withColumn("component_id", component)
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
