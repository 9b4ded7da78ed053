"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. Every text becomes a set of word shingles and a signature of one byte per
   hash function.  Texts with equal sets form one class, so exact copies cost
   nothing further.
2. The forest is a number of sorted orders of the signatures, each starting at
   another hash.  Neighbours with a common prefix form a region; long regions
   are searched in overlapping pieces.  Inside a region, signatures that look
   alike are tied into families.
3. Families get their texts back and are compared on full sets.  A family too
   large for one task is compared in blocks: first each block with the family's
   most central members, which connects most of it, then whatever is not
   connected yet with every block.
4. Confirmed links are joined into groups by connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.graph import connected_components
from vigil.llm.tables import documents, stored
from vigil.llm.words import find_words, mix, ranges, runs_of, slices

ORDERS = 20
PREFIX = 4
HASHES = ORDERS * PREFIX
REGION = 16384
#: Texts that one task compares; a text counts once for every ``TEXT`` shingles, so that long ones fit into memory too.
FAMILY = 4096
TEXT = 1000
CENTRAL = 16
_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, A-Z folded to a-z.

    A text with fewer words has its whole word sequence as its only shingle.
    """
    words = find_words(texts, fold_case=True)
    grams, out = runs_of(words.hashes, size), []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        else:
            out.append(runs_of(words.hashes[a:b], int(b - a)) + np.uint64(1) if b > a else words.hashes[:0])
    return out


def _node(shingles: np.ndarray) -> int:
    """One signed 64-bit name for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte per hash function for each non-empty set."""
    flat, starts = np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    out = np.empty((len(sets), HASHES), np.uint8)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = mix(np.minimum.reduceat(flat * factor, starts)).astype(np.uint8)
    return out


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                full = [s for s in sets if len(s)]
                signs = iter(_signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([next(signs).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "node", "signature"],
                )

    return run


def _forest(nodes: DataFrame) -> DataFrame:
    """Every node once per order, sorted by the signature as that order reads it."""
    rows = nodes.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    key = F.concat(
        F.unhex(F.lpad(F.hex("turn"), 2, "0")),
        F.expr(f"substring(signature, turn * {PREFIX} + 1, {HASHES})"),
        F.expr(f"substring(signature, 1, turn * {PREFIX})"),
    )
    return rows.select(key.alias("key"), "node").repartitionByRange("key").sortWithinPartitions("key")


def _regions(keys: np.ndarray, depth: int, limit: int) -> Iterator[tuple[int, int]]:
    """Spans of sorted keys that share ``depth`` bytes; those of over ``limit`` rows as pieces that overlap by an eighth."""
    cuts = np.flatnonzero((keys[1:, :depth] != keys[:-1, :depth]).any(1)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
        shared = limit // 8 if b - a > limit else 1
        yield from ((x, min(b, x + limit)) for x in range(a, b - shared, limit - shared))


def _sorted_regions(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Keys, nodes and region spans of a sorted partition, piece by piece; a region is not cut by a batch's end."""
    keys, nodes = np.zeros((0, HASHES + 1), np.uint8), np.zeros(0, np.int64)
    for batch in batches:
        flat = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, HASHES + 1)
        keys, nodes = np.concatenate([keys, flat]), np.concatenate([nodes, batch.column("node").to_numpy()])
        same = (keys[:, : PREFIX + 1] == keys[-1, : PREFIX + 1]).all(1) if len(keys) else np.zeros(0, bool)
        done = keep = len(keys) - int(same.sum())
        if len(keys) - done > 4 * limit:
            done, keep = len(keys), len(keys) - limit // 8
        if done:
            yield keys[:done], nodes[:done], list(_regions(keys[:done], PREFIX + 1, limit))
        keys, nodes = keys[keep:], nodes[keep:]
    if len(keys):
        yield keys, nodes, list(_regions(keys, PREFIX + 1, limit))


def _spanning(signatures: np.ndarray, least_alike: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all signatures tied by agreeing in at least ``least_alike`` hashes."""
    left, rest = np.arange(len(signatures)), signatures.T.copy()
    while len(left):
        root, queue = int(left[0]), [int(left[0])]
        left, rest = left[1:], rest[:, 1:]
        while queue and len(left):
            alike = (rest == signatures[queue.pop()][:, None]).view(np.uint8).sum(0, dtype=np.uint8) >= least_alike
            if alike.any():
                found = left[alike].tolist()
                left, rest = left[~alike], rest[:, ~alike]
                queue.extend(found)
                yield from ((root, x) for x in found)


_EDGES = "a long, b long"


def _edge_batch(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _families(least_alike: int):
    """Tie together the signatures of each region that agree in at least ``least_alike`` hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes, spans in _sorted_regions(batches, REGION):
            if not spans:
                continue
            starts, sizes = np.array(spans).T[0], np.diff(np.array(spans))[:, 0]
            pairs = starts[sizes == 2]
            pairs = pairs[(keys[pairs, 1:] == keys[pairs + 1, 1:]).sum(1) >= least_alike]
            a, b = nodes[pairs].tolist(), nodes[pairs + 1].tolist()
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                # Every order reads the hashes from another place on, which changes no count of equal ones.
                for x, y in _spanning(keys[start : start + size, 1:], least_alike):
                    a.append(int(nodes[start + x]))
                    b.append(int(nodes[start + y]))
            yield _edge_batch(a, b)

    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(family, node, score): in how many hashes a signature equals the family's usual one."""
    for batch in batches:
        own, usual = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("signature", "usual"))
        yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("node"), pa.array((own == usual).sum(1))], ["family", "node", "score"])


def _central(members: DataFrame) -> DataFrame:
    """(family, node) of each family's ``CENTRAL`` members that are most like the rest.

    The most frequent value of each hash, among some 256 members, makes up the
    usual signature; a text that many others were copied from comes closest.
    """
    some = members.where("pmod(xxhash64(node), n) < 256").withColumn("at", F.explode(F.sequence(F.lit(1), F.lit(HASHES))))
    values = some.groupBy("family", "at", F.expr("hex(substring(signature, at, 1))").alias("value")).count()
    most = values.groupBy("family", "at").agg(F.max(F.struct("count", "value"))["value"].alias("value"))
    usual = most.groupBy("family").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("all"))
    usual = usual.select("family", F.expr("unhex(array_join(transform(all, x -> x.value), ''))").alias("usual"))
    scored = members.join(usual, "family").select("family", "node", "signature", "usual")
    scored = scored.mapInArrow(_agreement, "family long, node long, score long")
    order = Window.partitionBy("family").orderBy(F.desc("score"), "node")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRAL).select("family", "node")


def linked(sets: list[np.ndarray], percent: int, joined: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Spanning links of the graph in which sets with Jaccard similarity of ``percent`` or more are joined.

    Exact: a search from each set compares it, through an index of shingles,
    with all sets not reached yet, so large groups of alike sets stay cheap.
    Sets marked in ``joined`` are known to be connected with each other: no
    search starts from them, and one link to any of them is enough.
    """
    joined = np.zeros(len(sets), bool) if joined is None else joined
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bounds, n_shingles = np.r_[0, np.cumsum(sizes)], len(held)
    left, waiting, some_joined = np.ones(len(sets), bool), int((~joined).sum()), bool(joined.any())

    def index() -> tuple[np.ndarray, np.ndarray]:
        keep = left[owner] & (held[shingle] > 1)
        order = np.argsort(shingle[keep], kind="stable")
        return owner[keep][order], np.r_[0, np.cumsum(np.bincount(shingle[keep], minlength=n_shingles))]

    (holders, first), indexed = index(), waiting
    for root in np.flatnonzero(~joined).tolist():
        if not left[root]:
            continue
        left[root], queue, waiting = False, [root], waiting - 1
        while queue and (waiting or some_joined):
            x = queue.pop()
            own = shingle[bounds[x] : bounds[x + 1]]
            common = np.bincount(holders[ranges(first[own], first[own + 1] - first[own])], minlength=len(sets))
            found = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[x] - common)))
            if some_joined:
                yield from ((x, int(y)) for y in found[joined[found]][:1])
                found = found[~joined[found]]
            left[found] = False
            waiting -= len(found)
            queue.extend(found.tolist())
            yield from ((root, int(y)) for y in found)
            if waiting < indexed // 2:
                (holders, first), indexed = index(), waiting


def _compare(size: int, percent: int):
    """Links within each unit of rows (unit, node, joined, text), which arrive sorted by unit; see ``linked`` for ``joined``."""

    def links(sets: dict[int, np.ndarray], joined: set[int]) -> pa.RecordBatch:
        nodes = list(sets)
        found = list(linked(list(sets.values()), percent, np.array([x in joined for x in nodes]))) if len(sets) > 1 else []
        return _edge_batch([nodes[x] for x, _ in found], [nodes[y] for _, y in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, sets, joined = None, {}, set()
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingle_sets(part.column("text"), size)
                for u, node, known, shingles in zip(*(part.column(c).to_pylist() for c in ("unit", "node", "joined")), found):
                    if u != unit:
                        yield links(sets, joined)
                        unit, sets, joined = u, {}, set()
                    if len(shingles) and _node(shingles) == node:  # else another text under the same doc_id
                        sets[node] = shingles
                        if known:
                            joined.add(node)
        yield links(sets, joined)

    return run


def _links_across(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect families too large for one task, from rows (family, node, signature, load, n) with the family's load n.

    No link between two parts is missed: all of a family but its largest
    connected part is compared with every block.  ``compare`` finds the links
    within each unit of rows (unit, node, joined).
    """
    half = max(1, FAMILY // 2)
    blocks = members.withColumn("blocks", F.ceil(F.col("n") / half).cast("int"))
    own = blocks.select("family", "node", F.expr("cast(pmod(xxhash64(node), blocks) as int)").alias("block"))
    sizes = blocks.select("family", "blocks").distinct()
    everywhere = _central(members).join(sizes, "family").select("family", "node", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    first = own.union(everywhere).select(F.xxhash64("family", "block").alias("unit"), "node", F.lit(False).alias("joined"))
    links = stored(compare(first), "first-links")

    parts = members.select("family", "node", "load").join(connected_components(links), "node", "left")
    largest = parts.where("root is not null").groupBy("family", "root").count().groupBy("family").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    parts = parts.join(largest, "family", "left").select("family", "node", "load", F.expr("coalesce(root = largest, false)").alias("joined"))
    parts = stored(parts, "parts")
    sizes = parts.groupBy("family").agg(
        F.expr(f"cast(ceil(sum(if(joined, 0, load)) / {half}) as int)").alias("open"), F.expr(f"cast(ceil(sum(if(joined, load, 0)) / {half}) as int)").alias("closed")
    )
    # Blocks 0 to open - 1 hold what is not connected yet; each meets every other block once, and itself.
    dealt = parts.join(sizes.where("open > 0"), "family").withColumn(
        "block", F.expr("cast(if(joined, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) as int)")
    )
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, if(joined, open, open + closed) - 1)")))
    rest = dealt.select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "node", "joined")
    return links.union(compare(rest))


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set),
    component_id (the smallest doc_id reachable over links) and kept (whether
    that is the document itself).  Null and blank texts have no shingles and
    link with nothing.  Rows that repeat a doc_id share its name in the result;
    a null doc_id is never a group's name.  Texts that only rows without a
    doc_id hold link with equal texts alone.
    """
    signed = stored(
        docs.select("doc_id", "text").mapInArrow(_sign(shingle_size), "doc_id long, n_shingles long, node long, signature binary"),
        "signatures",
    )
    classes = signed.where("node is not null").groupBy("node")
    load = F.ceil(F.first("n_shingles") / TEXT).cast("long")
    nodes = stored(classes.agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), load.alias("load")), "nodes")

    threshold = percent / 100
    slack = 4.5 * (threshold * (1 - threshold) / HASHES) ** 0.5
    ties = _forest(nodes).mapInArrow(_families(int((threshold - slack) * HASHES)), _EDGES)
    families = connected_components(ties)
    sizes = families.join(nodes.select("node", "load"), "node").groupBy("root").agg(F.sum("load").alias("n"))
    families = stored(families.join(sizes, "root").select("node", F.col("root").alias("family"), "n"), "families")

    def compare(units: DataFrame) -> DataFrame:
        members = nodes.select("node", "doc_id").join(units, "node")
        texts = docs.select("doc_id", "text").join(members, "doc_id")
        rows = texts.select("unit", "node", "joined", "text").repartition("unit").sortWithinPartitions("unit")
        return rows.mapInArrow(_compare(shingle_size, percent), _EDGES)

    links = compare(families.where(F.col("n") <= FAMILY).select(F.col("family").alias("unit"), "node", F.lit(False).alias("joined")))
    large = families.where(F.col("n") > FAMILY)
    if not large.isEmpty():
        links = links.union(_links_across(stored(large.join(nodes.select("node", "signature", "load"), "node"), "large-families"), compare))
    groups = connected_components(links)

    named = nodes.select("node", "doc_id").join(groups, "node")
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "root").select("node", "component_id")
    own = nodes.select("node", F.col("doc_id").alias("class_id"))
    return (
        signed.drop("signature")
        .join(own.join(named, "node", "left"), "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller doc_id."""
    dropped = near_duplicates(docs, shingle_size, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85% of their three-word shingles."""
    return near_duplicates(documents(spark, sf_dir), shingle_size=3, percent=85)
