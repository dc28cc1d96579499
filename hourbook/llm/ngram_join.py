"""Documents that share most of their word shingles, joined exactly.

The overlaps are those of a sparse matrix product: documents by shingles,
times its transpose.  Size bounds keep it small.  Two sets of sizes a <= b can
reach the asked similarity only if they differ in at most H shingles, and H
follows from the sizes.  So the columns are dealt into more than H bands by
hash: at least one band then holds the same shingles in both documents.  It is
also among the H + 1 fullest bands of one of them, and so of both.
Documents that agree in no band are never multiplied.  Those that do are
multiplied block by block, panel after panel of columns, dropping documents
that can no longer reach their bound.

Only connectivity is kept: a block returns at most one link per document, so
a large group of near copies does not turn into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.components import connected_components, written
from hourbook.llm.shingles import mix, shingle_sets
from hourbook.session import ship_package
from hourbook.sources.tables import table_path

# Documents and shingles that one block of the product may hold.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1 << 20
# Columns multiplied at a time.
PANEL = 2048
# Candidates (16 bytes each) are broadcast up to this number; beyond it they are joined by shuffle.
BROADCAST_ROWS = 2_000_000
# Bands sent on at a time.
BAND_ROWS = 1 << 18


def most_different(largest: int, percent: int) -> int:
    """Shingles in which two linked sets can differ, neither having more than ``largest``."""
    return 2 * largest * (100 - percent) // (100 + percent)


def size_classes(largest: int, percent: int) -> list[int]:
    """Lower bounds of classes such that linked sets are in the same or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(_next_class(bounds[-1], percent))
    return bounds


def _next_class(low: int, percent: int) -> int:
    return max(low + 1, -(-low * 100 // percent), low * 3 // 2)


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two linked, different sets share at least one; the lowest byte is the size class.

    Sets of one class meet in its bands, and those of two neighbouring classes
    in the bands of the upper one.  Bands are taken from the fullest on, the
    first of equals: a band that is the same in both sets has the same place
    in this order, so each set needs only one more than can differ.  A single
    frequent phrase fills no band and brings nobody together.
    """
    size = len(shingles)
    bounds = size_classes(size, percent)
    own, keys, largest = len(bounds) - 2, [], size * 100 // percent
    for level in (own, own + 1):
        low = bounds[level]
        high = _next_class(low, percent)
        differing = (size + min(largest, high - 1)) * (100 - percent) // (100 + percent)
        if largest < low or not differing:
            continue  # no linked set in the upper class, or only equal ones in this
        most = most_different(high - 1, percent)
        bands = most + 1 + most // 5
        salt = np.uint64(level * 2 + 1)
        slots = (mix(shingles ^ salt) % np.uint64(bands)).astype(np.int64)
        counts = np.bincount(slots, minlength=bands)
        sums = np.zeros(bands, dtype=np.uint64)
        np.add.at(sums, slots, mix(shingles + salt))
        kept = np.argsort(-counts, kind="stable")[: differing + 1]
        kept = kept[counts[kept] > 0]
        found = [mix(sums[kept] + mix(kept.astype(np.uint64) + (salt << np.uint64(32))))]
        if len(kept) <= differing:  # too few bands to be sure of one untouched
            found.append(mix(shingles + (salt << np.uint64(40))))
        keys += [(x & ~np.uint64(255)) | np.uint64(level & 255) for x in found]
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set."""
    return int(mix(np.array([np.add.reduce(mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                names.append(set_id(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                names=["doc_id", "n_shingles", "set_id"],
            )

    return run


def _bands(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            keys: list[np.ndarray] = []
            names: list[int] = []
            held = 0
            for shingles in shingle_sets(batch.column(0), words):
                name = set_id(shingles)
                if name in seen or not len(shingles):
                    continue
                seen.add(name)
                keys.append(band_keys(shingles, percent))
                names.append(name)
                held += len(keys[-1])
                if held > BAND_ROWS:
                    yield _keyed(keys, names)
                    keys, names, held = [], [], 0
            if keys:
                yield _keyed(keys, names)

    return run


def _keyed(keys: list[np.ndarray], names: list[int]) -> pa.RecordBatch:
    owners = np.repeat(np.array(names, np.int64), [len(x) for x in keys])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners)], names=["band", "set_id"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by band: every set of a band tied to the band's first, with the size class they meet in."""
    band, hub = None, 0
    for batch in batches:
        if not len(batch):
            continue
        bands, sets = (np.asarray(batch.column(i)) for i in (0, 1))
        opens = np.concatenate([[bands[0] != band], bands[1:] != bands[:-1]])
        firsts = np.where(opens, np.arange(len(bands)), -1)
        np.maximum.accumulate(firsts, out=firsts)
        hubs = np.where(firsts < 0, hub, sets[firsts])
        band, hub = bands[-1], hubs[-1]
        tied = hubs != sets
        yield pa.RecordBatch.from_arrays([pa.array(bands[tied] & 255), pa.array(hubs[tied]), pa.array(sets[tied])], names=["level", "a", "b"])


def _shingled(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = [x.tobytes() for x in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("pools"), pa.array(sets, pa.binary())],
                    names=["set_id", "pools", "shingles"],
                )

    return run


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in left, in right) of all pairs of shingle sets that reach the similarity.

    The overlaps are counted panel by panel of shared columns.  After each
    panel, sets that can no longer reach the bound with any other are dropped.
    """
    sizes = [np.array([len(x) for x in side], dtype=np.int64) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes, strict=True)]
    values = [np.concatenate(side) if side else np.zeros(0, np.uint64) for side in (left, right)]
    shared = np.intersect1d(*(np.unique(v) for v in values), assume_unique=True)
    bound = -(-percent * (sizes[0][:, None] + sizes[1][None, :]) // (100 + percent))
    bound[np.minimum.outer(*sizes) < bound] = np.iinfo(np.int64).max
    counts = np.zeros(bound.shape, dtype=np.int64)
    places = []
    for side in (0, 1):
        at = np.searchsorted(shared, values[side])
        found = (at < len(shared)) & (shared[np.minimum(at, max(len(shared) - 1, 0))] == values[side]) if len(shared) else np.zeros(len(at), bool)
        order = np.argsort(at[found], kind="stable")
        places.append((at[found][order], rows[side][found][order]))
    alive = [np.arange(len(left)), np.arange(len(right))]
    rest = [np.bincount(r, minlength=len(side)) for (_, r), side in zip(places, (left, right), strict=True)]
    for start in range(0, len(shared), PANEL):
        panels = []
        for side, (column, row) in enumerate(places):
            part = slice(*np.searchsorted(column, (start, start + PANEL)))
            panel = np.zeros((len(rest[side]), min(PANEL, len(shared) - start)), dtype=np.float32)
            panel[row[part], column[part] - start] = 1
            rest[side] = rest[side] - np.bincount(row[part], minlength=len(rest[side]))
            panels.append(panel[alive[side]])
        counts[np.ix_(*alive)] += (panels[0] @ panels[1].T).astype(np.int64)
        if start + PANEL < len(shared):
            reach = counts[np.ix_(*alive)] + np.minimum.outer(rest[0][alive[0]], rest[1][alive[1]]) >= bound[np.ix_(*alive)]
            alive = [alive[0][reach.any(axis=1)], alive[1][reach.any(axis=0)]]
            if not len(alive[0]) or not len(alive[1]):
                break
    return np.nonzero(counts >= bound)


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to connect what they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _multiply(percent: int):
    def run(table: pa.Table) -> pa.Table:
        pools = np.asarray(table.column("pool"))
        order = np.argsort(pools, kind="stable")
        names = np.asarray(table.column("set_id"))
        sides = [np.asarray(table.column(x)) for x in ("in_left", "in_right")]
        sets = table.column("shingles").to_pylist()
        links: list[tuple[int, int]] = []
        for group in np.split(order, np.flatnonzero(np.diff(pools[order])) + 1):
            left, right = (group[side[group]] for side in sides)
            x, y = linked_pairs(*([np.frombuffer(sets[i], np.uint64) for i in side] for side in (left, right)), percent)
            a, b = names[left[x]], names[right[y]]
            links += _spanning(a[a != b], b[a != b])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def _multiplied(rows: DataFrame, percent: int) -> DataFrame:
    columns = ["task", "part", "in_left", "in_right", "pool", "set_id", "shingles"]
    return rows.select(columns).groupBy("task", "part").applyInArrow(_multiply(percent), "a bigint, b bigint")


def _links(spark: SparkSession, sets: DataFrame, pools: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of every pool of candidates.

    Pools that fit one block are multiplied whole, small ones many to a task.  In a
    larger pool one block is first multiplied with every other.  Most near
    copies then hang together, and only sets outside the pool's largest
    cluster still have to meet all the others.
    """
    sets = sets.join(pools, "pool")
    sets = sets.withColumn("weight", F.greatest(F.col("shingles_in_pool") / BLOCK_SHINGLES, F.col("sets") / BLOCK_DOCS))
    little = (F.col("blocks") == 1) & (F.col("weight") < 1 / 8)
    load = pools.where("blocks = 1").agg(F.sum(F.col("shingles_in_pool") / BLOCK_SHINGLES + F.col("sets") / BLOCK_DOCS)).first()[0] or 0
    shared = F.pmod(F.xxhash64("pool"), F.lit(int(2 * load) + 1))
    small = sets.where("blocks = 1").select(
        "*",
        F.when(little, shared).otherwise(F.col("pool")).alias("task"),
        F.when(little, -1).otherwise(-2).alias("part"),
        F.lit(True).alias("in_left"),
        F.lit(True).alias("in_right"),
    )
    links = written(spark, _multiplied(small, percent), "links")
    if pools.where("blocks > 1").isEmpty():
        return links
    large = sets.where("blocks > 1").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("task", F.col("pool"))
    hubs = large.where("block = 0").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    first = hubs.select("*", F.lit(True).alias("in_left"), (F.col("part") == 0).alias("in_right")).unionByName(
        large.where("block > 0").select("*", F.col("block").alias("part"), F.lit(False).alias("in_left"), F.lit(True).alias("in_right"))
    )
    hung = written(spark, _multiplied(first, percent), "links")
    clusters = large.select("pool", "set_id").join(
        connected_components(spark, hung).select(F.col("node").alias("set_id"), "root"), "set_id", "left"
    )
    largest = clusters.where("root is not null").groupBy("pool", "root").count().groupBy("pool").agg(F.max_by("root", "count").alias("main"))
    loose = clusters.join(largest, "pool", "left").where("not (root <=> main) or main is null").select("pool", "set_id")
    loose = written(spark, loose, "loose")
    chunks = loose.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("chunks"))
    others = large.join(chunks, "pool").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(False).alias("in_left"), F.lit(True).alias("in_right")
    )
    queries = large.join(loose, ["pool", "set_id"]).join(chunks, "pool").withColumn("chunk", F.pmod(F.xxhash64("set_id", F.lit(1)), "chunks"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    second = others.unionByName(queries.select("*", F.lit(True).alias("in_left"), F.lit(False).alias("in_right")))
    rest = _multiplied(second.withColumn("part", F.col("block") * F.col("chunks") + F.col("chunk")), percent)
    return links.union(hung).union(rest)


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The similarity class of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's set are its distinct shingles of ``words`` words (the whole
    sequence if it has fewer).  Two documents link when their Jaccard
    similarity is at least ``percent`` hundredths; ``component_id`` is the
    smallest ``doc_id`` reachable by links.  Null, empty and wordless texts
    have no shingles and link with nothing.  Every link counts: there is no
    cap on candidates or group sizes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    described = written(spark, texts.mapInArrow(_describe(words), "doc_id bigint, n_shingles bigint, set_id bigint"), "shingle-sets")
    owners = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("owner"), F.first("n_shingles").alias("size"))

    bands = texts.select("text").mapInArrow(_bands(words, percent), "band bigint, set_id bigint")
    met = bands.repartition("band").sortWithinPartitions("band", "set_id").mapInArrow(_stars, "level bigint, a bigint, b bigint")
    met = written(spark, met.distinct(), "candidates")
    # A set is a candidate once in each size class, or chains of sizes would tie all candidates together.
    place = {x: F.xxhash64("level", x) for x in ("a", "b")}
    pooled = connected_components(spark, met.select(place["a"], place["b"]))
    places = met.select(place["a"].alias("node"), F.col("a").alias("set_id")).union(met.select(place["b"], "b")).distinct()
    pooled = pooled.join(places, "node").join(owners, "set_id").select("set_id", "owner", "size", F.col("root").alias("pool"))
    pooled = written(spark, pooled, "pooled")
    pools = pooled.groupBy("pool").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles_in_pool")).select(
        "*", F.greatest(F.ceil(F.col("sets") / BLOCK_DOCS), F.ceil(F.col("shingles_in_pool") / BLOCK_SHINGLES)).alias("blocks")
    )
    pools = written(spark, pools, "pools")

    wanted = pooled.groupBy(F.col("owner").alias("doc_id"), "set_id").agg(F.collect_list("pool").alias("pools"))  # at most two
    wanted = written(spark, wanted, "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = texts.join(wanted, "doc_id").select("set_id", "pools", "text")
    sets = written(spark, sets.mapInArrow(_shingled(words), "set_id bigint, pools array<bigint>, shingles binary"), "candidate-sets")
    sets = sets.select("set_id", F.explode("pools").alias("pool"), "shingles")

    roots = connected_components(spark, _links(spark, sets, pools, percent))
    roots = roots.join(owners, roots.node == owners.set_id).select("set_id", "root", "owner")
    least = roots.groupBy("root").agg(F.min("owner").alias("component_id"))
    named = owners.join(roots.join(least, "root").select("set_id", "component_id"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "owner").alias("component_id")
    )
    # Written out, the names no longer fix how the join is dealt, so adaptive execution can split a large group of equal texts.
    named = written(spark, named, "named")
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy classes of ``documents``: shingles of four words, at least 85% in common."""
    return link_similar(spark.read.parquet(table_path(tables_dir, "documents")), words=4, percent=85)
