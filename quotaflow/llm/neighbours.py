"""Nearest vectors by cosine: neighbour graphs from NN-descent, searched greedily.

Nodes are dealt out to shards of a fixed size, each with a graph of its own, so that a
task builds or searches one without exchanging vectors with others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_table

# The graph is built in shards of about this many nodes, a task each. A query searches all of them.
SHARD = 16_384
# Queries that search a shard in one task.
QUERIES = 4096
# Neighbours of each node in the graph.
DEGREE = 32
# NN-descent goes on until no more than this share of all links change in a round.
LEAST_CHANGE = 0.02
# In a round each node is compared with the neighbours of so many of its own, drawn anew each time.
OPENED = 8
# First neighbours come from so many random partitions into blocks of about this size.
TREES = 16
BLOCK = 512
# In each shard a search keeps so many nodes, and starts at the best of so many random ones.
BEAM = 96
ENTRIES = 512
# For so many queries the result is compared with all nodes. Beam and starting nodes double until
# this share of their true neighbours is found, at last with every node as a start.
SAMPLE = 200
LEAST_RECALL = 0.95
# Rows whose candidates are compared at once, so that their vectors stay in the processor's cache.
ROWS = 32


@dataclass(frozen=True)
class Index:
    """``nodes``: node, members (least ids of the rows with this vector), exact, vector. ``links``: node, linked (array)."""

    nodes: DataFrame
    links: DataFrame


def unpack(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """A binary column of packed numbers as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1) if values else np.zeros((0, 0), kind)


def packed(vectors: DataFrame) -> DataFrame:
    """Usable vectors of (vec_id, embedding): vec_id, node (a hash of the vector), exact, vector.

    ``exact`` has the components in double precision, ``vector`` the direction in half
    precision, which is what the graph is built and searched with. A vector without a
    direction is left out: one that is null or zero, or has a null, infinite or undefined component.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            values, ends = column.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0, column.offsets.to_numpy()
            ids, exact, short = [], [], []
            for vec_id, there, start, end in zip(batch.column("vec_id").to_pylist(), column.is_valid().to_pylist(), ends, ends[1:]):
                vector = values[start:end]
                if there and vector.any() and np.isfinite(vector).all():
                    scaled = vector / np.abs(vector).max()
                    ids.append(vec_id)
                    exact.append(vector.tobytes())
                    short.append((scaled / np.linalg.norm(scaled)).astype("<f2").tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(exact, pa.binary()), pa.array(short, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "exact", "vector"])

    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(pack, "vec_id bigint, exact binary, vector binary").withColumn("node", F.xxhash64("exact"))


def pack_vectors(vectors: DataFrame, members: int) -> DataFrame:
    """Distinct usable vectors of (vec_id, embedding) as nodes; ``members`` has the least ids of the rows that share one."""
    place = F.row_number().over(Window.partitionBy("exact").orderBy("vec_id"))
    least = packed(vectors).withColumn("place", place).where(F.col("place") <= members)
    nodes = least.groupBy("node", "exact", "vector").agg(F.sort_array(F.collect_set("vec_id")).alias("members"))
    return nodes.select("node", "members", "exact", "vector")


def best(rows: DataFrame, by: str, count: int) -> DataFrame:
    """The ``count`` most similar rows of each ``by``."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("sim"), "other"))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def keep_best(count: int, ids: np.ndarray, sims: np.ndarray, done: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``count`` most similar distinct ``ids`` of each row; of equal ones, one that is ``done``."""
    order = np.argsort(2 * ids + ~done, axis=1)
    ids, sims, done = (np.take_along_axis(part, order, 1) for part in (ids, sims, done))
    sims[:, 1:][ids[:, 1:] == ids[:, :-1]] = -2
    top = np.argpartition(-sims, min(count, ids.shape[1]) - 1, axis=1)[:, :count]
    return tuple(np.take_along_axis(part, top, 1) for part in (ids, sims, done))


def most_similar(ids: np.ndarray, sims: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` most similar ``ids`` of each row, repeats included."""
    top = np.argpartition(-sims, min(count, sims.shape[1]) - 1, axis=1)[:, :count]
    return np.take_along_axis(ids, top, 1), np.take_along_axis(sims, top, 1)


def linking_back(links: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each node as many random ones of those that link to it as it has links, filled up with itself."""
    count, degree = links.shape
    order = rng.permutation(links.size)
    order = order[np.argsort(links.ravel()[order], kind="stable")]
    target = links.ravel()[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(count)[:, None], degree, axis=1)
    back[target[place < degree], place[place < degree]] = (order // degree)[place < degree]
    return back


def first_links(vector: np.ndarray, degree: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each node, and their similarities, within random partitions of space.

    Each partition cuts space with random planes through the origin, and deals the
    nodes out in the order of their cells to blocks of about BLOCK.
    """
    count = len(vector)
    links = np.repeat(np.arange(count)[:, None], degree, axis=1)
    sims = np.full(links.shape, -2, np.float32)
    planes = max(1, math.ceil(math.log2(max(2, count / BLOCK))))
    for _ in range(TREES):
        side = vector @ rng.standard_normal((vector.shape[1], planes)).astype(np.float32)
        order = np.lexsort((side[:, 0], (side > 0) @ (1 << np.arange(planes))))
        for block in np.array_split(order, math.ceil(count / BLOCK)):
            sim = vector[block] @ vector[block].T
            np.fill_diagonal(sim, -2)
            near, sim = most_similar(np.broadcast_to(block, sim.shape), sim, degree)
            both = np.hstack([links[block], near]), np.hstack([sims[block], sim])
            links[block], sims[block], _ = keep_best(degree, *both, np.zeros(both[0].shape, bool))
    return links, sims


def descend(vector: np.ndarray, degree: int) -> np.ndarray:
    """Links of each node by NN-descent, and as many of those that link to it.

    A neighbour of a neighbour is likely to be one too: in each round every node is
    compared with those, and keeps the most similar ones, until hardly any link changes.
    """
    rng = np.random.default_rng(0)
    links, sims = first_links(vector, degree, rng)
    changed = links.size
    while changed > LEAST_CHANGE * links.size:
        around = np.hstack([links, linking_back(links, rng)])
        changed = 0
        for start in range(0, len(vector), ROWS):
            rows = np.arange(start, min(start + ROWS, len(vector)))
            met = around[around[rows][:, rng.permutation(2 * degree)[:OPENED]]].reshape(len(rows), -1)
            sim = np.matmul(vector[met], vector[rows][:, :, None])[:, :, 0]
            sim[(met == rows[:, None]) | (sim <= sims[rows].min(axis=1)[:, None])] = -2
            met, sim = most_similar(met, sim, 2 * degree)
            both = np.hstack([links[rows], met]), np.hstack([sims[rows], sim])
            old = np.arange(both[0].shape[1]) < degree
            links[rows], sims[rows], kept = keep_best(degree, *both, np.broadcast_to(old, both[0].shape))
            changed += np.count_nonzero(~kept & (sims[rows] > -2))
    return np.hstack([links, linking_back(links, rng)])


def shards(nodes: DataFrame) -> Column:
    """The shard of each of ``nodes``. Their ids are hashes, so shards are about equally large and alike."""
    return F.pmod("node", F.lit(math.ceil(max(1, nodes.count()) / SHARD)))


def build_index(vectors: DataFrame, members: int, degree: int = DEGREE) -> Index:
    """Neighbour graph of all usable ``vectors`` (vec_id, embedding) by NN-descent, within each shard."""

    def link(shard: pa.Table) -> pa.Table:
        node = shard.column("node").to_numpy()
        order = np.argsort(node)
        vector = unpack(shard.column("vector"), "<f2")[order].astype(np.float32)
        linked = node[order][descend(vector, degree)]
        ends = np.arange(0, linked.size + 1, linked.shape[1], dtype=np.int32)
        return pa.table({"node": node[order], "linked": pa.ListArray.from_arrays(ends, linked.ravel())})

    nodes = pack_vectors(vectors, members).checkpoint()
    links = nodes.select("node", "vector").groupBy(shards(nodes)).applyInArrow(link, "node bigint, linked array<bigint>")
    return Index(nodes, links.checkpoint())


def walk(vector: np.ndarray, linked: np.ndarray, asked: np.ndarray, own: np.ndarray, beam: int, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar nodes that a greedy search finds for each vector of ``asked``, and their similarities.

    It starts at the query's ``own`` node, if that isn't -1, and the best of ``entries``
    random ones. Of the nodes kept so far, the best quarter that is new is replaced by
    its neighbours, for all queries at once, until none is new.
    """
    start = np.random.default_rng(7).permutation(len(vector))[:entries]
    ids, sims = most_similar(np.broadcast_to(start, (len(asked), len(start))), asked @ vector[start].T, beam)
    itself = np.where(own < 0, -2, np.einsum("ij,ij->i", asked, vector[own])).astype(np.float32)
    ids, sims = np.hstack([ids, np.maximum(own, 0)[:, None]]), np.hstack([sims, itself[:, None]])
    ids, sims, done = keep_best(beam, ids, sims, sims == -2)
    while True:
        done |= sims == -2
        now = np.argsort(np.where(done, 2, -sims), axis=1)[:, : math.ceil(beam / 4)]
        new = ~np.take_along_axis(done, now, 1)
        if not new.any():
            return ids, sims
        np.put_along_axis(done, now, True, 1)
        met = linked[np.take_along_axis(ids, now, 1)].reshape(len(asked), -1)
        sim = np.matmul(vector[met], asked[:, :, None])[:, :, 0]
        least = sims.min(axis=1) if ids.shape[1] == beam else np.full(len(asked), -2)
        sim[~np.repeat(new, linked.shape[1], axis=1) | (sim <= least[:, None])] = -2
        met, sim = most_similar(met, sim, 2 * beam)
        both = np.hstack([ids, met]), np.hstack([sims, sim])
        ids, sims, done = keep_best(beam, *both, np.hstack([done, np.zeros(met.shape, bool)]))


def search(index: Index, queries: DataFrame, count: int, beam: int, entries: int) -> DataFrame:
    """The ``count`` nearest nodes found for each of ``queries`` (node, vector), which are nodes themselves: node, other, sim.

    Every shard is searched for every query, and the best of all shards are kept.
    """

    def find(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        node = shard.column("node").to_numpy()
        order = np.argsort(node)
        node = node[order]

        def position(ids: np.ndarray, missing: np.ndarray | int) -> np.ndarray:
            place = np.minimum(np.searchsorted(node, ids), len(node) - 1)
            return np.where(node[place] == ids, place, missing)

        if len(node) and asked.num_rows:
            vector = unpack(shard.column("vector"), "<f2")[order].astype(np.float32)
            links = shard.column("linked").combine_chunks()
            linked = position(links.flatten().to_numpy().reshape(len(node), -1)[order], np.arange(len(node))[:, None])
            query, wanted = asked.column("query").to_numpy(), unpack(asked.column("wanted"), "<f2").astype(np.float32)
            own = position(query, -1)
            for start in range(0, len(query), ROWS):
                rows = slice(start, start + ROWS)
                ids, sims = most_similar(*walk(vector, linked, wanted[rows], own[rows], beam, entries), count)
                kept = sims > -2
                found.append((np.repeat(query[rows], kept.sum(axis=1)), node[ids[kept]], sims[kept]))
        return pa.table(dict(zip(["node", "other", "sim"], map(np.concatenate, zip(*found)))))

    groups = math.ceil(max(1, queries.count()) / QUERIES)
    shard = shards(index.nodes)
    # Each group of queries meets each shard in a task of its own.
    all_shards = index.nodes.select(shard.alias("shard")).distinct()
    there = index.nodes.select("node", "vector").join(index.links, "node").select(
        "*", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")
    )
    group = F.pmod(F.xxhash64("node"), F.lit(groups)).cast("int")
    asked = queries.select(F.col("node").alias("query"), F.col("vector").alias("wanted"), group.alias("group"))
    asked = asked.crossJoin(F.broadcast(all_shards.withColumnRenamed("shard", "in")))
    met = there.groupBy("shard", "part").cogroup(asked.groupBy("in", "group"))
    return best(met.applyInArrow(find, "node bigint, other bigint, sim float"), "node", count)


def recall(index: Index, queries: DataFrame, found: DataFrame, count: int) -> float:
    """Share of the ``count`` nearest other nodes that ``found`` has, for a sample of ``queries``.

    The sample is compared with every node, which takes time in proportion to their number.
    """
    sample = queries.orderBy(F.xxhash64("node", F.lit(11))).limit(SAMPLE).select("node", "vector").collect()
    if not sample:
        return 1.0
    asked = np.array([r.node for r in sample])
    wanted = np.frombuffer(b"".join(r.vector for r in sample), "<f2").reshape(len(sample), -1).astype(np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy()
            sim = wanted @ unpack(batch.column("vector"), "<f2").astype(np.float32).T
            sim[asked[:, None] == node] = -2
            top = min(count, len(node))
            other = np.argpartition(-sim, top - 1, axis=1)[:, :top].ravel()
            row = np.repeat(np.arange(len(asked)), top)
            kept = sim[row, other] > -2
            columns = (asked[row[kept]], node[other[kept]], sim[row[kept], other[kept]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "other", "sim"])

    true = best(index.nodes.select("node", "vector").mapInArrow(compare, "node bigint, other bigint, sim float"), "node", count)
    hits = true.join(found.select("node", "other", F.lit(1).alias("hit")), ["node", "other"], "left")
    share = hits.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]
    return 1.0 if share is None else share


def search_widening(index: Index, queries: DataFrame, count: int, wanted: int) -> DataFrame:
    """The ``wanted`` nearest nodes found, with a beam that finds LEAST_RECALL of the ``count`` nearest."""
    nodes, beam, entries = index.nodes.count(), max(wanted, BEAM), ENTRIES
    while True:
        found = search(index, queries, wanted, beam, entries).checkpoint()
        if entries >= nodes or recall(index, queries, found, count) >= LEAST_RECALL:
            return found
        beam, entries = 2 * beam, 2 * entries


def exact_cosines(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, members, a, b: packed doubles) as node, members and the cosine in double precision."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = unpack(batch.column("a"), "<f8"), unpack(batch.column("b"), "<f8")
            lengths = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            score = pa.array((a * b).sum(axis=1) / lengths if len(a) else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], score], ["node", "members", "score"])

    return pairs.select("node", "members", "a", "b").mapInArrow(compare, "node bigint, members array<bigint>, score double")


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` picks, the nearest others found.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. Rows with equal vectors are one node
    of the graph, so any number of copies costs no more than one, and queries with
    equal vectors are searched once. Vectors that are null or zero, or hold null
    or non-finite components, take no part. Rows that share a vec_id count as the
    same item: none is a neighbour of another.
    """
    index = build_index(vectors, members=count + 1)
    asked = packed(vectors.where(is_query)).select(F.col("vec_id").alias("query_id"), "node")
    queries = index.nodes.join(asked, "node", "left_semi").select("node", "vector", "exact").checkpoint()
    found = search_widening(index, queries, count, 4 * (count + 1))
    there = index.nodes.select(F.col("node").alias("other"), "members", F.col("exact").alias("b"))
    pairs = found.join(there, "other").join(queries.select("node", F.col("exact").alias("a")), "node")
    scored = exact_cosines(pairs).select("node", "score", F.explode("members").alias("vec_id"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    # One more than asked for, as a query's own row is among them.
    lists = (
        scored.withColumn("place", place).where(F.col("place") <= count + 1)
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return asked.distinct().join(lists, "node").select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows found for every fiftieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
