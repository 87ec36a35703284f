"""Hard negatives by a vertical scan: vectors stored by dimension, read as far as they are needed.

For each anchor the dimensions are read in descending order of its own components.
What the unread ones can still add lies between two sums, from the least and
greatest component in each block. So most rows are ruled out after a few dimensions,
and only those that may belong to the result are added up whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_table

SCALE = 256
# Whole components below this keep the inner product of up to 2,048 dimensions within 64 bits.
LARGEST = 1 << 26
BLOCK_ROWS = 8192
BLOCK_VALUES = BLOCK_ROWS * 256
# Dimensions that are read between two looks at which rows are still possible.
STEP = 8
# Anchors go to the tasks in groups of at most so many, each with a scan of all blocks.
ANCHORS_AT_ONCE = 8192

BLOCKS = "dims int, ids binary, labels binary, columns binary, least binary, greatest binary"


@dataclass
class Block:
    """Rows of one length: ``columns`` has a row for each dimension."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[Block]:
        for i in range(batch.num_rows):
            dims, *parts = (column[i].as_py() for column in batch.columns)
            ids, labels = (np.frombuffer(part, "<i8") for part in parts[:2])
            columns, least, greatest = (np.frombuffer(part, "<i4") for part in parts[2:])
            yield cls(ids, labels, columns.reshape(dims, len(ids)), least, greatest)


def whole_components(vectors: DataFrame) -> DataFrame:
    """Usable rows of (vec_id, label, embedding) with their components as whole numbers, scaled and rounded down."""
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(small, F.lit(False))).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("numbers"),
    )


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Rows of (vec_id, label, numbers) stored by dimension, in blocks of equally long vectors."""

    def block(dims: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, labels, matrix = (np.concatenate(part) for part in zip(*parts))
        columns = np.ascontiguousarray(matrix.T, "<i4")
        packed = [ids.astype("<i8"), labels.astype("<i8"), columns, columns.min(axis=1), columns.max(axis=1)]
        names = ["dims", "ids", "labels", "columns", "least", "greatest"]
        return pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *(pa.array([p.tobytes()]) for p in packed)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}
        count = values = 0
        for batch in batches:
            lengths = pc.list_value_length(batch.column("numbers")).to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                for start in range(0, rows.num_rows, BLOCK_ROWS):
                    part = rows.slice(start, BLOCK_ROWS)
                    matrix = part.column("numbers").flatten().to_numpy().reshape(part.num_rows, dims)
                    waiting.setdefault(dims, []).append((part.column(0).to_numpy(), part.column(1).to_numpy(), matrix))
                    count, values = count + part.num_rows, values + matrix.size
                    if count >= BLOCK_ROWS or values >= BLOCK_VALUES:
                        yield from (block(*item) for item in waiting.items())
                        waiting, count, values = {}, 0, 0
        yield from (block(*item) for item in waiting.items())

    return rows.mapInArrow(pack, BLOCKS)


def vertical_scan(
    block: Block, anchor: np.ndarray, rows: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that stay possible to the end, with their inner products with ``anchor``.

    ``possible`` gets the least and greatest score that each row can still reach
    and says which rows stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * block.least, anchor * block.greatest])[:, order]
    unread = [np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0))]
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        part = order[start : start + STEP]
        for dim in part:
            scores += anchor[dim] * block.columns[dim][rows]
        least, greatest = (scores + side[start + len(part)] for side in unread)
        stays = possible(least, greatest)
        rows, scores = rows[stays], scores[stays]
        if not len(rows):
            break
    return rows, scores


def first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by ascending id."""
    return np.lexsort((ids, -scores))[:count]


def nth_highest(values: np.ndarray, n: int) -> int | None:
    return int(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else None


Found = dict[object, tuple[np.ndarray, np.ndarray]]


def add(found: Found, key: object, scores: np.ndarray, ids: np.ndarray, count: int) -> None:
    """Keep the first ``count`` of what ``found`` has under ``key`` and of the new rows."""
    if key in found:
        scores, ids = np.concatenate([found[key][0], scores]), np.concatenate([found[key][1], ids])
    kept = first(scores, ids, count)
    found[key] = scores[kept], ids[kept]


def scan_positives(blocks: DataFrame, anchors: list[tuple[int, int, np.ndarray]], count: int) -> DataFrame:
    """(anchor_id, positive_id, score): each anchor's ``count`` highest other rows of its label in each task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Found = {}
        for block in (block for batch in batches for block in Block.read(batch)):
            for anchor_id, label, numbers in anchors:
                rows = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
                if len(numbers) != len(block.columns) or not len(rows):
                    continue
                known = found.get(anchor_id)
                floor = known[0][-1] if known and len(known[0]) == count else -math.inf

                def possible(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
                    sure = nth_highest(least, count)
                    return greatest >= (floor if sure is None else max(floor, sure))

                rows, scores = vertical_scan(block, numbers, rows, possible)
                add(found, anchor_id, scores, block.ids[rows], count)
        yield from as_batches(found, ["anchor_id"], "positive_id")

    return blocks.mapInArrow(scan, "anchor_id bigint, positive_id bigint, score bigint")


def scan_negatives(
    blocks: DataFrame, anchors: list[tuple[int, int, np.ndarray]], windows: dict[int, list[tuple[int, int]]], count: int
) -> DataFrame:
    """(anchor_id, least, greatest, negative_id, score): the ``count`` highest in each window of scores in each task.

    ``windows`` has the least and greatest score allowed for each anchor; only rows of other labels count.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Found = {}
        for block in (block for batch in batches for block in Block.read(batch)):
            for anchor_id, label, numbers in anchors:
                spans = windows.get(anchor_id)
                rows = np.flatnonzero(block.labels != label)
                if not spans or len(numbers) != len(block.columns) or not len(rows):
                    continue
                floors = []
                for low, high in spans:
                    known = found.get((anchor_id, low, high))
                    floors.append(known[0][-1] if known and len(known[0]) == count else low)

                def possible(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
                    stays = np.zeros(len(least), bool)
                    for (low, high), floor in zip(spans, floors):
                        sure = nth_highest(least[(least >= low) & (greatest <= high)], count)
                        stays |= (greatest >= max(floor, floor if sure is None else sure)) & (least <= high)
                    return stays

                rows, scores = vertical_scan(block, numbers, rows, possible)
                for low, high in spans:
                    inside = (scores >= low) & (scores <= high)
                    if inside.any():
                        add(found, (anchor_id, low, high), scores[inside], block.ids[rows[inside]], count)
        yield from as_batches(found, ["anchor_id", "least", "greatest"], "negative_id")

    return blocks.mapInArrow(scan, "anchor_id bigint, least bigint, greatest bigint, negative_id bigint, score bigint")


def as_batches(found: Found, keys: list[str], name: str) -> Iterator[pa.RecordBatch]:
    if found:
        sizes = [len(scores) for scores, _ in found.values()]
        key = np.repeat(np.array(list(found), np.int64).reshape(len(found), len(keys)), sizes, axis=0)
        scores, ids = (np.concatenate(part) for part in zip(*found.values()))
        yield pa.RecordBatch.from_arrays([*(pa.array(k) for k in key.T), pa.array(ids), pa.array(scores)], [*keys, name, "score"])


def ranked(rows: DataFrame, by: list[str], id_column: str, count: int) -> DataFrame:
    """The first ``count`` rows of each ``by`` with their ``rank``."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), id_column))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for pairs of an anchor and a positive among ``vectors`` (vec_id, label, embedding).

    Components are scaled by 256 and rounded down; a score is the inner product of
    two such vectors. Higher scores come first, equal ones by ascending vec_id. An
    anchor's positives are its first other rows of its label. For each of them the
    first rows of another label are returned whose scores lie within ``window``, in
    percent of the positive's score: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id, label or vector, and vectors with a null or non-finite
    component or one of 2**18 or more, take no part. Vectors are compared with those of
    their own length. Of rows that repeat an anchor's vec_id the least is the anchor;
    none of them is a positive of it. Other repeated rows are candidates of their own.
    """
    rows = whole_components(vectors)
    blocks = pack_blocks(rows).checkpoint()
    asked = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "numbers")).alias("row")).checkpoint()
    groups = max(1, math.ceil(asked.count() / (ANCHORS_AT_ONCE / 2)))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    low, high = window
    results = []
    for number in range(groups):
        # A group holds half of ANCHORS_AT_ONCE on average.
        anchors = [(r.vec_id, r.row.label, np.array(r.row.numbers, np.int64)) for r in asked.where(group == number).collect()]
        chosen = ranked(scan_positives(blocks, anchors, positives), ["anchor_id"], "positive_id", positives)
        pairs = [(r.anchor_id, r.positive_id, r.score) for r in chosen.collect()]
        # Whole scores s with low * positive <= 100 * s <= high * positive.
        spans = [(a, p, score, -(-low * score // 100), high * score // 100) for a, p, score in pairs]
        windows: dict[int, set[tuple[int, int]]] = {}
        for anchor_id, _, _, least, greatest in spans:
            if least <= greatest:
                windows.setdefault(anchor_id, set()).add((least, greatest))
        found = scan_negatives(blocks, anchors, {a: sorted(w) for a, w in windows.items()}, negatives)
        best = ranked(found, ["anchor_id", "least", "greatest"], "negative_id", negatives)
        schema = "anchor_id bigint, positive_id bigint, positive_score bigint, least bigint, greatest bigint"
        results.append(best.join(vectors.sparkSession.createDataFrame(spans, schema), ["anchor_id", "least", "greatest"]))
    return reduce(DataFrame.union, results).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row has its label moved on by one, as noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", moved.alias("label"), "embedding")
    return mine(vectors, F.col("vec_id") % 50 == 0)
