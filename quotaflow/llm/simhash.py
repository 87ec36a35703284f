"""Near-duplicate documents by SimHash, with an exact search in tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quotaflow.llm.components import connected_components
from quotaflow.llm.texts import read_table, text_function

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 3

# Fingerprints of a tile, which is what a task compares at a time, and of the
# blocks within it that numpy compares at once.
TILE = 1 << 15
BLOCK = 1024


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set; 0 without words.

    Letters A to Z count as lower-case and words are split at white space.
    Repeated shingles count each time.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    ends = [end - 1 for end in ends[min(width, len(words)) - 1 :]]
    starts = [0, *accumulate(len(word) + 1 for word in words[: len(ends) - 1])]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_bits(text: Column | str) -> Column:
    """SimHash of each text as a signed 64-bit integer; null counts as empty."""

    def convert(texts: pa.Array) -> np.ndarray:
        return np.array([simhash(t) for t in texts.to_pylist()], np.uint64).view(np.int64)

    return text_function(convert, LongType())(text)


class Tile:
    """Fingerprints in the order of their bit counts: all bits, then the upper half."""

    def __init__(self, bits: np.ndarray):
        halves = np.bitwise_count(bits >> np.uint64(32)), np.bitwise_count(bits & np.uint64(0xFFFFFFFF))
        halves = [half.astype(np.int64) for half in halves]
        order = np.lexsort((halves[0], halves[0] + halves[1]))
        self.bits = bits[order]
        self.starts = range(0, len(bits), BLOCK)
        counts = [halves[0][order], halves[1][order], (halves[0] + halves[1])[order]]
        self.low = np.array([np.minimum.reduceat(c, self.starts) for c in counts])
        self.high = np.array([np.maximum.reduceat(c, self.starts) for c in counts])

    def near(self, block: int, other: Tile, radius: int) -> np.ndarray:
        """Blocks of ``other`` whose bit counts allow a distance of at most ``radius`` from ``block``."""
        below = self.low[:, block, None] - other.high
        gap = np.maximum(0, np.maximum(below, other.low - self.high[:, block, None]))
        return np.flatnonzero((gap[0] + gap[1] <= radius) & (gap[2] <= radius))


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (the least member of each node's) after the nodes ``a`` have been linked to ``b``."""
    while len(a):
        one, two = group[a], group[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        group[np.maximum(one, two)] = np.minimum(one, two)
        while not np.array_equal(group, higher := group[group]):
            group = higher
    return group


def tile_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within ``radius`` between two tiles, or within one.

    Every pair of blocks that their bit counts don't rule out is compared
    exactly. Only a star for each group comes back, not all pairs, so a large
    group of near copies gives as many links as it has members.
    """
    one = Tile(a)
    two = one if b is None else Tile(b)
    bits = one.bits if b is None else np.concatenate([one.bits, two.bits])
    shift = 0 if b is None else len(one.bits)
    group = np.arange(len(bits))
    for i, start in enumerate(one.starts):
        rows = one.bits[start : start + BLOCK]
        for j in one.near(i, two, radius):
            if b is None and j < i:
                continue
            other = two.starts[j]
            columns = two.bits[other : other + BLOCK]
            joined = np.concatenate([group[start : start + len(rows)], group[shift + other : shift + other + len(columns)]])
            if (joined == joined[0]).all():
                continue  # all of them are connected already
            found = np.flatnonzero(np.bitwise_count(rows[:, None] ^ columns) <= radius)
            x, y = np.divmod(found, len(columns))
            group = join_groups(group, x + start, y + other + shift)
    member = np.flatnonzero(group != np.arange(len(bits)))
    return bits[group[member]], bits[member]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``radius`` of each other.

    Sorted by bit counts, the fingerprints are cut into tiles. Tiles meet in a
    join on the counts that they cover, so pairs of tiles further apart than the
    radius never do.
    """
    total = F.bit_count("bits")
    count = prints.count()
    # Larger tiles for very many fingerprints, so that fewer are sent around for each comparison.
    tiles = max(1, math.ceil(count / min(8 * TILE, max(TILE, count / 64))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        if bits := b"".join(part.astype("<i8").tobytes() for part in parts):
            counts = np.bitwise_count(np.frombuffer(bits, "<u8"))
            row = {"tile": TaskContext.get().partitionId(), "low": int(counts.min()), "high": int(counts.max())}
            yield pa.RecordBatch.from_pylist([row | {"packed": bits}], schema)

    schema = pa.schema([("tile", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("packed", pa.binary())])
    upper = F.bit_count(F.shiftrightunsigned("bits", 32))
    packed = (
        prints.select("bits")
        .repartitionByRange(tiles, total, upper, "bits")
        .mapInArrow(pack, "tile int, low int, high int, packed binary")
        .checkpoint()
    )

    reach = packed.select(F.col("tile").alias("one"), F.explode(F.sequence("low", F.col("high") + radius)).alias("n"))
    covered = packed.select(F.col("tile").alias("two"), F.explode(F.sequence(F.col("low"), F.col("high"))).alias("n"))
    # Tiles are in the order of their counts, so the second one is never before the first.
    pairs = reach.join(covered, "n").where("one <= two").select("one", "two").distinct()
    # Each tile receives about half of its partners.
    even = (F.col("one") + F.col("two")) % 2 == 0
    pairs = pairs.select(
        F.when(even, F.col("one")).otherwise(F.col("two")).alias("stays"),
        F.when(even, F.col("two")).otherwise(F.col("one")).alias("comes"),
    )
    first = packed.select(F.col("tile").alias("comes"), F.col("packed").alias("b"))
    second = packed.select(F.col("tile").alias("stays"), F.col("packed").alias("a"))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.join(first, "comes").repartition(parts, "stays").join(second.repartition(parts, "stays"), "stays")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same, a, b = (column[i].as_py() for column in batch.columns)
                a, b = np.frombuffer(a, "<u8"), None if same else np.frombuffer(b, "<u8")
                found = tile_links(a, b, radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return both.select(F.expr("stays = comes"), "a", "b").mapInArrow(compare, "a bigint, b bigint")


def duplicate_groups(docs: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: doc_id, its fingerprint ``bits``, its group's ``root`` and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits. A group is whatever
    such links connect, over any number of steps; ``root`` is one of its
    fingerprints, and ``component_id`` its smallest doc_id (null only if none of
    its rows has one). Equal fingerprints are compared once. Texts without
    words have fingerprint 0 and link like any other.
    """
    return groups_of(docs.select("doc_id", simhash_bits("text").alias("bits")).checkpoint(), radius)


def groups_of(rows: DataFrame, radius: int) -> DataFrame:
    """As :func:`duplicate_groups`, for rows that have their fingerprint ``bits`` already."""
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    member = connected_components(near_links(prints, radius))
    rooted = prints.join(member, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("bits", "root", "component_id"), "bits")


def drop_near_duplicates(docs: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id stay only where their group has no other.
    """
    missing = F.lit(-(1 << 63))  # stands for a missing id; within a group such rows come last
    # Texts are hashed once and kept with their fingerprints.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), simhash_bits("text").alias("bits")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "bits")
    kept = groups_of(rows.select("doc.doc_id", "bits"), radius).groupBy("root").agg(F.min(order).alias("kept"))
    kept = kept.select(F.coalesce("kept.doc_id", missing).alias("id"), F.col("kept.bits").alias("bits"))
    rows = rows.withColumn("id", F.coalesce("doc.doc_id", missing))
    # Rows may repeat an id and a fingerprint; the first by text stays.
    first = F.row_number().over(Window.partitionBy("id", "bits").orderBy("doc.text"))
    return rows.join(kept, ["id", "bits"], "left_semi").withColumn("place", first).where("place = 1").select("doc.*")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its SimHash and the smallest doc_id among its near duplicates."""
    return duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
