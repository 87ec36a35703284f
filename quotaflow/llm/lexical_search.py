"""Ranked search for texts by their terms, over bit-sliced Bloom signatures.

The index is a Parquet folder. Most of its rows are blocks of documents with about
as many distinct terms each:

* ``doc_ids``, ``lengths`` (numbers of terms) and ``texts`` of the documents;
* ``bits``, ``levels``, ``slices``: their Bloom signatures, one slice for each bit,
  with a bit for each document. Level 0 holds a document's terms, level ``l`` those
  that occur at least 2**l times in it.

A term's bits that are all set overestimate where it occurs, so the weighted sum of
its slices is an upper bound of what it adds to a score. Only documents whose bound
reaches the results found so far are read and scored.

The other rows are dictionaries: ``terms`` with the number of documents that hold
each, to be added up.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_table
from quotaflow.session import shared_root

# ASCII letters and digits and all other characters from U+0080 on form terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
HASHES = 5
# Bits of a signature for each entry of the fullest document that a block may hold.
BITS_PER_ENTRY = 8
BLOCK_DOCS = 4096
BLOCK_BITS = 1 << 25
BLOCK_BYTES = 4_000_000
DICTIONARY_TERMS = 200_000
# Parquet row groups of the index. A task holds one in memory as it writes, and again as it reads.
ROW_GROUP_BYTES = 16_000_000
# Items are searched for in groups of about so many bytes, each with a pass over the index.
ITEM_BYTES = 2_000_000

INDEX = """doc_ids array<bigint>, lengths array<bigint>, texts array<binary>, bits bigint, levels int, slices binary,
    terms array<binary>, counts array<bigint>"""


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in their order, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def hash_terms(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


def positions(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The HASHES bits of each term at one level of a signature."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return (low + np.arange(HASHES, dtype=np.uint64)[:, None] * high) % np.uint64(bits)


@dataclass
class Waiting:
    """Documents of similar size that will form a block."""

    doc_ids: list[int | None] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    texts: list[bytes] = field(default_factory=list)
    entries: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    size: int = 0

    def block(self, bits: int) -> dict:
        hashes, level = (np.concatenate(part) for part in zip(*self.entries))
        row = np.repeat(np.arange(len(self.entries)), [len(h) for h, _ in self.entries])
        levels = int(level.max())
        there = np.zeros((bits, len(self.entries)), bool)
        for at in range(levels + 1):
            reached = level >= at
            there[positions(hashes[reached], at, bits), row[reached]] = True
        return {
            "doc_ids": self.doc_ids,
            "lengths": self.lengths,
            "texts": self.texts,
            "bits": bits,
            "levels": levels,
            "slices": np.packbits(there, axis=1).tobytes(),
        }


def index_schema() -> pa.Schema:
    number, binary = pa.int64(), pa.binary()
    kinds = [pa.list_(number), pa.list_(number), pa.list_(binary), number, pa.int32(), binary, pa.list_(binary), pa.list_(number)]
    return pa.schema(list(zip(["doc_ids", "lengths", "texts", "bits", "levels", "slices", "terms", "counts"], kinds)))


def write_index(docs: DataFrame, path: str) -> None:
    """Index all ``docs`` (doc_id, text) in a new folder ``path``, without a shuffle.

    A null or empty text has no terms and can't be found. Rows that repeat a doc_id
    are documents of their own.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = index_schema()
        waiting: dict[int, Waiting] = {}
        dictionary: Counter[bytes] = Counter()

        def rows(*values: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(values), schema)

        def dictionary_row() -> pa.RecordBatch:
            return rows({"terms": list(dictionary), "counts": list(dictionary.values())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                value = text.as_py()
                held = Counter(terms_of(value))
                if not held:
                    continue
                dictionary.update(held.keys())
                level = np.log2(np.fromiter(held.values(), np.int64, len(held))).astype(np.int8)
                capacity = max(16, 1 << (len(level) + int(level.sum()) - 1).bit_length())
                group = waiting.setdefault(capacity, Waiting())
                group.doc_ids.append(doc_id.as_py())
                group.lengths.append(held.total())
                group.texts.append(value)
                group.entries.append((hash_terms(list(held)), level))
                group.size += len(value)
                bits = capacity * BITS_PER_ENTRY
                if len(group.texts) >= min(BLOCK_DOCS, BLOCK_BITS // bits) or group.size >= BLOCK_BYTES:
                    yield rows(waiting.pop(capacity).block(bits))
                if len(dictionary) >= DICTIONARY_TERMS:
                    yield dictionary_row()
                    dictionary.clear()
        for capacity, group in waiting.items():
            yield rows(group.block(capacity * BITS_PER_ENTRY))
        if dictionary:
            yield dictionary_row()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Rows have megabytes each, so their size is checked after every row, not after every hundredth.
    sizes = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    texts.mapInArrow(build, INDEX).write.options(compression="zstd", **sizes).parquet(path)


def share(count: np.ndarray | int, norm: np.ndarray | int) -> np.ndarray | int:
    """What a term that occurs ``count`` times adds to a score, for each unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


@dataclass
class Item:
    """A searched text: its terms that some document holds, with weight times repeats."""

    item_id: int | None
    terms: list[bytes]
    weights: np.ndarray
    hashes: np.ndarray


def weighted_items(index: DataFrame, texts: list[tuple[int | None, bytes]], documents: int) -> list[Item]:
    """Items with the weights that their terms have in the ``index``."""
    counted = [(item_id, Counter(terms_of(text))) for item_id, text in texts]
    wanted = sorted(set().union(*(held for _, held in counted)))
    if not wanted:
        return []
    words = index.sparkSession.createDataFrame([(term,) for term in wanted], "term binary")
    entries = index.where("terms IS NOT NULL").select(F.inline(F.arrays_zip("terms", "counts"))).toDF("term", "count")
    # The terms of one group of items have a bounded size.
    held_by = dict(entries.join(F.broadcast(words), "term").groupBy("term").agg(F.sum("count")).collect())
    weight = {bytes(t): math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held_by.items()}
    items = []
    for item_id, held in counted:
        terms = [term for term in held if weight.get(term)]
        weights = np.array([weight[term] * held[term] for term in terms], np.int64)
        items.append(Item(item_id, terms, weights, hash_terms(terms)))
    return items


def upper_bounds(item: Item, slices: np.ndarray, bits: int, gains: list[np.ndarray]) -> np.ndarray:
    """The most that each document of a block can score."""
    bounds = np.zeros(len(gains[0]), np.int64)
    for level, gain in enumerate(gains):
        held = np.bitwise_and.reduce(slices[positions(item.hashes, level, bits)], axis=0)
        terms = np.flatnonzero(held.any(axis=1))
        if not len(terms):
            break
        # Sums of weights are whole numbers far below 2**53, so floating point keeps them exact.
        total = item.weights[terms].astype(float) @ np.unpackbits(held[terms], axis=1, count=len(gain)).astype(float)
        bounds += total.astype(np.int64) * gain
    return bounds


def search_block(row: dict, items: list[Item], best: list[list], norms: np.ndarray, count: int) -> None:
    """Update the ``count`` best documents of each item with those of one block.

    ``best`` has a heap for each item, of (score, least doc_id first, doc_id).
    """
    vocabulary = {term for item in items for term in item.terms}
    slices = np.frombuffer(row["slices"].as_py(), np.uint8).reshape(row["bits"].as_py(), -1)
    highest = [np.minimum((2 << level) - 1, 1 << 40) for level in range(row["levels"].as_py() + 1)]
    reached = [share(n, norms) for n in highest]
    gains = [now - before for before, now in zip([0, *reached], reached)]
    doc_ids, texts, read = row["doc_ids"].values, row["texts"].values, {}
    for item, heap in zip(items, best):
        if not item.terms:
            continue
        bounds = upper_bounds(item, slices, len(slices), gains)
        rows = np.flatnonzero(bounds >= (heap[0][0] if len(heap) == count else 1))
        for at in rows[np.argsort(-bounds[rows], kind="stable")].tolist():
            doc_id = doc_ids[at].as_py()
            order = -math.inf if doc_id is None else -doc_id
            if len(heap) == count:
                if bounds[at] < heap[0][0]:
                    break
                if (bounds[at], order) <= heap[0][:2]:
                    continue
            if at not in read:
                held = Counter(terms_of(texts[at].as_py()))
                read[at] = {term: held[term] for term in held.keys() & vocabulary}
            held, norm = read[at], int(norms[at])
            score = sum(int(w) * share(held[t], norm) for t, w in zip(item.terms, item.weights) if t in held)
            if score > 0:
                entry = (score, order, doc_id)
                heapq.heappush(heap, entry) if len(heap) < count else heapq.heappushpop(heap, entry)


def search(index: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents of ``index`` with the highest scores for each of ``items`` (item_id, text).

    Scores follow BM25 in whole numbers: rare terms weigh more, repeats add less and
    less, and documents that are long for the corpus need more of them. Returns
    item_id, rank, doc_id and score; equal scores are ordered by doc_id. Documents
    that share no term with an item aren't returned, and an item without terms has
    no rows. Items that repeat an item_id are ranked apart.
    """
    lengths = index.where("doc_ids IS NOT NULL").select(F.explode("lengths").alias("n"))
    documents, total = lengths.agg(F.count("*"), F.sum("n")).first()
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).where("text IS NOT NULL")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // ITEM_BYTES
    blocks = index.where("doc_ids IS NOT NULL").select("doc_ids", "lengths", "texts", "bits", "levels", "slices")

    def found_in(asked: list[Item], group: int) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list] = [[] for _ in asked]
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    n = row["lengths"].values.to_numpy()
                    search_block(row, asked, best, 75 + 25 * n * documents // total, count)
            found = [(at, asked[at].item_id, doc_id, score) for at, heap in enumerate(best) for score, _, doc_id in heap]
            if found:
                columns = [pa.array(part, pa.int64()) for part in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

        found = blocks.mapInArrow(scan, "item bigint, item_id bigint, doc_id bigint, score bigint")
        return found.withColumn("group", F.lit(group))

    results = []
    for group in range(groups):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        results.append(found_in(weighted_items(index, [(r.item_id, bytes(r.text)) for r in part], documents), group))
    place = F.row_number().over(Window.partitionBy("group", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = reduce(DataFrame.union, results).withColumn("rank", place)
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item. The index stays in the session's shared folder."""
    path = f"{shared_root(spark)}/lexical-index-{uuid.uuid4().hex}"
    write_index(read_table(spark, sf_dir, "documents"), path)
    return search(spark.read.schema(INDEX).parquet(path), read_table(spark, sf_dir, "benchmark"))
