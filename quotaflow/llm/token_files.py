"""Token files: the ids of all documents in order, entropy-coded in independent blocks.

A token file is a Parquet folder. Each of its rows is a segment, a run of whole
documents with about SEGMENT_IDS ids:

* ``part``, ``offset``: the part of the file (one for each task that wrote) and
  the number of ids in it before the segment;
* ``doc_ids``, ``lengths``: the documents and their numbers of ids;
* ``symbols``, ``slots``: the frequency table that the segment's blocks share;
* ``blocks``: for each block of at most BLOCK_IDS ids their number ``n``, the
  ``checkpoint`` (a coder state for each lane) from which it is decoded without
  the blocks before it, its ``words``, and the CRC-32 of its ids.

Numbers in binary columns are little-endian: ids, slots and words have 32 bits,
states 64.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm import rans
from quotaflow.llm.texts import grouped, read_table
from quotaflow.session import broadcast_if_small, shared_root

SEGMENT_IDS = 2_000_000
BLOCK_IDS = 1 << 19
MAX_LANES = 4096

SEGMENTS = """part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, symbols binary, slots binary,
    blocks array<struct<n: bigint, checkpoint: binary, words: binary, crc32: bigint>>"""

# White space as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Latin letters, the digits among them, and signs that are neither, here and in every Unicode version.
LETTER = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
DIGIT = "0-9²³¹¼-¾"
SIGN = r"\x00-\xff\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u2190-\u23ff\u2600-\u26ff\U0001f300-\U0001faff"
UNSETTLED = re.compile(f"[^{SPACE}{LETTER}{SIGN}]")
# Pieces that the tokenizer never merges across, in texts without unsettled characters.
PIECE = re.compile(
    f" ?[{LETTER}]+| ?[{DIGIT}]+|'(?:[sdmt]|ll|ve|re)| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WORD = re.compile(f" ?(?:[{LETTER}]+|[{DIGIT}]+)")
# The model sees each byte as a character: visible ones as themselves, all others from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}

MAX_PIECES = 600_000


class PieceTable(dict[str, bytes]):
    """Packed ids of distinct pieces, encoded when first asked for.

    It holds at most ``max_pieces``: when half of them are new, those that haven't been
    asked for since the last time go.
    """

    def __init__(self, encode: Callable[[str], list[int]], max_pieces: int = MAX_PIECES):
        self.encode = encode
        self.half = max_pieces // 2
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.encode(piece)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed


class ByteEncoder:
    """Encodes whole texts as the library does, from a table of distinct pieces.

    The byte-level split pattern tells letters, digits, white space and other signs
    apart. Texts with characters whose kind depends on the Unicode version are cut
    less finely: white space with the word behind it is a piece of its own, as the
    pattern never joins a character with white space behind it. Texts that hold the
    name of an added token are left to the library.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = PieceTable(self._encode)

    def _encode(self, piece: str) -> list[int]:
        if WORD.fullmatch(piece):
            return [token.id for token in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _encode_text(self, text: str) -> bytes:
        if any(name in text for name in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = (CHUNK if UNSETTLED.search(text) else PIECE).findall(text)
        return b"".join(map(self.table.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._encode_text(text) for text in texts]


@functools.lru_cache(maxsize=2)
def byte_encoder(tokenizer_path: str) -> ByteEncoder:
    return ByteEncoder(tokenizer_path)


def pack_segment(part: int, offset: int, doc_ids: list[int | None], packed: list[bytes]) -> dict:
    """One row of a token file."""
    ids = np.frombuffer(b"".join(packed), "<u4")
    symbols, slots = rans.frequencies(ids)
    table, blocks = rans.Table(symbols, slots), []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        states, words = rans.encode(block, table, min(MAX_LANES, 1 + len(block) // 256))
        blocks.append(
            {
                "n": len(block),
                "checkpoint": states.astype("<u8").tobytes(),
                "words": words.tobytes(),
                "crc32": zlib.crc32(block.tobytes()),
            }
        )
    return {
        "part": part,
        "offset": offset,
        "doc_ids": doc_ids,
        "lengths": [len(p) // 4 for p in packed],
        "symbols": symbols.astype("<u4").tobytes(),
        "slots": slots.astype("<u4").tobytes(),
        "blocks": blocks,
    }


def unpack_segment(row: dict) -> Iterator[np.ndarray]:
    """Ids of each document of a segment; a block whose checksum is wrong raises an error."""
    table = rans.Table(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["slots"], "<u4"))
    blocks = []
    for block in row["blocks"]:
        states, words = np.frombuffer(block["checkpoint"], "<u8"), np.frombuffer(block["words"], "<u4")
        blocks.append(rans.decode(block["n"], states, words, table))
        if zlib.crc32(blocks[-1].tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block in part {row['part']}, segment at {row['offset']}")
    ids = np.concatenate(blocks) if blocks else np.zeros(0, "<u4")
    yield from np.split(ids, np.cumsum(row["lengths"])[:-1])


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of all documents, by ascending doc_id, to a new folder ``path``.

    A null text counts as empty and has just the end id. A document without a
    doc_id comes first. Rows that repeat a doc_id all stay, next to each other.
    One shuffle puts the texts in order; every task then tokenizes and codes its
    range, a segment at a time.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        encoder = byte_encoder(tokenizer_path)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in grouped(batch.column(1)):
                yield from zip(islice(doc_ids, len(texts)), encoder.encode(texts.to_pylist()))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        packed: list[bytes] = []
        for doc_id, ids in encoded(batches):
            doc_ids.append(doc_id)
            packed.append(ids + end)
            size += len(packed[-1]) // 4
            if size >= SEGMENT_IDS:
                yield pa.RecordBatch.from_pylist([pack_segment(part, offset, doc_ids, packed)], schema)
                offset, size, doc_ids, packed = offset + size, 0, [], []
        if packed:
            yield pa.RecordBatch.from_pylist([pack_segment(part, offset, doc_ids, packed)], schema)

    schema = segment_schema()
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def segment_schema() -> pa.Schema:
    block = pa.struct([("n", pa.int64()), ("checkpoint", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    return pa.schema(
        [
            ("part", pa.int32()),
            ("offset", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("symbols", pa.binary()),
            ("slots", pa.binary()),
            ("blocks", pa.list_(block)),
        ]
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, packed ids."""
    rows = spark.read.schema(SEGMENTS).parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so one task can add them up.
    totals = rows.groupBy("part").agg(F.sum(length).alias("n"))
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                n = np.array(row["lengths"], np.int64)
                columns = [
                    pa.array([row["part"]] * len(n), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["offset"] + np.cumsum(n) - n),
                    pa.array(n),
                    pa.array([ids.tobytes() for ids in unpack_segment(row)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "offset", "n_tokens", "ids"])

    decoded = rows.mapInArrow(documents, "part int, doc_id bigint, offset bigint, n_tokens bigint, ids binary")
    return decoded.join(broadcast_if_small(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of a newly written token file: where its ids start, how many there are, and their CRC-32.

    The file stays in the session's shared folder.
    """
    path = f"{shared_root(spark)}/token-file-{uuid.uuid4().hex}"
    write_token_file(read_table(spark, sf_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
