"""SentencePiece encoding and decoding by distinct whitespace-marked words."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quotaflow.llm.chunks import ChunkTable
from quotaflow.llm.texts import read_table, text_function

MARKER = "▁"
# Runs of spaces with the word behind them, once a text has its leading space.
MARKED_WORD = re.compile(r" +[^ ]*")
# Shows whether a model changes white space or characters before it segments.
PROBE = " a  b\tc\n ﬁ ½ "


class WordEncoder:
    """Encodes whole texts exactly as the library does, from a table of distinct marked words.

    That needs a model whose pieces hold the marker only at their start and
    that leaves characters as they are. Any other model encodes whole texts.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.by_word = (
            not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
            and self.model.decode(self.model.encode(PROBE)) == PROBE
            and self.model.piece_to_id(MARKER) != self.model.unk_id()
        )
        self.table = ChunkTable(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # The library puts a marker before each text, so a word goes without its
        # first space. It gives nothing for an empty text; here that is a lone space.
        ids = self.model.encode(words, num_threads=1)
        return [i if word else [self.model.piece_to_id(MARKER)] for i, word in zip(ids, words, strict=True)]

    @staticmethod
    def words(text: str) -> list[str]:
        text = text.replace(MARKER, " ")
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in MARKED_WORD.findall(" " + text)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.by_word:
            inner = self.table.join([self.words(text) for text in texts])
        else:
            inner = [np.array(i, "<u4").tobytes() for i in self.model.encode(texts, num_threads=1)]
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return [begin + ids + end for ids in inner]

    def decode(self, packed: bytes) -> str:
        return self.model.decode(np.frombuffer(packed, "<u4").tolist())


@functools.lru_cache(maxsize=2)
def word_encoder(model_path: str) -> WordEncoder:
    return WordEncoder(model_path)


def pieces(text: Column | str, model_path: str) -> Column:
    """Struct of each text's ``ids``, with begin and end ids, and the ``text`` that they decode to.

    Ids are packed as little-endian unsigned 32-bit integers. A null text counts
    as empty and has just the begin and end ids. Both are made in one Python
    worker, so a task holds the model once. ``model_path`` must name the model
    on every executor.
    """

    def convert(texts: pa.Array) -> tuple[list[bytes], list[str]]:
        encoder = word_encoder(model_path)
        packed = encoder.encode(texts.to_pylist())
        return packed, [encoder.decode(ids) for ids in packed]

    kind = StructType([StructField("ids", BinaryType()), StructField("text", StringType())])
    return text_function(convert, kind)(text)


def model_file(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``decoded``, the text that these ids give back.

    Columns of ``docs`` with those names are replaced.
    """
    return docs.withColumn("decoded", pieces("text", model_path)).withColumns(
        {"token_ids": F.col("decoded.ids"), "decoded": F.col("decoded.text")}
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, model_file()).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
