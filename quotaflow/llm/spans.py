"""Spans that a scanner finds in whole texts, as Spark columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quotaflow.llm.texts import text_function

# Kind, start and exclusive end, both in characters.
Span = tuple[str, int, int]

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


def span_function(find: Callable[[str], list[Span]]) -> Callable[[Column | str], Column]:
    """Column function that gives the spans that ``find`` returns for each text; null counts as empty."""

    def convert(texts: pa.Array) -> list[list[dict]]:
        return [[dict(zip(("kind", "start", "end"), span)) for span in find(text)] for text in texts.to_pylist()]

    return text_function(convert, SPANS)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def findings(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document of (doc_id, found): spans of each of ``kinds``, their digest, and all spans as text."""

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id",
        *map(of_kind, kinds),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
