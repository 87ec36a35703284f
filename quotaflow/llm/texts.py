"""Column functions that run vectorised Python over whole texts, and the documents table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from quotaflow.session import ship_package

# Texts go to the Python functions in groups of about this many bytes, so that
# memory in a task follows this and its longest text, not the Arrow batch.
GROUP_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; its Python workers can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def grouped(values: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string or binary array, each of about ``group_bytes`` (one value at least)."""
    start, size = 0, 0
    for i, value in enumerate(pc.binary_length(values).to_pylist()):
        size += value or 0
        if size >= group_bytes:
            yield values.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < len(values):
        yield values.slice(start)


def text_function(
    convert: Callable[[pa.Array], Sequence], returns: DataType, group_bytes: int = GROUP_BYTES
) -> Callable[[Column | str], Column]:
    """Column function of one text (or binary) column.

    ``convert`` gets an Arrow array of whole values without nulls (a null text
    counts as empty) and returns one value for each: a sequence, or for a
    struct type one sequence for each field. The column is marked
    non-deterministic so that Spark computes it once, wherever it is used.
    """
    kind = to_arrow_type(returns)

    def apply(values: pa.Array) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        values = values.fill_null("" if pa.types.is_string(values.type) else b"")
        done = []
        for group in grouped(values, group_bytes):
            result = convert(group)
            if isinstance(returns, StructType):
                parts = [pa.array(part, field.type) for part, field in zip(result, kind, strict=True)]
                done.append(pa.StructArray.from_arrays(parts, fields=list(kind)))
            else:
                done.append(result.cast(kind) if isinstance(result, pa.Array) else pa.array(result, kind))
        return pa.concat_arrays(done) if done else pa.array([], kind)

    apply.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, returns).asNondeterministic()
