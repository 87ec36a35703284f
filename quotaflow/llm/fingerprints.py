"""Sketches of documents: every shingle hash below a fixed fraction of the hash range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quotaflow.llm.texts import text_function

SHINGLE_WORDS = 5
# One of so many hashes is retained.
SCALE = 4

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so no power of it is zero


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, each to its own value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of ``width`` words, and the index of its text, in the order of the texts.

    Words are split at white space. A text with fewer words has one shingle of
    all of them, one without words has none.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    at = np.flatnonzero(~IS_SPACE[data])
    first = np.flatnonzero(IS_SPACE[data[at - 1]])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(at)))
    powers = np.cumprod(np.full(size.max(), STEP))
    place = np.arange(len(at)) - np.repeat(first, size)
    words = mixed(np.add.reduceat(BYTE_VALUES[data[at]] * powers[place], first))

    starts = np.cumsum([1 + len(e) for e in encoded[:-1]], dtype=np.int64) + 1
    text = np.searchsorted(starts, at[first], "right")
    end = np.searchsorted(text, text, "right")  # index behind the last word of the same text
    number = np.arange(len(words))
    begins = number <= np.maximum(np.searchsorted(text, text, "left"), end - width)
    hashes = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for j in range(width):
        hashes += np.where(number + j < end, mixed(padded[j : j + len(words)] + np.uint64(j)), np.uint64(0))
    return mixed(hashes[begins]), text[begins]


def sketches(texts: list[str], scale: int = SCALE) -> pa.Array:
    """Sorted distinct hashes of each text below 2**64 / ``scale``, and always the least one."""
    hashes, text = shingle_hashes(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    least = np.diff(text, prepend=-1) > 0
    again = ~least & (np.diff(hashes, prepend=np.uint64(0)) == 0)
    kept = (least | (hashes < np.uint64((1 << 64) // scale))) & ~again
    offsets = np.searchsorted(text[kept], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[kept].view(np.int64)))


def sketch(text: Column | str, scale: int = SCALE) -> Column:
    """Sketch of each text as an array of hashes; empty for a null text and one without words.

    The threshold is the same for every text, so a sketch grows with its text,
    and the union of two sketches is the sketch of both texts' shingles (for
    texts of which at least one shingle is below the threshold). That also keeps
    estimates right between texts of very unequal length. The least hash stays
    in any case, so that short texts have something to compare.
    """
    return text_function(lambda texts: sketches(texts.to_pylist(), scale), ArrayType(LongType()))(text)


def merged(a: Column | str, b: Column | str) -> Column:
    """Sketch of two texts together."""
    return F.array_union(a, b)


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share, from 0 to 1, of the smaller text's shingles that the larger one has too.

    Two empty sketches are alike (1), an empty one and any other are not (0).
    """
    least = F.least(F.size(a), F.size(b))
    alike = F.size(F.array_intersect(a, b)) / least
    return F.when(least > 0, alike).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column | str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
