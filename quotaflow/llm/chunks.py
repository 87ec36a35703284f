"""Token ids of texts from a table of distinct chunks."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

# What a library returns for a chunk takes far more memory than its ids.
ENCODED_AT_ONCE = 8192


class ChunkTable:
    """Packed token ids of every distinct chunk met so far.

    A tokenizer that never merges across certain boundaries gives a chunk
    between two of them the same ids wherever it stands. So each distinct chunk
    is encoded once, and the ids of a text are those of its chunks, joined by
    position. A Python worker keeps its table from task to task. Where that
    would outgrow ``max_chunks``, only the chunks stay that have been of use
    again since the last time, so rare ones don't push out frequent ones.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], max_chunks: int = 250_000):
        self.encode = encode
        self.max_chunks = max_chunks
        self.known: dict[str, bytes] = {}
        self.used: set[str] = set()

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of each text, given as its chunks, as little-endian unsigned 32-bit integers."""
        wanted = set().union(*texts)
        missing = list(wanted - self.known.keys())
        self.used |= wanted & self.known.keys()
        if len(self.known) + len(missing) > self.max_chunks:
            self.known = {chunk: self.known[chunk] for chunk in self.used}
            if len(self.known) + len(missing) > self.max_chunks:
                self.known = {chunk: self.known[chunk] for chunk in self.used & wanted}
            self.used = set()
        for start in range(0, len(missing), ENCODED_AT_ONCE):
            part = missing[start : start + ENCODED_AT_ONCE]
            for chunk, ids in zip(part, self.encode(part), strict=True):
                self.known[chunk] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in texts]
