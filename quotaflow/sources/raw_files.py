"""Regulator files given as bytes: members are read whole or not at all.

A file may hold several kinds of rows: an archive of the monthly feed has positions
and holders. Each kind is read from its own members, and if one of them is damaged
or can't be decoded, none of that kind's rows come out.
"""

from __future__ import annotations

import csv
import functools
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.session import ship_package

BATCH_ROWS = 8192
READ_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, UnicodeError, csv.Error, NotImplementedError, RuntimeError)
LANDING = ("source_file", "member", "line_no", "landed_at")

OK, MISSING, UNREADABLE, SUPERSEDED = "ok", "missing", "unreadable", "superseded"


@dataclass(frozen=True)
class Part:
    """One kind of rows in a file: the landed table with its columns, and the members that hold it.

    Their names contain ``member`` and not ``without``, and end in ``ending``, in any
    case. ``first`` takes only the first of them.
    """

    kind: str
    table: str
    member: str = ""
    without: str | None = None
    ending: str = ".csv"
    first: bool = False

    @property
    def cells(self) -> list[str]:
        return [name for name in LANDED_SCHEMAS[self.table].fieldNames() if name not in LANDING]

    def members(self, archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
        def fits(name: str) -> bool:
            return self.member in name and name.endswith(self.ending) and not (self.without and self.without in name)

        found = [info for info in archive.infolist() if fits(info.filename.lower())]
        return found[:1] if self.first else found


@dataclass(frozen=True)
class Layout:
    prefix: str
    suffix: str
    encoding: str
    parts: tuple[Part, ...]


LAYOUTS = (
    Layout("inf_diario_fi_", ".zip", "utf-8", (Part("daily", "daily_reports", first=True),)),
    Layout(
        "inf_mensal_fi_",
        ".zip",
        "utf-8",
        (
            Part("positions", "monthly_positions", "carteira", ending="", first=True),
            Part("holders", "monthly_holders", "cotist", ending="", first=True),
        ),
    ),
    Layout(
        "cda_fi_",
        ".zip",
        "latin-1",
        (Part("positions", "cda_positions", "blc"), Part("net_assets", "cda_net_assets", "_pl_", without="blc")),
    ),
    Layout("perfil_mensal_fi_", ".csv", "latin-1", (Part("holders", "holder_profiles"),)),
)

LINES = """table string, kind string, status string, reason string, source_file string, member string, line_no bigint,
    landed_at timestamp, cells array<string>"""


def file_kinds(file_name: Column) -> Column:
    """Kinds of rows that a file of this name should hold; null for files that aren't the regulator's."""
    kinds = F.lit(None).cast("array<string>")
    for layout in LAYOUTS:
        fits = file_name.startswith(layout.prefix) & file_name.endswith(layout.suffix)
        kinds = F.when(fits, F.array(*[F.lit(part.kind) for part in layout.parts])).otherwise(kinds)
    return kinds


def checked_members(content: bytes, part: Part, layout: Layout) -> list[tuple[str | None, Callable[[], IO[bytes]]]]:
    """Name of each member of ``part`` and how to open it, after all of them have been read to the end once."""
    if layout.suffix == ".zip":
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [(info.filename, functools.partial(archive.open, info)) for info in part.members(archive)]
    else:
        members = [(None, functools.partial(io.BytesIO, content))]
    for _, opened in members:
        text = io.TextIOWrapper(opened(), layout.encoding)
        while text.read(1 << 20):
            pass
    return members


def cells_of(stream: IO[bytes], encoding: str, names: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Line number and the cells under ``names`` of each row; a column that the file lacks is null."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.TextIOWrapper(stream, encoding, newline=""), delimiter=";")
    header = [name.strip().lstrip("\ufeff") for name in next(rows, [])]
    places = [header.index(name) if name in header else len(header) for name in names]
    for line_no, row in enumerate(rows, start=2):
        if row:
            yield line_no, [row[place] if place < min(len(row), len(header)) else None for place in places]


def read_lines(files: DataFrame) -> DataFrame:
    """Lines of ``files`` (file_name, landed_at, content) with their cells as text, in the order of their table's columns.

    For each file and kind there is one row more, without a line number, that has its
    ``status`` and, if it is unreadable, the ``reason``.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [(n, pa.string()) for n in ("table", "kind", "status", "reason", "source_file", "member")]
        fields += [("line_no", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC")), ("cells", pa.list_(pa.string()))]
        schema = pa.schema(fields)

        def rows(head: dict, lines: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([head | line for line in lines], schema)

        for batch in batches:
            for name, landed_at, content in zip(*batch.columns):
                name, content = name.as_py(), content.as_py()
                for layout in LAYOUTS:
                    if not (name.startswith(layout.prefix) and name.endswith(layout.suffix)):
                        continue
                    for part in layout.parts:
                        head = {"table": part.table, "kind": part.kind, "source_file": name, "landed_at": landed_at.as_py()}
                        try:
                            members = checked_members(content, part, layout)
                        except READ_ERRORS as error:
                            yield rows(head, [{"status": UNREADABLE, "reason": f"{type(error).__name__}: {error}"[:500]}])
                            continue
                        yield rows(head, [{"status": OK if members else MISSING}])
                        for member, opened in members:
                            lines = []
                            for line_no, cells in cells_of(opened(), layout.encoding, part.cells):
                                lines.append({"member": member, "line_no": line_no, "cells": cells})
                                if len(lines) == BATCH_ROWS:
                                    yield rows(head, lines)
                                    lines = []
                            if lines:
                                yield rows(head, lines)

    return files.select("file_name", "landed_at", "content").mapInArrow(read, LINES)


def landed_rows(lines: DataFrame, table: str) -> DataFrame:
    """The lines of one table, in its columns."""
    names = LANDED_SCHEMAS[table].fieldNames()
    cells = [F.col("cells")[i].alias(name) for i, name in enumerate(Part("", table).cells)]
    landing = [name for name in LANDING if name in names]
    return lines.where((F.col("table") == table) & F.col("line_no").isNotNull()).select(*landing, *cells)
