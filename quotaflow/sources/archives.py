"""Scans of landed regulator files: ZIP archives and delimited text files.

``spark.read.csv`` cannot open ZIP archives and binds the columns of a
multi-file read by position, which silently swaps columns when headers drift
between months. These scans read files with ``binaryFile`` (one row per file,
so they parallelise by file) and decode them inside ``mapInArrow``:

* every header is resolved by name, per file and member, and absent columns
  become nulls;
* rows are streamed out in bounded Arrow batches, so a large member never
  becomes one large batch;
* an archive that fails its integrity check yields no rows at all, and
  :func:`archive_status` reports it.

The output has the columns of the landed tables (``source_file``, ``member``,
``line_no``, ``landed_at`` and text cells), so the same staging operators
apply to rows read from files and to rows already landed as tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quotaflow.session import ship_package

BATCH_ROWS = 8192

MEMBER_LISTING = StructType(
    [
        StructField("source_file", StringType()),
        StructField("member", StringType()),
        StructField("size", LongType()),
        StructField("compressed_size", LongType()),
        StructField("content", StringType()),
    ]
)

STATUS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("status", StringType()),
        StructField("members", LongType()),
        StructField("error", StringType()),
    ]
)


def _binary_files(spark: SparkSession, path: str, pattern: str | None) -> DataFrame:
    ship_package(spark)
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path)


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _member_matcher(kind: str, value: str | None) -> Callable[[str], bool]:
    """Member predicate: ``first_csv``, ``contains`` (case-sensitive), ``icontains`` or ``all``."""
    if kind == "contains":
        return lambda name: value in name
    if kind == "icontains":
        return lambda name: value.lower() in name.lower()
    if kind == "csv":
        return lambda name: name.endswith(".csv")
    return lambda name: True


def zip_members(spark: SparkSession, path: str, pattern: str | None = "*.zip", with_content: bool = True) -> DataFrame:
    """Every member of every archive in a folder, as :func:`archive_members` lists them."""
    return archive_members(_binary_files(spark, path, pattern).select("path", "content"), with_content)


def archive_members(files: DataFrame, with_content: bool = True) -> DataFrame:
    """Every member of the archives in ``files`` (path, content): name, sizes and (optionally) decoded text.

    Content is decoded as UTF-8 with replacement characters for other bytes.
    Archives that can't be opened give no rows.
    """

    def listing(batches):
        import io
        import zipfile

        import pyarrow as pa

        for rb in batches:
            paths = rb.column("path").to_pylist()
            contents = rb.column("content")
            for i, p in enumerate(paths):
                out = {f.name: [] for f in MEMBER_LISTING.fields}
                try:
                    zf = zipfile.ZipFile(io.BytesIO(contents[i].as_py()))
                    infos = zf.infolist()
                except zipfile.BadZipFile:
                    continue
                for info in infos:
                    out["source_file"].append(_file_name(p))
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
                    out["compressed_size"].append(info.compress_size)
                    out["content"].append(zf.read(info).decode("utf-8", "replace") if with_content else None)
                yield pa.RecordBatch.from_pydict(out, schema=_arrow(MEMBER_LISTING))

    return files.select("path", "content").mapInArrow(listing, MEMBER_LISTING)


def _arrow(schema: StructType):
    import pyarrow as pa

    types = {StringType: pa.string(), LongType: pa.int64(), TimestampType: pa.timestamp("us", tz="UTC")}
    return pa.schema([pa.field(f.name, types[type(f.dataType)]) for f in schema.fields])


def landed_schema(cells: list[str], with_member: bool) -> StructType:
    fields = [StructField("source_file", StringType())]
    if with_member:
        fields.append(StructField("member", StringType()))
    fields += [StructField("line_no", LongType()), StructField("landed_at", TimestampType())]
    return StructType(fields + [StructField(c, StringType()) for c in cells])


def _csv_rows(stream, sep: str, encoding: str):
    import csv
    import io
    import sys

    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    return csv.reader(text, delimiter=sep, quotechar='"', doublequote=True)


def _emit_delimited(
    rows_iter, cells: list[str], fixed: dict, out_schema, batch_rows: int
) -> Iterator:
    """Arrow batches of one delimited stream, header resolved by name."""
    import pyarrow as pa

    header = next(rows_iter, None)
    if header is None:
        return
    position = {}
    for j, h in enumerate(header):
        position.setdefault(h.strip().lstrip("﻿"), j)
    picks = [(c, position.get(c)) for c in cells]
    buf = {name: [] for name in out_schema.names}
    n = 0
    for line_no, row in enumerate(rows_iter, start=2):
        for k, v in fixed.items():
            buf[k].append(v)
        buf["line_no"].append(line_no)
        for c, j in picks:
            buf[c].append(row[j] if j is not None and j < len(row) else None)
        n += 1
        if n >= batch_rows:
            yield pa.RecordBatch.from_pydict(buf, schema=out_schema)
            buf = {name: [] for name in out_schema.names}
            n = 0
    if n:
        yield pa.RecordBatch.from_pydict(buf, schema=out_schema)


def scan_zip_csv(
    spark: SparkSession,
    path: str,
    cells: list[str],
    pattern: str | None = "*.zip",
    member: str = "first_csv",
    member_value: str | None = None,
    encoding: str = "utf-8",
    sep: str = ";",
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Rows of the CSV members of archives, as landed rows with text cells.

    ``member`` chooses which members are read: ``first_csv`` (the first member
    ending in ``.csv``), ``contains``/``icontains`` ``member_value`` (every
    matching member; ``first_contains`` keeps only the first) or ``csv`` (all
    CSV members). ``landed_at`` is the archive's modification time. Archives
    that fail their integrity check give no rows.
    """
    out = landed_schema(cells, with_member=True)
    first_only = member in ("first_csv", "first_contains")
    kind = {"first_csv": "csv", "first_contains": "contains"}.get(member, member)
    matches = _member_matcher(kind, member_value)

    def decode(batches):
        import io
        import zipfile

        arrow_schema = _arrow(out)
        for rb in batches:
            paths = rb.column("path").to_pylist()
            mtimes = rb.column("modificationTime").to_pylist()
            contents = rb.column("content")
            for i, p in enumerate(paths):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(contents[i].as_py()))
                    if zf.testzip() is not None:
                        continue
                except (zipfile.BadZipFile, OSError, EOFError):
                    continue
                chosen = [info for info in zf.infolist() if matches(info.filename)]
                if first_only:
                    chosen = chosen[:1]
                for info in chosen:
                    fixed = {"source_file": _file_name(p), "member": info.filename, "landed_at": mtimes[i]}
                    with zf.open(info) as fh:
                        yield from _emit_delimited(_csv_rows(fh, sep, encoding), cells, fixed, arrow_schema, batch_rows)

    files = _binary_files(spark, path, pattern).select("path", "modificationTime", "content")
    return files.mapInArrow(decode, out)


def scan_delimited(
    spark: SparkSession,
    path: str,
    cells: list[str],
    pattern: str | None = "*.csv",
    encoding: str = "ISO-8859-1",
    sep: str = ";",
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Rows of plain delimited files (such as the monthly shareholder profile).

    Each file's header is resolved by name; quoted fields may span lines.
    """
    out = landed_schema(cells, with_member=False)

    def decode(batches):
        import io

        arrow_schema = _arrow(out)
        for rb in batches:
            paths = rb.column("path").to_pylist()
            mtimes = rb.column("modificationTime").to_pylist()
            contents = rb.column("content")
            for i, p in enumerate(paths):
                fixed = {"source_file": _file_name(p), "landed_at": mtimes[i]}
                stream = io.BytesIO(contents[i].as_py())
                yield from _emit_delimited(_csv_rows(stream, sep, encoding), cells, fixed, arrow_schema, batch_rows)

    files = _binary_files(spark, path, pattern).select("path", "modificationTime", "content")
    return files.mapInArrow(decode, out)


def archive_status(spark: SparkSession, path: str, pattern: str | None = "*.zip") -> DataFrame:
    """One row per archive: 'ok' with its member count, or 'corrupt' with the error."""

    def check(batches):
        import io
        import zipfile

        import pyarrow as pa

        for rb in batches:
            out = {f.name: [] for f in STATUS.fields}
            paths = rb.column("path").to_pylist()
            contents = rb.column("content")
            for i, p in enumerate(paths):
                status, members, error = "ok", None, None
                try:
                    zf = zipfile.ZipFile(io.BytesIO(contents[i].as_py()))
                    bad = zf.testzip()
                    members = len(zf.infolist())
                    if bad is not None:
                        status, error = "corrupt", f"bad member {bad}"
                except (zipfile.BadZipFile, OSError, EOFError) as e:
                    status, error = "corrupt", str(e)[:200]
                out["source_file"].append(_file_name(p))
                out["status"].append(status)
                out["members"].append(members)
                out["error"].append(error)
            yield pa.RecordBatch.from_pydict(out, schema=_arrow(STATUS))

    return _binary_files(spark, path, pattern).select("path", "content").mapInArrow(check, STATUS)


__all__ = [
    "archive_members",
    "archive_status",
    "scan_delimited",
    "scan_zip_csv",
    "zip_members",
]
