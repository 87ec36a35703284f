"""Landed feed tables and the choice of each file's version.

Regulator files are landed as rows carrying ``source_file``, ``line_no`` and
``landed_at``. A file may land again later as a restatement of the whole file,
and a landing may repeat identical rows. Every reader starts from one version
per file: the latest for batch jobs, the first for incremental ones.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions.dates import file_month
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.session import broadcast_if_small, cached_small


# Landed rows that one task takes when copies are removed, whatever the size of the table.
TASK_ROWS = 250_000


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_versions(df: DataFrame, latest: bool = True) -> DataFrame:
    """One row per landed file: the landing to keep and the month in the file name.

    Months are parsed here, once per file rather than once per row. The result
    is small by nature and is materialised as a broadcastable local relation
    after a size check.
    """
    pick = F.max("landed_at") if latest else F.min("landed_at")
    versions = df.groupBy("source_file").agg(pick.alias("landed_at")).withColumn("ref_month", file_month("source_file"))
    return broadcast_if_small(versions)


def rows_of_versions(
    df: DataFrame, versions: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Rows of the chosen landing of each file, with ``ref_month``; optional month range."""
    if first is not None:
        versions = versions.filter(F.col("ref_month").between(F.lit(first), F.lit(last)))
    return df.join(versions, ["source_file", "landed_at"])


def latest_rows(df: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows of each file's latest landing, with the file's ``ref_month``.

    Identical copies are still present: deduplicate after typing, where rows
    are narrower (see :func:`dedupe`). With ``first`` and ``last``, only files
    whose month lies in that range are kept.
    """
    return rows_of_versions(df, file_versions(df, True), first, last)


def first_rows(df: DataFrame) -> DataFrame:
    """Rows of each file's earliest landing, with the file's ``ref_month``; copies still present."""
    return rows_of_versions(df, file_versions(df, False))


def spread(df: DataFrame, key: list[str], rows: DataFrame) -> DataFrame:
    """``df`` shuffled by ``key``, with about TASK_ROWS of the landed ``rows`` that it comes from for each task.

    Removing copies and summing keep a task's rows in memory several times over.
    Spark sizes tasks by compressed bytes, behind which there may be many rows,
    so a large table gets a number of tasks that follows its rows.
    """
    tasks = math.ceil(rows.count() / TASK_ROWS)
    many = tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *key) if many else df.repartition(*key)


def dedupe(df: DataFrame) -> DataFrame:
    """Remove identical copies within one landing.

    Rows equal in (source_file, [member,] line_no, landed_at) are identical
    copies, so once the columns that identify a row are kept a whole-row
    distinct removes exactly them. Where rows were :func:`spread` before, by the
    row-identifying columns or coarser grouping columns used next, that
    partitioning already clusters copies, so the distinct runs after the
    shuffle only. A map-side partial distinct would hold every row in a hash
    table and reduce almost nothing, since copies are rare.
    """
    return df.distinct()


def _row_key(df: DataFrame) -> list[str]:
    return [c for c in ("source_file", "member", "line_no") if c in df.columns]


def dedupe_rows(rows: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Remove copies from landed rows of one landing per file, by row key.

    Rows are shuffled by the key (source_file, [member,] line_no), then one row
    per key is kept. Copies are identical, so any copy's values are exact; and
    unlike a whole-row distinct, a key-based dedup lets the optimizer prune
    the columns a job never reads down to the scan. Used before typing
    row-level facts, so parsing runs after the shuffle, spread over all tasks.
    With ``landed``, the table that holds the rows, the number of tasks follows
    its size (see :func:`spread`).
    """
    key = _row_key(rows)
    return (rows.repartition(*key) if landed is None else spread(rows, key, landed)).dropDuplicates(key)


def current_version(df: DataFrame) -> DataFrame:
    """Rows of each file's latest landing; identical copies counted once."""
    return dedupe_rows(latest_rows(df))


def first_landing(df: DataFrame) -> DataFrame:
    """Rows of each file's earliest landing; identical copies counted once."""
    return dedupe_rows(first_rows(df))


def chosen_fetches(download_log: DataFrame, which: str = "latest") -> DataFrame:
    """Each file's latest (or first) successful fetch; of several at one time the last (or first) by fetch_id."""
    time, fetch = F.col("fetched_at"), F.col("fetch_id")
    order = [time.desc(), fetch.desc()] if which == "latest" else [time.asc(), fetch.asc()]
    # The log has one row per fetch attempt and does not grow with the data.
    place = F.row_number().over(Window.partitionBy("file_name").orderBy(*order))
    return download_log.filter(F.col("http_status") == 200).withColumn("_n", place).filter(F.col("_n") == 1).drop("_n")


def is_short() -> Column:
    """Whether a fetch got fewer bytes than announced."""
    return F.col("bytes_received") < F.col("content_length")


def truncated_files(download_log: DataFrame, which: str = "latest") -> DataFrame:
    """File names whose latest (or first) successful fetch got fewer bytes than announced."""
    return chosen_fetches(download_log, which).filter(is_short()).select(F.col("file_name").alias("source_file"))


def drop_truncated(df: DataFrame, truncated: DataFrame) -> DataFrame:
    """Skip every row of a truncated file, so no partial archive is loaded.

    The join has no hint: Spark broadcasts the file names while the log that they
    come from is small.
    """
    return df.join(truncated, "source_file", "left_anti")


@dataclass
class Feeds:
    """The landed tables of one landing folder, read lazily with declared schemas.

    Per-file version tables are computed at most once per table and reused by
    every reader of the same ``Feeds``.
    """

    spark: SparkSession
    tables_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _versions: dict[tuple[str, bool], DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_landed(self.spark, self.tables_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return f"{self.tables_dir.rstrip('/')}/{name}.parquet"

    def log_months(self) -> tuple:
        """Oldest and newest ``YYYYMM`` month of the download log, reused while it is unchanged."""

        def build() -> tuple:
            row = self.download_log.agg(F.min("ref_month"), F.max("ref_month")).first()
            return (row[0], row[1])

        return cached_small(self.spark, [self.path("download_log")], "log_months", build)

    def registered_ids(self) -> DataFrame:
        """Distinct registry ids reduced to digits (broadcastable), reused while the registry is unchanged."""
        from quotaflow.operators.staging import registered_ids

        return cached_small(
            self.spark, [self.path("fund_registry")], "registered_ids", lambda: registered_ids(self.fund_registry)
        )

    def versions(self, name: str, latest: bool = True) -> DataFrame:
        """Per-file version table, reused across jobs while the landed files are unchanged."""
        key = (name, latest)
        if key not in self._versions:
            self._versions[key] = cached_small(
                self.spark, [self.path(name)], f"versions:{latest}", lambda: file_versions(self.table(name), latest)
            )
        return self._versions[key]

    def latest(self, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Rows of each file's latest landing (copies still present), optionally in a month range."""
        return rows_of_versions(self.table(name), self.versions(name, True), first, last)

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
