"""A table of daily quotes in numbered versions, each of which can be read whole.

``data`` holds a folder for each write and ``commits`` a small JSON file for each version,
which names its folder. Readers only look into folders that a commit names. The commit is
put in place by one rename, so a write that stops before it changes nothing for them.

A version adds only the files that landed since the one before. Reading it takes the
latest landing of every file up to then, so unchanged files are stored once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum
from quotaflow.operators.sinks import path_exists
from quotaflow.operators.staging import daily_fact
from quotaflow.sources.landed import dedupe_rows, latest_rows

COMMITS = "version long, as_of_micros long, folder string"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(time: dt.datetime) -> int:
    return (time.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def commits(spark: SparkSession, table_dir: str) -> list:
    """Committed versions in order; one small row each."""
    if not path_exists(spark, f"{table_dir}/commits"):
        return []
    return spark.read.schema(COMMITS).json(f"{table_dir}/commits").orderBy("version").collect()


def put_commit(spark: SparkSession, table_dir: str, commit: dict) -> None:
    """Write a commit file under a hidden name and rename it; fails if the version exists."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    hidden = fs_package.Path(f"{table_dir}/commits/.{uuid.uuid4().hex}")
    out = hidden.getFileSystem(conf).create(hidden)
    out.write(bytearray(json.dumps(commit).encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(getattr(fs_package, "Options$Rename"), 0)  # none: don't overwrite
    target = fs_package.Path(f"{table_dir}/commits/{commit['version']:08}.json")
    fs_package.FileContext.getFileContext(hidden.toUri(), conf).rename(hidden, target, options)


def write_data(rows: DataFrame, table_dir: str, after: dt.datetime | None, until: dt.datetime) -> str:
    """Write the quotes of files that landed in (after, until] to a new folder, which no version has yet."""
    landed = rows.where(F.col("landed_at") <= F.lit(until))
    if after is not None:
        landed = landed.where(F.col("landed_at") > F.lit(after))
    folder = uuid.uuid4().hex
    daily_fact(dedupe_rows(latest_rows(landed)), "landed_at").write.parquet(f"{table_dir}/data/{folder}")
    return folder


def commit_version(rows: DataFrame, table_dir: str, as_of: dt.datetime) -> int:
    """Commit the landed ``rows`` up to ``as_of`` as a new version and return its number.

    If that time is committed already, its version is returned. Earlier times than the
    last committed one are refused.
    """
    spark = rows.sparkSession
    done = commits(spark, table_dir)
    for commit in done:
        if commit.as_of_micros == _micros(as_of):
            return commit.version
    last = done[-1].as_of_micros if done else None
    if last is not None and _micros(as_of) < last:
        raise ValueError(f"{as_of} is before the last committed version")
    after = None if last is None else EPOCH + dt.timedelta(microseconds=last)
    commit = {"version": len(done) + 1, "as_of_micros": _micros(as_of), "folder": write_data(rows, table_dir, after, as_of)}
    put_commit(spark, table_dir, commit)
    return commit["version"]


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The quotes of a version, by default the last one."""
    chosen = [c for c in commits(spark, table_dir) if version is None or c.version <= version]
    if not chosen or version not in (None, chosen[-1].version):
        raise ValueError(f"{table_dir} has no version {version or ''}".rstrip())
    # Each folder has one landing of a file at most, and later folders have later ones.
    rows = spark.read.parquet(*[f"{table_dir}/data/{c.folder}" for c in chosen])
    return latest_rows(rows.drop("ref_month")).drop("landed_at")


def last_landings_of_years(rows: DataFrame) -> list[dt.datetime]:
    """The last landing of each UTC calendar year."""
    landings = rows.select(F.unix_micros("landed_at").alias("m")).distinct().collect()
    last: dict[int, dt.datetime] = {}
    for time in sorted(EPOCH + dt.timedelta(microseconds=r.m) for r in landings):
        last[time.year] = time
    return list(last.values())


def version_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version with its time, rows, funds and total net assets, read back from the table."""
    parts = [
        read_version(spark, table_dir, c.version).agg(
            F.lit(c.version).cast("long").alias("version"),
            F.timestamp_micros(F.lit(c.as_of_micros)).alias("as_of"),
            F.count("*").alias("rows"),
            F.countDistinct(F.when(F.col("cnpj") != "", F.col("cnpj"))).alias("funds"),
            F.coalesce(exact_sum("patrimonio_liquido"), F.lit(0.0)).alias("patrimonio_liquido"),
        )
        for c in commits(spark, table_dir)
    ]
    empty = spark.createDataFrame([], "version long, as_of timestamp, rows long, funds long, patrimonio_liquido double")
    return reduce(DataFrame.union, parts, empty)
