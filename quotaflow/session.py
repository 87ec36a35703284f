"""Session-level helpers: storage locations and size-checked broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

# Largest side, in rows, that is broadcast after its size has been checked.
BROADCAST_MAX_ROWS = 200_000


def shared_root(spark: SparkSession) -> str:
    """Shared folder for staged tables and stream state.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``;
    a machine-local temporary folder would not survive a lost executor.
    """
    # Spark makes a new folder under the configured one for each application;
    # stream state has to outlive that.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass an explicit output path"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, *parts: object) -> str:
    """Stable folder under the shared root for one input location and parameter set."""
    digest = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/quotaflow/{digest}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A broadcastable copy of ``df`` when it has at most ``max_rows`` rows, else ``df``.

    Meant for inputs that are small by nature (one row per landed file, per
    registered fund, per dimension value) but whose size is not known to the
    optimizer. One job computes ``df`` and fetches at most ``max_rows + 1``
    rows; a small result becomes a local relation that the join broadcasts
    without recomputing ``df``. A larger one is returned unchanged, so the join
    falls back to a shuffle (with adaptive skew handling) instead.
    """
    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    # Timestamps travel as epoch microseconds so no time zone is applied.
    plain = df.select(*[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in df.columns])
    rows = plain.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    schema = StructType([StructField(f.name, f.dataType, True) for f in plain.schema.fields])
    local = df.sparkSession.createDataFrame(rows, schema)
    local = local.select(*[F.timestamp_micros(c).alias(c) if c in ts_cols else F.col(c) for c in df.columns])
    return F.broadcast(local)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python inside tasks (file scans) need the package on every
    executor. It is zipped into the shared folder and added with
    ``addPyFile``, which distributes it to executors, including ones started
    later.
    """
    import io
    import zipfile
    from pathlib import Path

    import quotaflow

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(quotaflow.__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f.relative_to(pkg.parent).as_posix())
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    target = f"{shared_root(spark)}/quotaflow-pyfiles/quotaflow-{digest}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


_SMALL_CACHE: dict[tuple, object] = {}


def path_signature(spark: SparkSession, path: str) -> tuple:
    """Modification time, total length and file count of a file or folder.

    Changes whenever a file is added, replaced or removed, so it can key
    caches of results derived from the path's contents.
    """
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    summary = fs.getContentSummary(p)
    return (path, status.getModificationTime(), summary.getLength(), summary.getFileCount())


def cached_small(spark: SparkSession, paths: list[str], label: str, build):
    """Result of ``build()`` for small derived data, reused while its input files are unchanged.

    Meant for bounded metadata (per-file versions, registry ids, run window)
    that every job of a session would otherwise recompute from the same
    landed files. Keyed by application, label and input file signatures.
    """
    key = (spark.sparkContext.applicationId, label, tuple(path_signature(spark, p) for p in paths))
    if key not in _SMALL_CACHE:
        _SMALL_CACHE[key] = build()
    return _SMALL_CACHE[key]
