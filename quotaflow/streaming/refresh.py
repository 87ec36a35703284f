"""Refresh of recent months in a month-partitioned staging table.

Restated regulator files replace whole months. The staged daily fact is
partitioned by source month, so a refresh rewrites only the partitions of the
window with dynamic partition overwrite and leaves every other month as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def refresh_months(rows: DataFrame, table_dir: str, partition_column: str = "ref_month") -> None:
    """Replace the partitions present in ``rows``; other partitions stay untouched.

    ``rows`` must already be limited to the months being refreshed; a month
    without rows is not written, so it keeps whatever was stored (or stays
    absent).
    """
    (
        rows.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(table_dir)
    )
