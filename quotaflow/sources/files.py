"""Feeds read straight from landed regulator files instead of landed tables.

:class:`FileFeeds` offers the same tables as :class:`quotaflow.sources.landed.Feeds`
(``daily_reports``, ``cda_positions`` ...), each produced by a scan of the raw
files in one landing folder, so every job can run from archives as landed.
The fund registry and the download log are small tables given alongside.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources.archives import scan_delimited, scan_zip_csv
from quotaflow.sources.landed import Feeds, read_landed
from quotaflow.sources.workbooks import scan_workbooks


def _cells(name: str) -> list[str]:
    skip = {"source_file", "member", "line_no", "landed_at"}
    return [f.name for f in LANDED_SCHEMAS[name].fields if f.name not in skip]


# File name pattern, member choice and encoding of each regulator feed.
FILE_LAYOUT = {
    "daily_reports": ("inf_diario_fi_*.zip", "first_csv", None, "utf-8"),
    "monthly_positions": ("inf_mensal_fi_*.zip", "first_contains", "carteira", "utf-8"),
    "monthly_holders": ("inf_mensal_fi_*.zip", "first_contains", "cotist", "utf-8"),
    "cda_positions": ("cda_fi_*.zip", "icontains", "blc", "ISO-8859-1"),
    "cda_net_assets": ("cda_fi_*.zip", "icontains", "_pl_", "ISO-8859-1"),
}


@dataclass
class FileFeeds(Feeds):
    """Feeds scanned from raw files in ``landing_dir``; registry and log from ``tables_dir``."""

    landing_dir: str = ""
    _scans: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        """Scanned tables derive from the landing folder; registry and log are tables."""
        if name in ("fund_registry", "download_log"):
            return super().path(name)
        return self.landing_dir

    def table(self, name: str) -> DataFrame:
        if name in ("fund_registry", "download_log"):
            return super().table(name)
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        return self._scans[name]

    def _scan(self, name: str) -> DataFrame:
        spark: SparkSession = self.spark
        cols = LANDED_SCHEMAS[name].fieldNames()
        if name in FILE_LAYOUT:
            pattern, member, value, encoding = FILE_LAYOUT[name]
            df = scan_zip_csv(spark, self.landing_dir, _cells(name), pattern, member, value, encoding)
        elif name == "holder_profiles":
            df = scan_delimited(spark, self.landing_dir, _cells(name), "perfil_mensal_fi_*.csv")
        elif name == "exchange_quotes":
            df = scan_workbooks(spark, self.landing_dir)
        else:
            return read_landed(spark, self.tables_dir, name)
        return df.select(*cols)
