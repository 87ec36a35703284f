"""Readers for landed feed tables, file manifests, archives and workbooks."""

from quotaflow.sources.landed import (
    Feeds,
    current_version,
    dedupe,
    dedupe_rows,
    drop_truncated,
    first_landing,
    first_rows,
    latest_rows,
    read_landed,
    truncated_files,
)
from quotaflow.sources.archives import archive_status, scan_delimited, scan_zip_csv, zip_members
from quotaflow.sources.workbooks import scan_workbooks

__all__ = [
    "archive_status",
    "scan_delimited",
    "scan_workbooks",
    "scan_zip_csv",
    "zip_members",
    "Feeds",
    "current_version",
    "dedupe",
    "dedupe_rows",
    "drop_truncated",
    "first_landing",
    "first_rows",
    "latest_rows",
    "read_landed",
    "truncated_files",
]
