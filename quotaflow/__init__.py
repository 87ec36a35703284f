"""quotaflow: fund analytics on Spark.

Regulator filings (daily NAV reports, portfolio holdings, shareholder profiles),
exchange quote workbooks and a fund registry are turned into a star schema,
daily rollups, portfolio analytics and per-fund JSON documents, for every fund
at once, using DataFrame operations only.

Sub-packages:

* ``functions`` - column expressions (id, number, date and text parsing,
  rounding, display formats).
* ``sources``   - readers for landed feed tables, file manifests, ZIP archives
  and workbooks.
* ``operators`` - DataFrame -> DataFrame building blocks: staging, curated
  rollups, series, holdings analytics, documents, reports and sinks.
* ``plans``     - end-to-end jobs that wire the operators together over a
  folder of landed tables.
* ``streaming`` - incremental ingestion and month refresh jobs.
"""

__version__ = "0.1.0"
