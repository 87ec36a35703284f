"""Tables that are kept up to date: rollups from stored totals, daily totals that close, and committed versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotaflow.operators import snapshots
from quotaflow.operators.curated import ROLLUP_DIMENSIONS
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.streaming.daily_totals import late_daily_totals
from quotaflow.streaming.rollup_store import maintained_rollups, take_landings
from tests.test_quote_history import UTC

NAMES = ("source_file", "landed_at", "line_no", "CNPJ_FUNDO", "DT_COMPTC", "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA")


def landed(spark, rows):
    schema = LANDED_SCHEMAS["daily_reports"]
    return spark.createDataFrame([tuple(dict(zip(NAMES, row)).get(f) for f in schema.fieldNames()) for row in rows], schema)


def made_up_landings():
    """Rows of files that land once or several times; the last one loses all its rows of one fund."""
    rng = random.Random(7)
    rows = []
    for month, hours in [(1, (1, 5)), (2, (2,)), (3, (3, 4, 6))]:
        for hour in hours:
            for line in range(12):
                fund = str(rng.randrange(1, 4 if hour < 6 else 3))
                rows.append((f"inf_20210{month}.zip", dt.datetime(2021, 6, 1, hour, tzinfo=UTC), line, fund, f"2021-0{month}-1{rng.randrange(3)}", str(rng.randrange(4) / 10), str(rng.randrange(9) / 100), "1"))
    return rows + rows[:3]


def test_maintained_rollups_equal_a_rebuild(spark, scratch):
    rows = made_up_landings()
    funds = [(1, "1", "A", "G", None), (2, "2", "B", "G", "x"), (3, "3", "C", "H", None), (4, "1", "A", "H", None)]
    registry = spark.createDataFrame(funds, "position long, cnpj string, categoria_cvm string, gestora string, grupo_looker string")
    registry = registry.withColumns({"nome": F.lit("x"), "classe_anbima": F.lit("x")})
    store, taken = f"{scratch}/store", []
    for hour in (1, 2, 2, 5, 6):
        so_far = [r for r in rows if r[1].hour <= hour]
        taken.append(sorted(r.source_file for r in take_landings(landed(spark, so_far), registry, store).collect()))
        newest = {}
        for r in so_far:
            newest[r[0]] = max(r[1], newest.get(r[0], r[1]))
        want = {}
        for r in {r for r in so_far if r[1] == newest[r[0]] and float(r[5]) > 0}:
            for fund in funds:
                for i, dimension in enumerate(ROLLUP_DIMENSIONS):
                    if fund[1] == r[3]:
                        want.setdefault((dimension, r[4], fund[2 + i]), []).append((float(r[5]), float(r[6]), r[1].hour))
        got = {(r.dimension, str(r.data_cotacao), r.valor): r for r in maintained_rollups(spark, store).withColumn("hour", F.hour("refreshed_at")).collect()}
        assert got.keys() == want.keys()
        for key, values in want.items():
            nav, net, hours = zip(*values)
            assert (got[key].quotes, got[key].hour) == (len(values), max(hours))
            assert (got[key].valor_cota, got[key].patrimonio_liquido) == pytest.approx((sum(nav) / len(nav), sum(net)))
    assert taken == [["inf_202101.zip"], ["inf_202102.zip"], [], ["inf_202101.zip", "inf_202103.zip"], ["inf_202103.zip"]]
    assert not any(key[2] == "C" and key[1].startswith("2021-03") for key in got)


def test_days_close_and_late_rows_are_kept_apart(spark, scratch):
    day = dt.datetime(2021, 3, 1, tzinfo=UTC)
    rows = [
        ("a.zip", day, 1, "1", "2021-01-15", "1", "10", "1"),  # lands on the very day of the closing
        ("a.zip", day, 2, "1", "2021-01-16", "1", "20", "1"),
        ("a.zip", day, 3, "1", "bad", "1", "99", "1"),
        ("b.zip", day + dt.timedelta(days=1), 1, "2", "2021-01-16", "0", "5", None),
        ("b.zip", day + dt.timedelta(days=1), 2, "2", "2021-02-20", "1", None, None),
        ("a.zip", day + dt.timedelta(days=2), 1, "1", "2021-01-16", "1", "77", "1"),  # a restatement
    ]
    want = {
        "2021-01-15": (0, 0.0, 0.0, 1, 10.0, 1.0),
        "2021-01-16": (1, 20.0, 1.0, 1, 5.0, 0.0),
        "2021-02-20": (1, 0.0, 0.0, 0, 0.0, 0.0),
    }
    for name, batches in [("one", [rows]), ("many", [rows[:2], rows[2:4], rows[3:]])]:
        for number, batch in enumerate(batches):
            landed(spark, batch).coalesce(1).write.parquet(f"{scratch}/{name}/daily_reports_{number}.parquet")
            got = late_daily_totals(spark, f"{scratch}/{name}", f"{scratch}/{name}-out")
        columns = ["rows", "patrimonio_liquido", "captacoes", "late_rows", "late_patrimonio_liquido", "late_captacoes"]
        assert {str(r.data_cotacao): tuple(r[c] for c in columns) for r in got.collect()} == want
        assert spark.read.parquet(f"{scratch}/{name}-out/late_rows").count() == 2


def test_versions_are_whole_and_stay(spark, scratch):
    rows, table = made_up_landings(), f"{scratch}/table"
    raw = landed(spark, rows)
    times = [dt.datetime(2021, 6, 1, hour, tzinfo=UTC) for hour in (2, 4, 6)]

    def expected(time):
        newest = {}
        for r in rows:
            if r[1] <= time:
                newest[r[0]] = max(r[1], newest.get(r[0], r[1]))
        return sorted({(r[0], r[2], r[3], float(r[5])) for r in rows if newest.get(r[0]) == r[1]})

    def found(version=None):
        return sorted(map(tuple, snapshots.read_version(spark, table, version).select("source_file", "line_no", "cnpj", "valor_cota").collect()))

    assert [snapshots.commit_version(raw, table, t) for t in times[:2]] == [1, 2]
    snapshots.write_data(raw, table, times[1], times[2])  # a write that stopped before its commit
    assert found() == expected(times[1])
    assert [snapshots.commit_version(raw, table, t) for t in times] == [1, 2, 3]
    assert [found(v) for v in (1, 2, 3)] == [expected(t) for t in times]
    with pytest.raises(Exception, match="(?i)exist"):
        snapshots.put_commit(spark, table, {"version": 3, "as_of_micros": 0, "folder": "x"})
    assert found() == expected(times[2])
    summary = snapshots.version_summary(spark, table).collect()
    assert [(r.version, r.rows, r.funds) for r in summary] == [(i + 1, len(e), len({x[2] for x in e})) for i, e in enumerate(map(expected, times))]
    with pytest.raises(ValueError):
        snapshots.commit_version(raw, table, times[0] - dt.timedelta(hours=1))
