"""Incremental jobs give the batch result whatever the batching, stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotaflow.operators import staging
from quotaflow.plans import queries
from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources import landed
from quotaflow.sources.landed import Feeds, drop_truncated, first_landing, first_rows, truncated_files
from quotaflow.streaming import run_stream, staged_rows
from tests.compare import normalized


def land_in_parts(df, landing_dir: str, name: str, order_col: str, parts: int) -> list[str]:
    """Split a landed table into ``parts`` files by ``order_col`` rank, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{landing_dir}/_part{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(spark, src: str, landing_dir: str, name: str, i: int) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    fs = src_path.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src_path) if s.getPath().getName().endswith(".parquet")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{landing_dir}/{name}_{i:03d}.parquet"))


def test_daily_stream_matches_batch_with_restarts(spark, sf001, scratch):
    feeds = Feeds(spark, sf001)
    raw = feeds.daily_reports
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    parts = land_in_parts(raw, f"{scratch}/parts", "daily_reports", "landed_at", 4)
    spec = queries.daily_stream_spec()
    # Two files land, the job runs and stops; two more land, it resumes.
    for i in (0, 1):
        move_in(spark, parts[i], landing, "daily_reports", i)
    run_stream(spark, landing, "daily_reports*.parquet", spec, out, max_files_per_trigger=1)
    for i in (2, 3):
        move_in(spark, parts[i], landing, "daily_reports", i)
    run_stream(spark, landing, "daily_reports*.parquet", spec, out, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    run_stream(spark, landing, "daily_reports*.parquet", spec, out)
    got = normalized(staged_rows(spark, out).drop("ref_month").collect())
    want = normalized(staging.daily_fact(first_landing(raw)).drop("ref_month").collect())
    assert got == want


def test_replayed_batch_is_not_counted_twice(spark, sf001, scratch):
    from quotaflow.streaming.incremental import process_batch

    raw = Feeds(spark, sf001).exchange_quotes
    spec = queries.exchange_stream_spec()
    out = f"{scratch}/out"
    process_batch(raw, 0, spec, out)
    process_batch(raw, 0, spec, out)  # the same batch again, as after a crash before commit
    process_batch(raw, 1, spec, out)  # a later batch with the same workbooks is ignored
    got = normalized(staged_rows(spark, out).collect())
    want = normalized(staging.exchange_quotes_fact(raw).collect())
    assert got == want


def test_cda_stream_skips_archives_short_on_first_fetch(spark, sf001, scratch):
    feeds = Feeds(spark, sf001)
    raw = feeds.cda_positions
    landing = f"{scratch}/landing"
    parts = land_in_parts(raw, f"{scratch}/parts", "cda_positions", "landed_at", 3)
    for i, p in enumerate(parts):
        move_in(spark, p, landing, "cda_positions", i)
    got = normalized(queries.stream_cda_positions(spark, sf001, landing_dir=landing).collect())
    truncated = F.broadcast(truncated_files(feeds.download_log, which="first"))
    want_df = staging.cda_positions_fact(drop_truncated(first_rows(raw), truncated))
    want = normalized(want_df.select("source_file", "cnpj", "data_referencia", "tipo_ativo", "emissor", "isin", "valor_mercado", "fonte").collect())
    assert got == want


def test_tasks_that_sum_staged_positions_follow_the_rows(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(landed, "TASK_ROWS", 5)
    # Made-up positions: two of each asset code in one archive.
    cells = {"source_file": "a.zip", "member": "m.csv", "CNPJ_FUNDO": "01.000.000/0001-54", "DT_COMPTC": "2024-01-31", "VL_MERC_POS_FINAL": "2"}
    time = dt.datetime(2024, 2, 1)
    rows = [cells | {"line_no": i, "landed_at": time, "CD_ISIN": str(i // 2)} for i in range(100)]
    schema = LANDED_SCHEMAS["cda_positions"]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{scratch}/cda_positions.parquet")
    got = queries.stream_cda_positions(spark, sf001, landing_dir=scratch)
    assert got.rdd.getNumPartitions() == 20
    assert sorted((int(r["isin"]), r["valor_mercado"]) for r in got.collect()) == [(i, 4.0) for i in range(50)]


def test_landing_split_across_batches_counts_copies_once(spark, sf001, scratch):
    raw = Feeds(spark, sf001).daily_reports
    first_file = raw.agg(F.min("source_file")).first()[0]
    one = first_landing(raw.filter(F.col("source_file") == first_file))
    even = one.filter(F.col("line_no") % 2 == 0)
    odd = one.filter(F.col("line_no") % 2 == 1)
    # The same copy of one row lands in both halves, as a repeated line would.
    copy = even.orderBy("line_no").limit(1)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, part in enumerate([even, odd.unionByName(copy)]):
        part.coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        move_in(spark, f"{scratch}/parts/{i}", landing, "daily_reports", i)
    run_stream(spark, landing, "daily_reports*.parquet", queries.daily_stream_spec(), out, max_files_per_trigger=1)
    got = normalized(staged_rows(spark, out).drop("ref_month").collect())
    want = normalized(staging.daily_fact(one).drop("ref_month").collect())
    assert got == want
    assert spark.read.parquet(f"{out}/rows").select("batch_id").distinct().count() == 2


def test_streams_of_empty_tables_give_no_rows(spark, sf001, scratch):
    for name in ("daily_reports", "cda_positions", "holder_profiles", "exchange_quotes"):
        Feeds(spark, sf001).table(name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
        stream = getattr(queries, f"stream_{name}")
        # The second call finds rows that landed after an empty batch.
        assert stream(spark, sf001, landing_dir=scratch).count() == 0
        Feeds(spark, sf001).table(name).limit(50).write.parquet(f"{scratch}/{name}_later.parquet")
        assert stream(spark, sf001, landing_dir=scratch).count() > 0


def test_copies_in_a_split_workbook_stay(spark, sf001, scratch):
    raw = Feeds(spark, sf001).exchange_quotes
    book = raw.filter(F.col("source_file") == raw.agg(F.min("source_file")).first()[0]).dropDuplicates(["sheet_row"])
    first, rest = book.filter("sheet_row <= 20"), book.filter("sheet_row > 20 OR sheet_row = 7")  # row 7 comes twice
    for i, part in enumerate([first, rest, book]):  # at last the whole workbook lands again
        part.coalesce(1).write.parquet(f"{scratch}/exchange_quotes_{i}.parquet")
        got = queries.stream_exchange_quotes(spark, sf001, landing_dir=scratch)
    assert normalized(got.collect()) == normalized(staging.exchange_quotes_fact(first.unionByName(rest)).collect())
