"""Raw regulator files load whole or not at all. All files here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from quotaflow.plans.raw_load import load_raw_files

DAILY = "CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ;VL_QUOTA\n"
BLC = "CNPJ_FUNDO_CLASSE;DT_COMPTC;TP_ATIVO;EMISSOR;VL_MERC_POS_FINAL\n"


def archive(*members: tuple[str, str | bytes]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members:
            zf.writestr(name, text)
    return packed.getvalue()


def daily_archive(*rows: str) -> bytes:
    return archive(("LEIAME.txt", "x"), ("inf.csv", DAILY + "\n".join(rows)))


def damaged(content: bytes, member: str) -> bytes:
    """The archive with one byte of a member's packed data changed."""
    info = zipfile.ZipFile(io.BytesIO(content)).getinfo(member)
    place = info.header_offset + 30 + len(member) + info.compress_size // 2
    return content[:place] + bytes([content[place] ^ 0xFF]) + content[place + 1 :]


def test_files_load_whole_or_not_at_all(spark, scratch):
    good = daily_archive("1;2021-01-04;10;1", "1;2021-01-05;20.5;1", ";2021-01-05;x;1", "2;bad;;1")
    positions = BLC + '5;2021-01-31;Ação;"Porto; ""Sul""";1.000,50\n5;2021-01-31;Ação;"Porto; ""Sul""";1\n5;2021-01-31;A;B;-3\n6;;A;B;3\n'
    net_assets = "CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ\n5;2021-01-31;7,5\n5;2021-01-31;n/d\n"
    many = BLC + "".join(f"{i};2021-01-31;A;B;{i * 7919 % 9973 + 1}\n" for i in range(3000))
    cda = archive(("cda_BLC_1.CSV", positions.encode("latin-1")), ("cda_pl_1.csv", net_assets), ("CONFID.csv", ""), ("blc.txt", "x"))
    cases = [
        ("inf_diario_fi_202101.zip", 1, daily_archive("9;2021-01-04;99;1")),
        ("inf_diario_fi_202101.zip", 2, good),
        ("inf_diario_fi_202102.zip", 1, good[: len(good) // 2]),
        ("inf_diario_fi_202103.zip", 1, archive(("LEIAME.txt", "x"))),
        ("inf_diario_fi_202104.zip", 1, archive(("a.csv", DAILY.encode() + b"1;2021-01-04;\xff;1\n"))),
        ("inf_diario_fi_202105.zip", 1, archive(("a.csv", ""))),
        ("cda_fi_202101.zip", 1, cda),
        ("cda_fi_202102.zip", 1, damaged(archive(("BLC_1.csv", positions.encode("latin-1")), ("BLC_2.csv", many), ("_PL_.csv", net_assets)), "BLC_2.csv")),
        ("inf_mensal_fi_202101.zip", 1, archive(("cotistas", "CNPJ_FUNDO;DT_COMPTC;QT_COTISTAS\n1;2021-01-31;3\n1;2021-01-31;\n"))),
        ("perfil_mensal_fi_202101.csv", 1, "CNPJ_FUNDO;DT_COMPTC;NR_COTST_BANCO;NR_COTST_RPPS\n1;2021-01-31;2;3\n1;;9;9\n".encode("latin-1")),
        ("notes.txt", 1, b"x"),
    ]
    rows = [(i, name, dt.datetime(2021, 5, day), content) for i, (name, day, content) in enumerate(cases)]
    files = spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content binary")
    got = {(r.file_id, r.kind): tuple(r[3:]) for r in load_raw_files(files, scratch).collect()}
    nothing = (0, 0, 0.0)
    assert got == {
        (0, "daily"): ("superseded", *nothing),
        (1, "daily"): ("ok", 4, 2, 30.5),
        (2, "daily"): ("unreadable", *nothing),
        (3, "daily"): ("missing", *nothing),
        (4, "daily"): ("unreadable", *nothing),
        (5, "daily"): ("ok", *nothing),
        (6, "positions"): ("ok", 2, 1, 1001.5),
        (6, "net_assets"): ("ok", 1, 1, 7.5),
        (7, "positions"): ("unreadable", *nothing),
        (7, "net_assets"): ("ok", 1, 1, 7.5),
        (8, "positions"): ("missing", *nothing),
        (8, "holders"): ("ok", 2, 1, 3.0),
        (9, "holders"): ("ok", 1, 1, 5.0),
    }
    staged = spark.read.parquet(f"{scratch}/positions").collect()
    assert [(r.source_file, r.emissor, r.valor_mercado, r.lines) for r in staged] == [("cda_fi_202101.zip", 'Porto; "Sul"', 1001.5, 2)]
    assert {r.source_file for r in spark.read.parquet(f"{scratch}/daily").collect()} == {"inf_diario_fi_202101.zip"}
    quarantine = {r.file_id: r for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert {i: [r.kind for r in q.reasons] for i, q in quarantine.items()} == {2: ["daily"], 4: ["daily"], 7: ["positions"]}
    assert all(bytes(q.content) == rows[i][3] and q.reasons[0].reason for i, q in quarantine.items())


@pytest.mark.parametrize("rows", [0, 1])
def test_nothing_to_load(spark, scratch, rows):
    files = spark.createDataFrame([(1, "notes.txt", dt.datetime(2021, 5, 1), b"")][:rows], "file_id long, file_name string, landed_at timestamp, content binary")
    assert load_raw_files(files, scratch).count() == 0
