"""Round trips through the file scans: archives, delimited files and workbooks."""

from __future__ import annotations

import io
import re
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from quotaflow.operators import staging
from quotaflow.sources import archive_status, scan_delimited, scan_workbooks, scan_zip_csv, zip_members
from quotaflow.sources.landed import Feeds, current_version
from quotaflow.schemas import LANDED_SCHEMAS

DAILY_CELLS = [f.name for f in LANDED_SCHEMAS["daily_reports"].fields][3:]


def write_zip(path: Path, members: dict[str, bytes]) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def csv_text(header: list[str], rows: list[list[str | None]], sep: str = ";") -> str:
    def cell(v):
        if v is None:
            return ""
        if any(ch in v for ch in (sep, '"', "\n")):
            return '"' + v.replace('"', '""') + '"'
        return v

    return "\n".join([sep.join(header)] + [sep.join(cell(v) for v in r) for r in rows]) + "\n"


def test_daily_archives_round_trip_with_drifting_headers(spark, sf0001, scratch):
    rows = current_version(Feeds(spark, sf0001).daily_reports).orderBy("source_file", "line_no").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    expected = []
    for k, (name, file_rows) in enumerate(sorted(by_file.items())):
        # Older files carry CNPJ_FUNDO first; newer ones the class header, in another order.
        header = list(reversed(DAILY_CELLS)) if k % 2 else DAILY_CELLS
        body = [[r[c] for c in header] for r in file_rows]
        member = name.replace(".zip", ".csv")
        write_zip(Path(scratch) / name, {"readme.txt": b"ignored", member: csv_text(header, body).encode("utf-8")})
        for i, r in enumerate(file_rows):
            expected.append((name, member, i + 2, *[r[c] if r[c] is not None else "" for c in DAILY_CELLS]))
    got = scan_zip_csv(spark, scratch, DAILY_CELLS).select("source_file", "member", "line_no", *DAILY_CELLS)
    got_rows = sorted(tuple("" if v is None else v for v in r) for r in got.collect())
    assert got_rows == sorted(tuple("" if v is None else v for v in r) for r in expected)


def test_member_selection_and_listing(spark, scratch):
    write_zip(
        Path(scratch) / "inf_mensal_fi_202001.zip",
        {
            "inf_mensal_fi_carteira_202001.csv": csv_text(["CNPJ_FUNDO", "TP_APLIC"], [["40.207.913/0008-66", "Cotas de Fundos"]]).encode(),
            "inf_mensal_fi_cotistas_202001.csv": csv_text(["CNPJ_FUNDO", "QT_COTISTAS"], [["40.207.913/0008-66", "38"]]).encode(),
        },
    )
    cart = scan_zip_csv(spark, scratch, ["CNPJ_FUNDO", "TP_APLIC"], member="first_contains", member_value="carteira").collect()
    cot = scan_zip_csv(spark, scratch, ["QT_COTISTAS"], member="first_contains", member_value="cotist").collect()
    assert [r["TP_APLIC"] for r in cart] == ["Cotas de Fundos"] and [r["QT_COTISTAS"] for r in cot] == ["38"]
    listing = zip_members(spark, scratch).orderBy("member").collect()
    assert [r["member"] for r in listing] == ["inf_mensal_fi_carteira_202001.csv", "inf_mensal_fi_cotistas_202001.csv"]
    assert listing[0]["size"] == len(listing[0]["content"].encode())


def test_corrupt_and_truncated_archives_give_no_rows(spark, scratch):
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("cda_fi_BLC_1_202001.csv", csv_text(["CNPJ_FUNDO", "VL_MERC_POS_FINAL"], [["1", "10,5"]] * 2000))
    data = good.getvalue()
    (Path(scratch) / "cda_fi_202001.zip").write_bytes(data)
    (Path(scratch) / "cda_fi_202002.zip").write_bytes(data[: len(data) // 2])  # made-up truncated download
    (Path(scratch) / "cda_fi_202003.zip").write_bytes(b"not a zip at all")  # made-up corrupt file
    rows = scan_zip_csv(spark, scratch, ["CNPJ_FUNDO", "VL_MERC_POS_FINAL"], member="icontains", member_value="blc")
    assert {r["source_file"] for r in rows.select("source_file").distinct().collect()} == {"cda_fi_202001.zip"}
    assert rows.count() == 2000
    status = {r["source_file"]: r["status"] for r in archive_status(spark, scratch).collect()}
    assert status == {"cda_fi_202001.zip": "ok", "cda_fi_202002.zip": "corrupt", "cda_fi_202003.zip": "corrupt"}


def test_latin1_profile_with_quoted_separators(spark, scratch):
    header = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "NR_COTST_PF_VAREJO"]
    body = [["01.000.000/0001-54", 'FUNDO "AÇÃO"; LINHA\nDUPLA', "2024-01-31", "12,5"]]
    (Path(scratch) / "perfil_mensal_fi_202401.csv").write_bytes(csv_text(header, body).encode("ISO-8859-1"))
    got = scan_delimited(spark, scratch, header).first()
    assert got["DENOM_SOCIAL"] == 'FUNDO "AÇÃO"; LINHA\nDUPLA' and got["line_no"] == 2
    assert got["NR_COTST_PF_VAREJO"] == "12,5"


def xlsx(rows: list[list[object]]) -> bytes:
    """A minimal workbook: first row strings via the shared table, numbers inline."""
    shared: list[str] = []

    def ref(j: int, i: int) -> str:
        return f"{chr(65 + j)}{i}"

    sheet_rows = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref(j, i)}"><v>{v}</v></c>')
            elif i == 1:
                shared.append(v)
                cells.append(f'<c r="{ref(j, i)}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref(j, i)}" t="inlineStr"><is><t>{v}</t></is></c>')
        sheet_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


def test_workbooks_with_either_header_pair(spark, scratch):
    (Path(scratch) / "cotas_bolsa_2023S1.xlsx").write_bytes(
        xlsx([["CNPJ do Fundo", "Data", "Valor da Cota", "Patrimônio Líquido"], [1234567000189, "02/01/2023", "1,5", "1.234,56"]])
    )
    (Path(scratch) / "cotas_bolsa_2023S2.xlsx").write_bytes(
        xlsx([[" CNPJ ", "Data de Referência", "Valor da Cota", "Patrimônio Líquido"], ["01.234.567/0001-89", 45322, "-", "10,00"]])
    )
    rows = scan_workbooks(spark, scratch)
    typed = {r["source_file"]: r for r in staging.exchange_quotes_fact(rows).collect()}
    first, second = typed["cotas_bolsa_2023S1.xlsx"], typed["cotas_bolsa_2023S2.xlsx"]
    assert (first["cnpj"], str(first["data_cotacao"]), first["valor_cota"], first["patrimonio_liquido"]) == (
        "01234567000189",
        "2023-01-02",
        1.5,
        1234.56,
    )
    assert (second["cnpj"], str(second["data_cotacao"]), second["valor_cota"], second["sheet_row"]) == (
        "01234567000189",
        "2024-01-31",
        None,
        2,
    )
    assert rows.filter(F.col("cnpj_do_fundo").isNotNull()).count() == 1


def test_workbooks_without_references_and_broken_ones(spark, scratch):
    book = xlsx([["CNPJ", "Data"], ["71", "02/01/2023"], ["72", "03/01/2023"]])

    def edited(name: str, change) -> None:
        with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(Path(scratch) / name, "w") as new:
            for part in old.namelist():
                text = old.read(part).decode()
                new.writestr(part, change(text) if "sheet1" in part else text)

    edited("plain.xlsx", lambda text: re.sub(r' r="[A-Z]*[0-9]+"', "", text))
    edited("broken.xlsx", lambda text: text.replace("<t>72</t>", "<t>72</x>"))
    edited("missing.xlsx", lambda text: text.replace('t="s"><v>0<', 't="s"><v>9<'))
    (Path(scratch) / "empty.xlsx").write_bytes(b"")
    rows = scan_workbooks(spark, scratch).orderBy("sheet_row").collect()
    assert [(r.source_file, r.sheet_row, r.cnpj, r.data) for r in rows] == [
        ("plain.xlsx", 2, "71", "02/01/2023"),
        ("plain.xlsx", 3, "72", "03/01/2023"),
    ]


def test_file_feeds_give_the_daily_fact_of_the_landed_rows(spark, sf0001, scratch):
    from quotaflow.plans.star_schema import ingest_daily
    from quotaflow.sources.files import FileFeeds

    rows = current_version(Feeds(spark, sf0001).daily_reports).orderBy("source_file", "line_no").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, file_rows in by_file.items():
        body = [[r[c] for c in DAILY_CELLS] for r in file_rows]
        write_zip(Path(scratch) / name, {name.replace(".zip", ".csv"): csv_text(DAILY_CELLS, body).encode("utf-8")})
    from_files = ingest_daily(FileFeeds(spark, sf0001, landing_dir=scratch)).drop("line_no")
    from_rows = ingest_daily(Feeds(spark, sf0001)).drop("line_no")

    def bag(df):
        # Empty cells come back from text as '' where the landed rows hold null.
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())

    assert bag(from_files) == bag(from_rows)
