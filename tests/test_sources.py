"""Readers of delivered files: CSV bytes and workbooks."""

import datetime as dt
import io
import zipfile

from shopvalue.session import stored_singly
from shopvalue.sources import files


def test_csv_bytes_by_header(spark):
    # made-up export: permuted header, quoted comma and quote, a null-token id
    text = ('Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\r\n'
            'United Kingdom,536365,85123A,"PRICE £1, ""SPECIAL""",6,12/1/2010 8:26,2.55,NA\r\n'
            'France,536366,22633,"TWO\nLINES",2,12/1/2010 8:28,1.85,17850.0\n')
    df = spark.createDataFrame([("f.csv", text.encode("ISO-8859-1"))], "file_name string, content binary")
    rows = files.read_invoice_csv(df).orderBy("InvoiceNo").collect()
    assert len(rows) == 2
    assert rows[0].Description == 'PRICE £1, "SPECIAL"' and rows[0].CustomerID is None
    assert rows[0].Quantity == 6 and rows[0].UnitPrice == 2.55 and rows[0].InvoiceDate == "12/1/2010 8:26"
    assert rows[1].Description == "TWO\nLINES" and rows[1].CustomerID == "17850.0"


def _xlsx(rows, extra_sheet=False):
    """A minimal workbook; text as shared strings, numbers and date serials as numbers."""
    shared, sheet_rows = [], []
    for r_i, row in enumerate(rows, start=1):
        cells = []
        for c_i, v in enumerate(row):
            ref = f"{chr(65 + c_i)}{r_i}"
            if v is None:
                continue
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r_i}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = '<sheet name="Data" sheetId="1" r:id="rId1"/>' + ('<sheet name="Notes" sheetId="2" r:id="rId2"/>' if extra_sheet else "")
    rels = ('<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            + ('<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>' if extra_sheet else ""))
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")
        if extra_sheet:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_first_sheet(spark):
    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    serial = (dt.datetime(2010, 12, 1, 8, 26) - dt.datetime(1899, 12, 30)).total_seconds() / 86400
    content = _xlsx([header, ["536365", "85123A", "MUG", 6, serial, 2.55, "17850.0", "United Kingdom"],
                     ["536366", None, None, 2, serial, 1.5, None, "France"]], extra_sheet=True)
    df = spark.createDataFrame([("a.xlsx", content)], "file_name string, content binary")
    rows = files.read_invoice_workbooks(df).orderBy("InvoiceNo").collect()
    assert len(rows) == 2
    assert rows[0].InvoiceDate == dt.datetime(2010, 12, 1, 8, 26) and rows[0].CustomerID == "17850.0"
    assert rows[1].StockCode is None and rows[1].Quantity == 2
    loaded = files.load_transactions(df).collect()
    assert loaded[0].InvoiceDate == "2010-12-01 08:26:00"


def test_legacy_xls_fails_clearly(spark):
    import pytest
    from pyspark.errors import PySparkException

    # made-up bytes standing in for a legacy binary workbook
    df = spark.createDataFrame([("old.xls", b"\xd0\xcf\x11\xe0not a zip")], "file_name string, content binary")
    with pytest.raises(PySparkException, match="legacy binary .xls"):
        files.load_transactions(df).collect()


def test_long_file_arrives_in_batches(monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_BATCH", 100)
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
    content = (header + "1,A,,2,1/2/2023 9:05,1.5,7.0,France\r\n" * 250).encode("ISO-8859-1")
    assert [len(p) for p in files._portions(iter(files.csv_rows(content)))] == [100, 100, 51]
    monkeypatch.setattr(files, "TEXT_PER_BATCH", 1000)
    assert sum(len(p) for p in files._portions(iter(files.csv_rows(content * 9)))) == 251 * 9


def test_odd_lines(spark):
    # made-up export: a field beyond the parser's usual limit, a short line, an empty one, odd numbers
    long = "x" * 200_000 + ", y"
    lines = [
        "CustomerID,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,Extra,UnitPrice,Country",
        f'7,1,A,"{long}",6.0,1/2/2023 9:05,e,1e-3,France', "8,2,B", "", "N/A,3,null,#N/A,2.5,NaN,e,free,  NA",
    ]
    df = spark.createDataFrame([("a.csv", "\r\n".join(lines).encode()), ("b.csv", b""), ("c.csv", None)], "file_name string, content binary")
    one, two, three = files.read_invoice_csv(df, with_file_name=True).orderBy("InvoiceNo").collect()
    assert tuple(one) == ("a.csv", "1", "A", long, 6, "1/2/2023 9:05", 0.001, "7", "France")
    assert tuple(two) == ("a.csv", "2", "B", None, None, None, None, "8", None)
    assert tuple(three) == ("a.csv", "3", None, None, None, None, None, None, "  NA")


def test_workbook_dates_typed_as_text():
    import pytest

    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    row = lambda date: ["1", "A", "MUG", 6, date, 2.5, "7", "France"]
    _, *parsed = files.workbook_rows(_xlsx([header, row("2023-01-02 09:05:00"), row("1/2/2023 9:05")]))
    assert [r[4] for r in parsed] == ["2023-01-02 09:05:00"] * 2
    with pytest.raises(ValueError, match="unreadable InvoiceDate"):
        list(files.workbook_rows(_xlsx([header, row("soon")])))


def test_files_stored_together_are_spread_over_tasks(spark, tmp_path):
    # made-up exports
    rows = [(f"{i}.csv", b"InvoiceNo\n%d" % i) for i in range(12)]
    spark.createDataFrame(rows, "file_name string, content binary").coalesce(1).write.parquet(f"{tmp_path}/files")
    singly = stored_singly(spark.read.parquet(f"{tmp_path}/files"))
    assert len(singly.inputFiles()) == 12
    assert sorted((r.file_name, bytes(r.content)) for r in singly.collect()) == sorted(rows)
