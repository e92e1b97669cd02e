"""Readers for delivered invoice files held as bytes.

A delivered file is indivisible (a CSV may quote line breaks, a workbook is a
zip archive), so the unit of parallelism is the file: a table of
``(file_name, content)`` rows, or a folder read with Spark's ``binaryFile``
source, is spread over tasks.  There a small parser cuts each file into fields
and hands them on as columns of text, a bounded number of rows at a time;
missing values, numbers and dates are then made of them by Spark.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice, zip_longest
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.schemas import RAW_COLUMNS

# The parsers below run on executors; ship them by value so executors need
# only pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field texts that mean "missing" in a delivered CSV, in every column.
NULL_TOKENS = ("", "NA", "N/A", "nan", "NaN", "NULL", "null", "#N/A")

ROWS_PER_BATCH = 20_000  # rows of one file held at once
TEXT_PER_BATCH = 32 << 20  # and characters, unless one row has more

WORKBOOK_SUFFIXES = (".xlsx", ".xls")

Rows = Iterator[list[str | None]]


def _places(header: list[str | None]) -> list[int]:
    """Where each raw column stands in a file."""
    missing = [c for c in RAW_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"the header lacks columns {missing}: {header}")
    return [header.index(c) for c in RAW_COLUMNS]


def csv_rows(content: bytes, encoding: str = "ISO-8859-1") -> Rows:
    """The header and the fields of every line of a CSV export, exactly as decoded.

    Quoting follows RFC 4180.  Fields may be as long as the file.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    return filter(None, csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding, newline="")))


def _portions(rows: Rows) -> Iterator[list[list[str | None]]]:
    """Some rows at a time, so that neither their number nor their text grows with the file."""
    portion, size = [], 0
    while more := list(islice(rows, min(256, ROWS_PER_BATCH))):
        portion += more
        size += sum(len(field) for row in more for field in row if field)
        if len(portion) >= ROWS_PER_BATCH or size >= TEXT_PER_BATCH:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _as_columns(rows_of: Callable[[bytes], Rows]):
    """An Arrow function that turns files into text columns, with ``file_name`` first."""
    schema = pa.schema([pa.field(c, pa.string()) for c in ["file_name", *RAW_COLUMNS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                rows = iter(rows_of(content.as_py()) if content.is_valid else ())
                header = next(rows, None)
                if header is None:
                    continue
                places = _places(header)
                for portion in _portions(rows):
                    columns = list(zip_longest(*portion))
                    fields = [columns[i] if i < len(columns) else [None] * len(portion) for i in places]
                    names = pa.array([name.as_py()] * len(portion), pa.string())
                    yield pa.RecordBatch.from_arrays([names, *(pa.array(f, pa.string()) for f in fields)], schema=schema)

    return run


def _parsed(files: DataFrame, rows_of: Callable[[bytes], Rows]) -> DataFrame:
    text = ", ".join(f"{c} string" for c in ["file_name", *RAW_COLUMNS])
    return files.select("file_name", "content").mapInArrow(_as_columns(rows_of), text)


def _numbers(fields: DataFrame) -> DataFrame:
    """Quantity as an integer and UnitPrice as a double; null where the text is neither."""
    units = F.expr("try_cast(Quantity as double)")
    whole = F.when(units == F.floor(units), F.expr("try_cast(try_cast(Quantity as double) as int)"))
    return fields.withColumns({"Quantity": whole, "UnitPrice": F.expr("try_cast(UnitPrice as double)")})


def _columns(with_file_name: bool) -> list[str]:
    return ["file_name", *RAW_COLUMNS] if with_file_name else RAW_COLUMNS


def read_invoice_csv(files: DataFrame, with_file_name: bool = False) -> DataFrame:
    """Raw invoice lines of every CSV export in a ``(file_name, content)`` table.

    Fields are matched to columns by the header's names.  Those that say that a
    value is missing become null, as do fields that a short line lacks.
    """
    fields = _parsed(files, csv_rows)
    given = {c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in RAW_COLUMNS}
    return _numbers(fields.withColumns(given)).select(*_columns(with_file_name))


def binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as a ``(file_name, received_at, content)`` table."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


# -- workbooks ----------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL_NS)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook names no first sheet")


def excel_serial_to_datetime(serial: float) -> dt.datetime:
    """A spreadsheet date serial (1900 date system) as a naive datetime, to the microsecond."""
    micros = round(serial * 86_400_000_000)
    return _EXCEL_EPOCH + dt.timedelta(microseconds=micros)


def _elements(file: io.BufferedIOBase, parent: str, name: str) -> Iterator[ET.Element]:
    """The children ``name`` of ``parent`` one by one, each forgotten after its turn."""
    holder = None
    for event, element in ET.iterparse(file, ("start", "end")):
        tag = element.tag.rpartition("}")[2]
        if event == "start" and tag == parent:
            holder = element
        elif event == "end" and tag == name and holder is not None:
            yield element
            holder.clear()


def _cell_text(cell: ET.Element, shared: list[str]) -> tuple[str, str | None]:
    """A cell's kind (s for text, n for a number) and its raw value."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return "s", _text_of(inline) if inline is not None else ""
    value = cell.find("m:v", _NS)
    text = value.text if value is not None else None
    if kind == "s" and text is not None:
        return "s", shared[int(text)]
    return ("s" if kind in ("str", "e") else "n"), text


def workbook_rows(content: bytes) -> Rows:
    """The header and the fields of every row of a workbook's first sheet, as text.

    The sheet is read as a stream.  Absent cells are null and rows without any
    cell are left out.  InvoiceDate is a date serial or a text in either shape
    of the CSV exports, and comes out in ISO form; anything else there is an error.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        raise ValueError("not an .xlsx workbook (legacy binary .xls files are not supported)")
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as file:
                shared = [_text_of(item) for item in _elements(file, "sst", "si")]
        with book.open(_first_sheet_path(book)) as file:
            date, width = None, 0
            for row in _elements(file, "sheetData", "row"):
                fields: dict[int, tuple[str, str | None]] = {}
                place = 0
                for cell in row.findall("m:c", _NS):
                    at = _CELL_REF.match(cell.get("r") or "")
                    place = _column_index(at.group(1)) if at else place
                    fields[place] = _cell_text(cell, shared)
                    place += 1
                if all(text is None for _, text in fields.values()):
                    continue
                if not width:
                    width = max(fields) + 1
                    date = next((i for i, (_, text) in fields.items() if text == "InvoiceDate"), None)
                elif date in fields and fields[date][1] is not None:
                    kind, text = fields[date]
                    when = excel_serial_to_datetime(float(text)) if kind == "n" else _text_date(text)
                    fields[date] = ("s", when and when.isoformat(" "))
                yield [fields.get(i, ("s", None))[1] for i in range(width)]


def _text_date(text: str) -> dt.datetime | None:
    """A date cell typed as text, in either shape that the CSV exports use."""
    if text.strip() in NULL_TOKENS:
        return None
    for shape in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return dt.datetime.strptime(text.strip(), shape)
        except ValueError:
            continue
    raise ValueError(f"unreadable InvoiceDate cell {text!r}")


def read_invoice_workbooks(files: DataFrame, with_file_name: bool = False) -> DataFrame:
    """Raw invoice lines of the first sheet of every workbook in a ``(file_name, content)`` table."""
    fields = _numbers(_parsed(files, workbook_rows))
    return fields.withColumn("InvoiceDate", F.col("InvoiceDate").cast("timestamp_ntz")).select(*_columns(with_file_name))


def is_workbook(file_name: str = "file_name") -> Column:
    name = F.lower(F.col(file_name))
    return name.endswith(WORKBOOK_SUFFIXES[0]) | name.endswith(WORKBOOK_SUFFIXES[1])


def load_transactions(files: DataFrame) -> DataFrame:
    """Raw invoice lines of every delivered file, choosing the reader by suffix.

    ``.xlsx`` / ``.xls`` files are read as workbooks, anything else as CSV.
    Workbook dates are typed; they are rendered as ISO text so that both
    kinds share the raw schema and the cleaning rules.
    """
    csv_lines = read_invoice_csv(files.where(~is_workbook()))
    workbook_lines = read_invoice_workbooks(files.where(is_workbook())).withColumn(
        "InvoiceDate", F.date_format("InvoiceDate", "yyyy-MM-dd HH:mm:ss")
    )
    return csv_lines.unionByName(workbook_lines)


def load_summary(raw: DataFrame) -> DataFrame:
    """One row: the number of raw rows loaded and the raw column names."""
    return raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows", F.array(*[F.lit(c) for c in RAW_COLUMNS]).alias("column_names")
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines of every ``*.csv`` export under ``path`` (parsed by header)."""
    return read_invoice_csv(binary_files(spark, path, "*.csv"))


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines of the first sheet of every ``*.xlsx`` workbook under ``path``."""
    return read_invoice_workbooks(binary_files(spark, path, "*.xlsx"))


def load_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines of every delivered file under ``path``, reader chosen by suffix."""
    return load_transactions(binary_files(spark, path))
