"""Writing and reading back the stored tables and the CSV exports."""

from __future__ import annotations

import logging
import threading
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.operators import cleaning
from shopvalue.session import checkpoint, file_system, remove_on_exit
from shopvalue.sources.segments import SegmentLoad, load_segments

log = logging.getLogger("shopvalue")

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ROWS_PER_CSV = 500_000  # a file with quoted line breaks is read by one task
NO_TEXT = "\x00"  # no field is written like this, so quoted empty text isn't read as null


TRANSACTIONS_DDL = (
    "InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, InvoiceDate TIMESTAMP_NTZ, "
    "UnitPrice DECIMAL(18,4), CustomerID STRING, Country STRING, TotalPrice DECIMAL(28,4)"
)
CUSTOMER_SEGMENTS_DDL = (
    "CustomerID STRING, Recency BIGINT, Frequency BIGINT, Monetary DECIMAL(18,2), CLV_predicted DECIMAL(18,2), "
    "R_score INT, F_score INT, M_score INT, RFM_Score INT, Segment STRING"
)


def create_tables(spark: SparkSession, database: str | None = None) -> None:
    """Create the database (if named) and the two typed tables if they do not exist."""
    prefix = ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        prefix = f"`{database}`."
    spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}transactions ({TRANSACTIONS_DDL}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}customer_segments ({CUSTOMER_SEGMENTS_DDL}) USING parquet")


KEEP_SECONDS = 24 * 3600  # replaced versions stay at least so long while the application that wrote them runs


def _current_location(spark: SparkSession, table: str) -> str:
    """Where the rows of ``table`` lie now; empty if there is no such table."""
    if not spark.catalog.tableExists(table):
        return ""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return described["data_type"].rstrip("/") if described else ""


def _next_version(spark: SparkSession, table: str) -> str:
    """Claim a folder for the next version of ``table``, below its database's folder.

    Versions are numbered, and the first is taken that neither holds the current
    rows nor is claimed by a running application.  So a table that is replaced
    every night takes turns between two folders.  A claim is an empty file that
    only one application can create.  It goes when the application ends, and no
    longer counts when it is one to two times ``KEEP_SECONDS`` old, which frees
    the folders of applications that were killed.
    """
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    info = {r["info_name"]: r["info_value"] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()}
    current = _current_location(spark, table)
    period = int(time.time() // KEEP_SECONDS)
    for number in count():
        folder = f"{info['Location'].rstrip('/')}/{name}-version-{number}"
        if current.endswith(f"/{name}-version-{number}"):
            continue
        files, earlier = file_system(spark, f"{folder}.claim-{period - 1}")
        _, claim = file_system(spark, f"{folder}.claim-{period}")
        if not files.exists(earlier) and files.createNewFile(claim):
            remove_on_exit(spark, claim.toString())
            return folder


_switching = threading.Lock()


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the contents of table ``table`` with ``df`` and return what was written.

    The rows go to a folder of their own, and the table is pointed at it only
    when they are complete, so jobs that read or replace the table at the same
    time never see half of it.  The returned frame reads this version even after
    another job has replaced the table.  Folders of earlier versions are
    written over in turn, so they do not pile up.
    """
    spark = df.sparkSession
    with _switching:
        path = _next_version(spark, table)
    df.write.mode("overwrite").parquet(path)
    with _switching:
        if spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            columns = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")
    return spark.read.schema(df.schema).parquet(path)


def clean_store_report(
    raw: DataFrame, table: str = "transactions", cancel_prefix: str = "C"
) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Clean raw lines, replace table ``table`` with them and report the funnel.

    The funnel counts are observed on the raw lines during the write itself,
    so the input is scanned once; they are stored as table ``<table>_funnel``.
    Returns the stored clean lines and the lines left after each step.  Fails
    when a kept line's date text cannot be read, because the write runs the parse.
    """
    observation = Observation("cleaning_funnel")
    observed = raw.observe(observation, *cleaning.funnel_counts(cancel_prefix))
    stored = replace_table(cleaning.clean_transactions(observed, cancel_prefix), table)
    counts = observation.get
    funnel = [(step, counts[f"s{step_no}"]) for step_no, step in enumerate(cleaning.FUNNEL_STEPS, start=1)]
    replace_table(raw.sparkSession.createDataFrame(funnel, "step string, n_rows bigint"), f"{table}_funnel")
    for step, n in funnel:
        log.info("cleaning step %-17s %d rows", step, n)
    return stored, funnel


def clean_and_store(raw: DataFrame, table: str = "transactions", cancel_prefix: str = "C") -> DataFrame:
    """:func:`clean_store_report` without the report."""
    return clean_store_report(raw, table, cancel_prefix)[0]


def describe_columns(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its type and how many rows fill it."""
    rows = []
    for table, df in stored.items():
        counts = df.agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in df.columns)).first()
        for position, (name, kind) in enumerate(df.dtypes, start=1):
            rows.append((table, position, name, kind, counts["_rows"], counts[name]))
    schema = "table_name string, position int, column_name string, data_type string, n_rows bigint, filled bigint"
    return next(iter(stored.values())).sparkSession.createDataFrame(rows, schema)


def store_transactions(tx: DataFrame, table: str = "transactions") -> DataFrame:
    """Replace ``table`` with the clean lines, read it back and count it."""
    stored = replace_table(tx, table)
    return stored.agg(F.count(F.lit(1)).alias("stored_rows"))


def store_segments(
    export: DataFrame, table: str = "customer_segments", quarantine_table: str = "customer_segments_quarantine"
) -> SegmentLoad:
    """Load a delivered scored-customer export into ``table`` by column name.

    Rows of repeated customer ids go to ``quarantine_table`` instead.
    """
    loaded = load_segments(export)
    stored = replace_table(loaded.stored, table)
    quarantine = replace_table(loaded.quarantine, quarantine_table)
    n_quarantined = quarantine.count()
    if n_quarantined:
        log.warning("%d rows of repeated customer ids quarantined in %s", n_quarantined, quarantine_table)
    return SegmentLoad(stored, quarantine)


_turns: dict[str, threading.RLock] = defaultdict(threading.RLock)


@contextmanager
def taking_turns(out_dir: str) -> Iterator[None]:
    """Let jobs of this application that write files to one folder do so one after another."""
    with _turns[out_dir.rstrip("/")]:
        yield


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed, comma-separated UTF-8 export, replacing an earlier one.

    Fields with a comma, quote or line break are quoted with inner quotes
    doubled.  Text keeps its surrounding white space; nulls are empty fields
    and empty text is a pair of quotes.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", ROWS_PER_CSV)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its schema, by header."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NO_TEXT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )


def export_csv(datasets: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each dataset as a CSV export under ``out_dir``/<name> and read it back.

    Returns one row per export: dataset, header line and data rows read back.
    Jobs of one application take turns; those of different applications that run
    at the same time need folders of their own.
    """
    spark = next(iter(datasets.values())).sparkSession
    rows = []
    with taking_turns(out_dir):
        for name, df in datasets.items():
            path = f"{out_dir.rstrip('/')}/{name}"
            write_csv(df, path)
            n = read_csv_export(spark, path, df.schema).count()
            rows.append((name, ",".join(df.columns), n))
            log.info("exported %s: %d rows", path, n)
    return spark.createDataFrame(rows, "dataset string, header string, n_rows bigint")


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so that a table it reads can then be replaced."""
    return checkpoint(df)


STORE_TRANSACTIONS_SQL = ("SELECT count(*) AS stored_rows FROM ("
                          + cleaning.CLEAN_LINES_SQL + ")")


SCORED_CSV_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", T.DoubleType()),
        T.StructField("CLV_actual", T.DoubleType()),
        T.StructField("CLV_predicted_log", T.DoubleType()),
        T.StructField("CLV_predicted", T.DoubleType()),
        T.StructField("R_score", T.IntegerType()),
        T.StructField("F_score", T.IntegerType()),
        T.StructField("M_score", T.IntegerType()),
        T.StructField("RFM_Score", T.IntegerType()),
        T.StructField("Segment", T.StringType()),
    ]
)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """A scored-customer CSV export, columns taken by header name whatever their order.

    Each column is read as text and cast by name, so a file whose header
    lists the columns in another order still loads correctly.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    text = reader.option("nullValue", NO_TEXT).csv(path)
    missing = [f.name for f in SCORED_CSV_SCHEMA.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"scored export lacks columns {missing}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORED_CSV_SCHEMA.fields])
