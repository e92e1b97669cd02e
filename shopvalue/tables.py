"""Loading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored: a Parquet file, or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines as exported from the sales sheets."""
    return read_table(spark, data_dir, "invoice_lines")


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV exports, one row per file with its bytes."""
    return read_table(spark, data_dir, "invoice_files")


def segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scored-customer export delivered by an earlier run."""
    return read_table(spark, data_dir, "segment_export")


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Expose the stored tables and the clean lines to ``spark.sql``.

    Registers temporary views ``invoice_lines``, ``invoice_files``,
    ``segment_export`` and ``clean_transactions`` (the cleaned lines,
    computed on read) and returns their names.
    """
    from shopvalue.operators.cleaning import clean_transactions

    views = {
        "invoice_lines": invoice_lines(spark, data_dir),
        "invoice_files": invoice_files(spark, data_dir),
        "segment_export": segment_export(spark, data_dir),
    }
    views["clean_transactions"] = clean_transactions(views["invoice_lines"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
