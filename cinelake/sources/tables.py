"""Readers for the stored raw tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_COLUMNS = (
    "export_file", "line_no", "exported_at", "landed_at", "id", "title", "release_date",
    "budget", "revenue", "vote_average", "genres", "production_companies",
)
SNAPSHOT_COLUMNS = ("url", "status", "html", "fetched_at")
DUMP_COLUMNS = ("doc_pos", "title", "url", "abstract")
LANDING_COLUMNS = ("path", "modification_time", "length", "content")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """A stored table, projected to ``columns`` so the scan reads only those."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def film_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw film export rows, every film cell still text (``overview`` is not read)."""
    return read_table(spark, folder, "film_exports", EXPORT_COLUMNS)


def page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The page fetch log: one row per HTTP fetch of an article URL."""
    return read_table(spark, folder, "page_snapshots", SNAPSHOT_COLUMNS)


def abstract_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The article abstract dump, one row per doc (section links are not read)."""
    return read_table(spark, folder, "abstract_dump", DUMP_COLUMNS)


def film_export_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw film export rows with the plot text, for the jobs that need it."""
    return read_table(spark, folder, "film_exports", (*EXPORT_COLUMNS, "overview"))


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """The article dump as downloaded: compressed XML files with their raw bytes."""
    return read_table(spark, folder, "dump_files", LANDING_COLUMNS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files as found in the landing folder, with their raw bytes."""
    return read_table(spark, folder, "landing_files", LANDING_COLUMNS)
