"""Landing-folder queries and the landing ingest job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import jobs
from cinelake.plans.jobs import STAGING, staging_tables
from cinelake.plans.model import FilmModel, clean_exports
from cinelake.sinks.publish import TableStore
from cinelake.sources import landing, tables
from cinelake.sources.csv_blocks import read_film_csvs


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landing_files(spark, folder)


def landing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file with its extension and action; fails when any file is rejected."""
    return landing.checked_catalog(_files(spark, folder))


def landing_members(spark: SparkSession, folder: str) -> DataFrame:
    """Logical files inside the landing folder with their unpacked sizes."""
    return landing.members(_files(spark, folder))


def landing_film_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows of every film metadata CSV found in the landing folder."""
    return landing.film_rows(_files(spark, folder))


def landing_abstract_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per doc element of the XML abstract files in the landing folder."""
    return landing.abstract_docs(_files(spark, folder))


def run_landing_ingest(spark: SparkSession, files: DataFrame, store: TableStore) -> DataFrame:
    """Catalog (failing on unknown suffixes), unpack, read and clean; publish the staging tables."""
    landing.require_no_rejects(landing.catalog(files))
    return _stage_rows(spark, landing.film_rows(files), store)


def run_folder_ingest(spark: SparkSession, landing_folder: str, store: TableStore) -> DataFrame:
    """The landing ingest for files on storage: archives are unpacked, and plain CSVs read by blocks, however large."""
    landing.require_no_rejects(landing.catalog(landing.read_landing_folder(spark, landing_folder)))
    archives = landing.read_landing_folder(spark, landing_folder, "*.{zip,gz}")
    return _stage_rows(spark, landing.film_rows(archives).unionByName(read_film_csvs(spark, landing_folder)), store)


def _stage_rows(spark: SparkSession, found: DataFrame, store: TableStore) -> DataFrame:
    # Spreading the rows keeps a huge landing file from holding every later step on the task
    # that read it. They feed every staging table, so the files are read once (a lost executor
    # re-reads them deterministically).
    rows = found.repartition("source_path", "record_no").persist(StorageLevel.MEMORY_AND_DISK)
    staged = clean_exports(rows, ("source_path", "record_no"))
    model = FilmModel(spark, staged)
    as_exports = rows.withColumn("export_file", F.col("source_path")).withColumn("line_no", F.col("record_no"))
    try:
        written = store.publish(STAGING, staging_tables(model, as_exports) | {"landing_rows": staged})
    finally:
        rows.unpersist()
    return written["landing_rows"]


def landing_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the model from the landing folder's film CSVs and the stored pages.

    Landing ingest, model and enrichment in order; returns the enriched top table.
    """
    store = TableStore.for_input(spark, folder.rstrip("/") + "#landing")
    run_landing_ingest(spark, _files(spark, folder), store)
    jobs.run_model(spark, store)
    return jobs.run_enrichment(spark, folder, store)["movies_top_1000"]


def landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Full ingest from the landing folder into the staging films table."""
    store = TableStore.for_input(spark, folder.rstrip("/") + "#landing")
    return run_landing_ingest(spark, _files(spark, folder), store)


# Reference SQL (DuckDB): the landing catalog, from the path alone.
LANDING_CATALOG_SQL = r"""
SELECT path, name,
  CASE WHEN contains(name, '.') THEN regexp_extract(name, '\.([^.]*)$', 1) ELSE '' END AS extension,
  CASE regexp_extract(name, '\.([^.]*)$', 1)
    WHEN 'zip' THEN 'unzip' WHEN 'gz' THEN 'gunzip' WHEN 'csv' THEN 'read' WHEN 'xml' THEN 'read'
    WHEN 'txt' THEN 'skip' ELSE 'reject' END AS action
FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files) AS named
"""
