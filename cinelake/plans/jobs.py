"""The refresh jobs: staging, model, enrichment and the full refresh.

Each job reads its inputs, checks what must hold, and publishes its tables
through a :class:`~cinelake.sinks.publish.TableStore` in one commit, so a
stopped or failed run leaves the previous tables in place and a rerun on the
same input publishes identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import cleaning as C
from cinelake.operators import quality
from cinelake.operators.ranking import forward_fill
from cinelake.plans import enrichment as E
from cinelake.plans.model import CLEANED_EXPORTS_SQL, FilmModel, StagedFilmModel, clean_exports
from cinelake.sinks.publish import TableStore
from cinelake.sources import tables

STAGING = "staging"
LIVE = "live"


def staging_tables(model: FilmModel, raw: DataFrame) -> dict[str, DataFrame]:
    """The five staging tables plus the list-literal rejects and quarantined records."""
    parsed = model.parsed
    return {
        "movies": model.staged,
        "genres": model.dimension("genres"),
        "production_companies": model.dimension("production_companies"),
        "genres_combinations": model.staged_bridge("genres"),
        "production_companies_combinations": model.staged_bridge("production_companies"),
        "list_literal_rejects": parsed.where(~F.col("is_literal")).select("list_column", "text", "records"),
        "quarantine": quarantined(raw),
    }


def quarantined(raw: DataFrame) -> DataFrame:
    """Export records whose id is not a usable integer, with their raw cells.

    One row per distinct (export_file, line_no); copies of a record are equal
    and collapse. These records stay out of the films table, while their list
    cells still feed the dimensions.
    """
    bad = C.integral_id(C.null_missing(F.col("id"))).isNull()
    return raw.where(bad).select(
        "export_file", "line_no", F.col("id").alias("raw_id"), "title", "release_date", "budget"
    ).distinct()


def fill_release_years(staged_rows: DataFrame) -> DataFrame:
    """Legacy mode: a record without a year takes the nearest earlier record's year in its file.

    Copies of a record (same export_file and line_no) count as one position.
    """
    records = staged_rows.select("export_file", "line_no", "year").distinct()
    filled = forward_fill(records, ["export_file"], "line_no", "year", "filled_year")
    return (
        staged_rows.join(filled.select("export_file", "line_no", "filled_year"), ["export_file", "line_no"])
        .withColumn("year", F.col("filled_year"))
        .drop("filled_year")
    )


def run_staging(spark: SparkSession, folder: str, store: TableStore,
                fill_years: bool = False) -> dict[str, DataFrame]:
    """Clean every export row and publish the staging tables (replacing earlier ones).

    With ``fill_years`` the legacy forward fill of missing release years is applied.
    """
    raw = tables.film_exports(spark, folder)
    staged = clean_exports(raw, ("export_file", "line_no"))
    if fill_years:
        staged = fill_release_years(staged)
    model = FilmModel(spark, staged)
    return store.publish(STAGING, staging_tables(model, raw))


def run_model(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """Build the relational model from the staged films and publish it all or nothing.

    The films table is written first (a ratio overflow or a conflicting film
    fails here), then the dimensions, bridges and top table; primary and
    foreign keys are checked on the written copies before the one commit.
    """
    staging = store.read_all(STAGING, ["movies", "genres", "production_companies", "genres_combinations",
                                       "production_companies_combinations"])
    model = StagedFilmModel(spark, staging)

    def check(written: dict[str, DataFrame]) -> None:
        # Writing movies already failed on a repeated movie_id; the check covers the rest.
        quality.require_empty(model.primary_key_violations(written), "primary key check")
        quality.require_empty(model.foreign_key_violations(written), "foreign key check")

    def top(written: dict[str, DataFrame]) -> DataFrame:
        return FilmModel.top_of(written["movies"], model.k)

    return _publish_model(store, model, check, top)


def _publish_model(store, model, check, top) -> dict[str, DataFrame]:
    return store.publish(
        LIVE,
        {
            "movies": model.movies,
            "genres": model.dimension("genres"),
            "production_companies": model.dimension("production_companies"),
            "genres_combinations": model.bridge("genres"),
            "production_companies_combinations": model.bridge("production_companies"),
            "movies_top_1000": top,
        },
        check=check,
    )


def run_enrichment(spark: SparkSession, folder: str, store: TableStore) -> dict[str, DataFrame]:
    """Attach pages to the published top table; publish staging wiki, wiki and the filled top table.

    Pages come from the stored fetch log only. The staging wiki table is
    committed first; the live wiki and the filled top table then replace
    their predecessors together.
    """
    top = store.read(LIVE, "movies_top_1000")
    snapshots = tables.page_snapshots(spark, folder)
    matched = E.match_films(F.broadcast(top.select("movie_id", "title")), snapshots)
    staged = store.publish(STAGING, {"wiki": E.staging_wiki(matched)})
    wiki_staged = staged["wiki"]
    return store.publish(
        LIVE,
        {
            "wiki": wiki_staged.where(F.col("url_valid")).select("movie_id", "url", "abstract"),
            "movies_top_1000": lambda written: E.fill_top(top, written["wiki"]),
        },
    )


def run_full_refresh(spark: SparkSession, folder: str, store: TableStore) -> dict[str, DataFrame]:
    """Staging, model and enrichment in order over the whole input."""
    run_staging(spark, folder, store)
    run_model(spark, store)
    return run_enrichment(spark, folder, store)


# Queries -----------------------------------------------------------------------

def staged_films(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw export rows into the staging films table and stage the list-derived tables."""
    store = TableStore.for_input(spark, folder)
    return run_staging(spark, folder, store)["movies"]


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the relational model (five keyed tables and the top table)."""
    store = TableStore.for_input(spark, folder)
    run_staging(spark, folder, store)
    return run_model(spark, store)["movies"]


def wiki_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the model from the input, enrich its top table from the fetch log; returns the published wiki rows."""
    store = TableStore.for_input(spark, folder)
    return run_full_refresh(spark, folder, store)["wiki"]


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild everything from raw exports and stored pages; returns the enriched top table."""
    store = TableStore.for_input(spark, folder)
    return run_full_refresh(spark, folder, store)["movies_top_1000"]


# Reference SQL (DuckDB): the staging films table, one row per film_exports row.
STAGED_FILMS_SQL = f"""
SELECT id, title, budget, revenue, year, vote_average, genres, production_companies
FROM ({CLEANED_EXPORTS_SQL}) AS cleaned
"""
