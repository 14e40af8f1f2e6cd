"""The relational film model built from raw export rows.

:class:`FilmModel` holds the lazily built DataFrames of one run: staged rows,
the parsed list texts with their combination ids, the dimensions and bridges,
the films table and the top-k table. Each piece is built once per model and
shared by every report that needs it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import cleaning as C
from cinelake.operators import nested, quality
from cinelake.operators.ranking import ordinal_within, top_k
from cinelake.sources import tables

MOVIE_COLUMNS = (
    "movie_id", "title", "budget", "revenue", "budget_revenue_ratio", "year", "rating",
    "genres_combinations_id", "production_companies_combinations_id",
)
STAGED_COLUMNS = (
    "id", "title", "budget", "revenue", "year", "vote_average", "genres", "production_companies",
)
TOP_K = 1000


def sql_nulled(column: str) -> str:
    """SQL for the cell, or null when it is a missing token."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in C.MISSING_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"


def _sql_lenient(column: str, type_: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '{C.DECIMAL_TEXT}') THEN TRY_CAST({column} AS {type_}) END"


# Reference SQL (DuckDB) for the cleaned export rows: the staged columns plus
# the record's source columns, one row per film_exports row.
CLEANED_EXPORTS_SQL = f"""
SELECT export_file, line_no, exported_at, landed_at, raw_id,
  CASE WHEN {_sql_lenient('id_n', 'DECIMAL(38,18)')} = floor({_sql_lenient('id_n', 'DECIMAL(38,18)')})
       THEN TRY_CAST({_sql_lenient('id_n', 'DECIMAL(38,18)')} AS BIGINT) END AS id,
  title_n AS title,
  {_sql_lenient('budget_n', 'DECIMAL(18,2)')} AS budget,
  {_sql_lenient('revenue_n', 'DECIMAL(18,2)')} AS revenue,
  CASE WHEN regexp_matches(split_part(release_date_n, '-', 1), '^[+-]?[0-9]+$')
       THEN TRY_CAST(split_part(release_date_n, '-', 1) AS INTEGER) END AS year,
  {_sql_lenient('vote_average_n', 'DECIMAL(6,3)')} AS vote_average,
  genres_n AS genres, production_companies_n AS production_companies,
  raw_title, raw_release_date, raw_budget, raw_overview
FROM (
  SELECT export_file, line_no, exported_at, landed_at,
    id AS raw_id, title AS raw_title, release_date AS raw_release_date, budget AS raw_budget,
    overview AS raw_overview,
    {', '.join(sql_nulled(c) + ' AS ' + c + '_n' for c in C.FILM_COLUMNS)}
  FROM film_exports
) AS nulled
"""

# Reference SQL (DuckDB): exact budget / revenue ratio on whole cents, for
# use over a relation with budget and revenue columns.
RATIO_SQL = """
CASE WHEN budget IS NULL OR revenue IS NULL OR revenue = 0 THEN NULL
ELSE CAST(
  CAST(
    sign(budget) * sign(revenue)
    * ((2 * abs(CAST(budget * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
       // (2 * abs(CAST(revenue * 100 AS HUGEINT))))
  AS DECIMAL(38,4)) * CAST(0.0001 AS DECIMAL(5,4))
AS DECIMAL(18,4)) END
"""

# Reference SQL (DuckDB): the films of the films table without their
# combination ids (valid when every movie_id has one version).
FILM_ROWS_SQL = f"""
SELECT DISTINCT id AS movie_id, title, budget, revenue, {RATIO_SQL} AS budget_revenue_ratio,
  year, vote_average AS rating
FROM ({CLEANED_EXPORTS_SQL}) AS cleaned WHERE id IS NOT NULL
"""


def clean_exports(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows from raw export rows; one row per input row.

    Missing tokens become null in all eight film columns, numbers are coerced
    leniently, the year is cut from the release date and the list cells keep
    their text.
    """
    cell = {c: C.null_missing(F.col(c)) for c in C.FILM_COLUMNS}
    return raw.select(
        *keep,
        C.integral_id(cell["id"]).alias("id"),
        cell["title"].alias("title"),
        C.lenient_decimal(cell["budget"], C.AMOUNT_TYPE).alias("budget"),
        C.lenient_decimal(cell["revenue"], C.AMOUNT_TYPE).alias("revenue"),
        C.release_year(cell["release_date"]).alias("year"),
        C.lenient_decimal(cell["vote_average"], C.RATING_TYPE).alias("vote_average"),
        cell["genres"].alias("genres"),
        cell["production_companies"].alias("production_companies"),
    )


def film_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with a usable id, renamed to the films table's columns."""
    return staged.where(F.col("id").isNotNull()).select(
        F.col("id").alias("movie_id"), "title", "budget", "revenue", "year",
        F.col("vote_average").alias("rating"), "genres", "production_companies",
    )


def with_combinations(films: DataFrame, lookups) -> DataFrame:
    """Films with their two combination ids (left joins on the exact list text).

    ``lookups`` maps a list column name to its (text, combination id) lookup.
    """
    out = films
    for column in nested.LIST_COLUMNS:
        out = out.join(lookups(column), column, "left")
    return out.select(
        "movie_id", "title", "budget", "revenue",
        C.budget_revenue_ratio(F.col("budget"), F.col("revenue")).alias("budget_revenue_ratio"),
        "year", "rating", "genres_combinations_id", "production_companies_combinations_id",
    )


def unique_versions(versions: DataFrame) -> DataFrame:
    """One row per movie_id; fails the query when a film has two different versions.

    A single aggregation by movie_id keeps the smallest and largest version;
    they differ exactly when the film has conflicting rows. The check is a
    row filter, so it runs whatever columns a caller later keeps (a ratio
    overflow inside a version fails here too). Partial aggregation collapses
    re-exports before the shuffle.
    """
    rest = [c for c in MOVIE_COLUMNS if c != "movie_id"]
    row = F.struct(*rest)
    grouped = versions.groupBy("movie_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    agree = F.when(F.col("lo").eqNullSafe(F.col("hi")), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(F.lit("movie_id "), F.col("movie_id").cast("string"),
                     F.lit(" has conflicting versions; nothing is published"))
        )
    )
    return grouped.where(agree).select("movie_id", *[F.col(f"lo.{c}").alias(c) for c in rest])


class FilmModel:
    """All tables of one model run over a set of staged film rows.

    ``staged`` has the staged columns and may carry ``export_file`` and
    ``line_no`` as well; :meth:`from_folder` cleans the raw exports of a folder.
    """

    def __init__(self, spark: SparkSession, staged: DataFrame, k: int = TOP_K):
        self.spark = spark
        self.staged_rows = staged
        self.k = k

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, k: int = TOP_K) -> "FilmModel":
        raw = tables.film_exports(spark, folder)
        return cls(spark, clean_exports(raw, ("export_file", "line_no")), k)

    @cached_property
    def staged(self) -> DataFrame:
        """Staged rows without their source columns: one row per input row."""
        return self.staged_rows.select(*STAGED_COLUMNS)

    # List texts --------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """Distinct list texts of both columns with parsed items (checkpointed)."""
        cells = nested.stack_list_cells(self.staged, clean=False)
        return nested.parse_texts(nested.distinct_texts(cells)).checkpoint()

    @cached_property
    def list_model(self) -> DataFrame:
        """Parsed texts with their combination ids (checkpointed)."""
        return nested.number_combinations(self.parsed)

    def lookup(self, column: str) -> DataFrame:
        return nested.lookup(self.list_model, column)

    def bridge(self, column: str) -> DataFrame:
        return nested.bridge(self.list_model, column)

    def staged_bridge(self, column: str) -> DataFrame:
        return nested.staged_bridge(self.parsed, column)

    def dimension(self, column: str) -> DataFrame:
        return nested.dimension(self.parsed, column)

    # Films -------------------------------------------------------------------
    @cached_property
    def film_versions(self) -> DataFrame:
        """Distinct film rows over the nine films-table columns (may repeat a movie_id)."""
        films = film_rows(self.staged).distinct()
        return with_combinations(films, self.lookup).distinct()

    @cached_property
    def movies(self) -> DataFrame:
        """The films table: one row per movie_id, or an error on conflicting versions."""
        return unique_versions(with_combinations(film_rows(self.staged).distinct(), self.lookup))

    @cached_property
    def top(self) -> DataFrame:
        """The k films with the highest ratio (nulls last, ties by movie_id), page columns empty."""
        return self.top_of(self.movies, self.k)

    @staticmethod
    def top_of(movies: DataFrame, k: int = TOP_K) -> DataFrame:
        best = top_k(movies, k, [F.desc_nulls_last("budget_revenue_ratio"), F.asc("movie_id")])
        return best.select(
            *MOVIE_COLUMNS,
            F.lit(None).cast("string").alias("url"),
            F.lit(None).cast("string").alias("abstract"),
        )

    # Checks ------------------------------------------------------------------
    def model_tables(self, movies: DataFrame | None = None) -> dict[str, DataFrame]:
        return {
            "movies": movies if movies is not None else self.movies,
            "genres": self.dimension("genres"),
            "production_companies": self.dimension("production_companies"),
            "genres_combinations": self.bridge("genres"),
            "production_companies_combinations": self.bridge("production_companies"),
        }

    def primary_key_violations(self, tables_: dict[str, DataFrame] | None = None) -> DataFrame:
        t = tables_ or {**self.model_tables(), "movies": self.film_versions}
        return quality.union_all([
            quality.primary_key_violations("movies", t["movies"], ["movie_id"]),
            quality.primary_key_violations("genres", t["genres"], ["genres_id"]),
            quality.primary_key_violations(
                "production_companies", t["production_companies"], ["production_companies_id"]),
            quality.primary_key_violations(
                "genres_combinations", t["genres_combinations"],
                ["genres_combinations_id", "genres_id"]),
            quality.primary_key_violations(
                "production_companies_combinations", t["production_companies_combinations"],
                ["production_companies_combinations_id", "production_companies_id"]),
        ])

    def foreign_key_violations(self, tables_: dict[str, DataFrame] | None = None) -> DataFrame:
        t = tables_ or self.model_tables()
        return quality.union_all([
            quality.foreign_key_violations(
                "genres_combinations", t["genres_combinations"], "genres_combinations_id",
                "genres_id", t["genres"], "genres_id"),
            quality.foreign_key_violations(
                "production_companies_combinations", t["production_companies_combinations"],
                "production_companies_combinations_id", "production_companies_id",
                t["production_companies"], "production_companies_id"),
        ])


class StagedFilmModel(FilmModel):
    """The model built from written staging tables, without parsing the list texts again.

    The staging bridges (list text -> child id, one row per element) hold
    exactly the texts with at least one element, so numbering their
    distinct texts gives the combination lookups; the staging dimensions
    are the dimensions.
    """

    def __init__(self, spark: SparkSession, staging: dict[str, DataFrame], k: int = TOP_K):
        super().__init__(spark, staging["movies"].select(*STAGED_COLUMNS), k)
        self.staging = staging

    @cached_property
    def numbered(self) -> DataFrame:
        texts = quality.union_all([
            self.staging[f"{c}_combinations"].select(F.lit(c).alias("list_column"), F.col(c).alias("text"))
            for c in nested.LIST_COLUMNS
        ]).distinct()
        return ordinal_within(texts, ["list_column"], ["text"], "combination_id").checkpoint()

    def lookup(self, column: str) -> DataFrame:
        return self.numbered.where(F.col("list_column") == column).select(
            F.col("text").alias(column), F.col("combination_id").alias(f"{column}_combinations_id")
        )

    def bridge(self, column: str) -> DataFrame:
        return self.staging[f"{column}_combinations"].join(self.lookup(column), column).select(
            f"{column}_combinations_id", f"{column}_id"
        )

    def staged_bridge(self, column: str) -> DataFrame:
        return self.staging[f"{column}_combinations"]

    def dimension(self, column: str) -> DataFrame:
        return self.staging[column]
