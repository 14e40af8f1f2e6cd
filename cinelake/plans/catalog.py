"""Jobs on the film exports beyond the films table: history, search index, estimates, outliers, pages to fetch and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import cleaning as C
from cinelake.functions.urls import DEFAULT_PREFIX, title_url
from cinelake.operators import history, text_index
from cinelake.operators.identity import same_films
from cinelake.operators.ranking import exact_median, ordinal_within
from cinelake.operators.regression import with_prediction
from cinelake.plans.jobs import LIVE
from cinelake.plans.landing import landing_film_rows
from cinelake.plans.model import CLEANED_EXPORTS_SQL, RATIO_SQL, FilmModel, clean_exports, sql_nulled
from cinelake.session import checkpoint_dir
from cinelake.sinks.publish import TableStore
from cinelake.sources import tables

RECORD_ORDER = ["exported_at", "export_file", "line_no"]
HISTORY_VALUES = ["title", "budget", "revenue", "release_date", "rating", "genres", "production_companies", "overview"]
# ln(revenue / budget) beyond this does not come from real amounts; it keeps estimates finite.
LOG_RATIO_LIMIT = 100.0
# Films whose budget and revenue lie further apart than this many spreads from the usual are outliers.
DEVIATION_LIMIT = 5.0


def film_records(raw: DataFrame) -> DataFrame:
    """Cleaned export records with a usable id, in the columns that the history compares."""
    texts = [C.null_missing(F.col(x)).alias(f"{x}_text") for x in ("release_date", "overview")]
    cleaned = clean_exports(raw.select("*", *texts), (*RECORD_ORDER, "release_date_text", "overview_text"))
    named = {"id": "movie_id", "vote_average": "rating", "release_date_text": "release_date", "overview_text": "overview"}
    return cleaned.where(F.col("id").isNotNull()).withColumnsRenamed(named).select("movie_id", *RECORD_ORDER, *HISTORY_VALUES)


def film_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each film with the time it was valid.

    Records count by the time of their export, so files that land late take their place.
    """
    records = film_records(tables.film_export_texts(spark, folder))
    found = history.versions(records, "movie_id", RECORD_ORDER, HISTORY_VALUES)
    return TableStore.for_input(spark, folder).publish(LIVE, {"film_history": found})["film_history"]


def film_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a full-text index over the latest title and plot of each film, stored in term order."""
    records = film_records(tables.film_export_texts(spark, folder))
    checkpoint_dir(spark)
    films = history.last_values(records, "movie_id", RECORD_ORDER, ["title", "overview"]).checkpoint()
    tasks = text_index.index_tasks(films, ["title", "overview"])
    index = text_index.build_index(films, "movie_id", ["title", "overview"], "films", tasks)
    ordered = index.repartitionByRange(tasks, "term", "movie_id").sortWithinPartitions("term", "movie_id")
    return TableStore.for_input(spark, folder).publish(LIVE, {"film_search_index": ordered})["film_search_index"]


def estimate_revenues(films: DataFrame) -> DataFrame:
    """``movie_id, known, estimated_revenue`` for films with a budget above 0.

    The logarithm of revenue against budget is fitted on the budget, its square and the rating. No film's own revenue
    enters its estimate. Without any known revenue the estimate is the budget.
    """
    budget, revenue = F.ln(F.col("budget").cast("double")), F.ln(F.col("revenue").cast("double"))
    middle = budget - F.lit(16.0)  # about the typical budget, so that the sums stay small
    rating = F.coalesce(F.col("rating").cast("double") - 6.0, F.lit(0.0))
    known = F.coalesce(F.col("revenue") > 0, F.lit(False))
    rows = films.where("budget > 0")
    features = [middle, middle * middle, rating, F.col("rating").isNull().cast("double")]
    fitted = with_prediction(rows, "movie_id", features, F.when(known, revenue - budget), "ratio")
    within = F.least(F.greatest("ratio", F.lit(-LOG_RATIO_LIMIT)), F.lit(LOG_RATIO_LIMIT))
    return fitted.select("movie_id", known.alias("known"), F.exp(budget + within).alias("estimated_revenue"))


def revenue_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated revenue of every film whose budget is known, to judge those without a revenue too."""
    return estimate_revenues(FilmModel.from_folder(spark, folder).movies.select("movie_id", "budget", "revenue", "rating"))


def latest_films(spark: SparkSession, folder: str, values: list[str]) -> DataFrame:
    """``movie_id`` and the ``values`` of each film's last version."""
    return history.last_values(film_records(tables.film_export_texts(spark, folder)), "movie_id", RECORD_ORDER, values)


def outlying_amounts(films: DataFrame, limit: float = DEVIATION_LIMIT) -> DataFrame:
    """Films of ``films(movie_id, budget, revenue)`` whose amounts do not fit together, with their ``deviation``.

    Judged are films with both amounts above 0, by the logarithm of budget over revenue: its distance from
    the median, in median distances. Above 0 the budget is high for the revenue. If half of all films
    have the same quotient there is no scale to judge by, and no film is returned.
    """
    quotient = F.col("budget").cast("double") / F.col("revenue").cast("double")
    judged = films.where("budget > 0 and revenue > 0").select("movie_id", "budget", "revenue", F.ln(quotient).alias("log_ratio"))
    centre = exact_median(judged, "log_ratio", "movie_id")
    away = judged.withColumn("away", F.col("log_ratio") - F.lit(centre).cast("double"))
    spread = exact_median(away.withColumn("distance", F.abs("away")), "distance", "movie_id")
    deviation = F.col("away") / F.lit(spread or None).cast("double")
    return away.select("movie_id", "budget", "revenue", deviation.alias("deviation")).where(F.abs("deviation") > limit)


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Films with a budget or revenue that is probably wrong, such as one given in millions."""
    return outlying_amounts(latest_films(spark, folder, ["budget", "revenue"]).checkpoint())


def pages_to_fetch(films: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The article URLs of ``films(title, budget, revenue)`` to fetch next, numbered by ``position``.

    Due are URLs never fetched and those whose latest fetch failed for a reason that may pass: no answer, too many
    requests or a server error. URLs of films with the highest budget for their revenue come first.
    """
    ratio = C.budget_revenue_ratio(F.col("budget"), F.col("revenue"))
    wanted = films.where("title is not null").select(title_url(F.col("title")).alias("url"), ratio.alias("ratio"))
    wanted = wanted.groupBy("url").agg(F.count("*").alias("films"), F.max("ratio").alias("ratio"))
    fetched = snapshots.select("url", "fetched_at", "status").dropDuplicates(["url", "fetched_at"]).groupBy("url").agg(
        F.count("*").alias("fetches"), F.max_by("status", "fetched_at").alias("last_status"), F.max("fetched_at").alias("last_fetched_at")
    )
    may_pass = F.col("last_status").isNull() | (F.col("last_status") == 429) | (F.col("last_status") >= 500)
    due = wanted.join(fetched, "url", "left").where(may_pass)
    due = due.withColumns({"unrated": F.col("ratio").isNull(), "falling": -F.col("ratio"), "fetches": F.coalesce("fetches", F.lit(0))})
    queue = ordinal_within(due, [], ["unrated", "falling", "url"], "position")
    return queue.select("position", "url", "films", "fetches", "last_status", "last_fetched_at")


def page_fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish which article pages to fetch next and in what order, so that repeated runs reach every film."""
    films = latest_films(spark, folder, ["title", "budget", "revenue"])
    queue = pages_to_fetch(films, tables.page_snapshots(spark, folder))
    return TableStore.for_input(spark, folder).publish(LIVE, {"page_fetch_queue": queue})["page_fetch_queue"]


def film_names(spark: SparkSession, folder: str) -> DataFrame:
    """``source, movie_id, title, year`` of the cleaned film rows in the exports and in the landing folder."""
    found = {"exports": tables.film_export_texts(spark, folder), "landing": landing_film_rows(spark, folder)}
    exports, landed = (clean_exports(raw).select(F.lit(source).alias("source"), F.col("id").alias("movie_id"), "title", "year") for source, raw in found.items())
    return exports.unionByName(landed)


def film_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish which films of the exports and the landing folder are the same, so that both can form one catalog."""
    found = same_films(film_names(spark, folder))
    return TableStore.for_input(spark, folder).publish(LIVE, {"film_identities": found})["film_identities"]


# Reference SQL (DuckDB): every version of each film, from the raw exports.
_VALUES_SQL = ", ".join(HISTORY_VALUES)
FILM_HISTORY_SQL = f"""
WITH records AS (
  SELECT DISTINCT id AS movie_id, exported_at, export_file, line_no, title, budget, revenue,
    {sql_nulled('raw_release_date')} AS release_date, vote_average AS rating, genres, production_companies,
    {sql_nulled('raw_overview')} AS overview
  FROM ({CLEANED_EXPORTS_SQL}) AS cleaned WHERE id IS NOT NULL
), compared AS (
  SELECT *, row({_VALUES_SQL}) AS now, lag(row({_VALUES_SQL})) OVER film AS before, row_number() OVER film AS nth
  FROM records WINDOW film AS (PARTITION BY movie_id ORDER BY exported_at, export_file, line_no)
), starts AS (SELECT * FROM compared WHERE nth = 1 OR now IS DISTINCT FROM before)
SELECT movie_id, CAST(row_number() OVER film AS INTEGER) AS version, {_VALUES_SQL},
  exported_at AS valid_from, lead(exported_at) OVER film AS valid_to
FROM starts WINDOW film AS (PARTITION BY movie_id ORDER BY exported_at, export_file, line_no)
"""

# Reference SQL (DuckDB): films whose budget and revenue do not fit together.
AMOUNT_OUTLIERS_SQL = f"""
WITH judged AS (
  SELECT movie_id, budget, revenue, ln(CAST(budget AS DOUBLE) / CAST(revenue AS DOUBLE)) AS x
  FROM ({FILM_HISTORY_SQL}) AS versions WHERE valid_to IS NULL AND budget > 0 AND revenue > 0
), centre AS (SELECT median(x) AS c FROM judged),
spread AS (SELECT median(abs(x - c)) AS s FROM judged, centre)
SELECT movie_id, budget, revenue, (x - c) / s AS deviation
FROM judged, centre, spread WHERE s > 0 AND abs((x - c) / s) > {DEVIATION_LIMIT}
"""

# Reference SQL (DuckDB): the article URLs to fetch next.
PAGE_FETCH_QUEUE_SQL = f"""
WITH wanted AS (
  SELECT '{DEFAULT_PREFIX}' || replace(title, ' ', '_') AS url, count(*) AS films, max({RATIO_SQL}) AS ratio
  FROM ({FILM_HISTORY_SQL}) AS versions WHERE valid_to IS NULL AND title IS NOT NULL GROUP BY 1
), latest AS (
  SELECT url, status, fetched_at, count(*) OVER (PARTITION BY url) AS fetches
  FROM (SELECT DISTINCT url, fetched_at, status FROM page_snapshots) AS fetched
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY ratio DESC NULLS LAST, url) AS position, url, films, coalesce(fetches, 0) AS fetches,
  status AS last_status, fetched_at AS last_fetched_at
FROM wanted LEFT JOIN latest USING (url) WHERE status IS NULL OR status = 429 OR status >= 500
"""
