"""Model tables and reports, each a query of ``(spark, folder)`` over the raw tables.

``folder`` holds the raw tables (film_exports, page_snapshots, abstract_dump,
landing_files) as Parquet datasets. Every query rebuilds what it needs from
them; the shared pieces come from :class:`~cinelake.plans.model.FilmModel`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import cleaning as C
from cinelake.functions.urls import percent_encoded_url
from cinelake.operators import nested, quality, sketches
from cinelake.operators import pages as P
from cinelake.operators.ranking import forward_fill, top_k_per_group
from cinelake.plans import enrichment as E
from cinelake.plans.jobs import LIVE, STAGING, quarantined
from cinelake.functions.urls import DEFAULT_PREFIX
from cinelake.plans.model import CLEANED_EXPORTS_SQL, FILM_ROWS_SQL, FilmModel, clean_exports
from cinelake.sinks.publish import TableStore
from cinelake.sources import tables


def _model(spark: SparkSession, folder: str) -> FilmModel:
    return FilmModel.from_folder(spark, folder)


def _staged_copy(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Replace one staging table of the input's store and return the committed copy."""
    return TableStore.for_input(spark, folder).publish(STAGING, {name: table})[name]


def _published(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Replace one live table of the input's store and return the committed copy."""
    return TableStore.for_input(spark, folder).publish(LIVE, {name: table})[name]


# List texts ---------------------------------------------------------------------

def list_literal_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct list cell text of both list columns with its parsed (id, name) items."""
    return _model(spark, folder).parsed.select("list_column", "text", "items")


def list_literal_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the list cell texts that are not Python literals, with how many rows hold them."""
    parsed = _model(spark, folder).parsed
    rejects = parsed.where(~F.col("is_literal")).select("list_column", "text", "records")
    return _staged_copy(spark, folder, "list_literal_rejects", rejects)


def genre_combination_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless combination id per distinct genres text with at least one element."""
    return _model(spark, folder).lookup("genres")


def company_combination_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless combination id per distinct production_companies text with at least one element."""
    return _model(spark, folder).lookup("production_companies")


def genre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the distinct (genres_id, genres_name) pairs over all genres cells."""
    return _published(spark, folder, "genres", _model(spark, folder).dimension("genres"))


def company_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the distinct (production_companies_id, production_companies_name) pairs over all cells."""
    return _published(spark, folder, "production_companies", _model(spark, folder).dimension("production_companies"))


def genre_bridge_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the genre bridge keyed by raw list text."""
    return _staged_copy(spark, folder, "genres_combinations", _model(spark, folder).staged_bridge("genres"))


def company_bridge_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the production company bridge keyed by raw list text."""
    bridge = _model(spark, folder).staged_bridge("production_companies")
    return _staged_copy(spark, folder, "production_companies_combinations", bridge)


def genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the genre bridge: (genres_combinations_id, genres_id) per element."""
    return _published(spark, folder, "genres_combinations", _model(spark, folder).bridge("genres"))


def company_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the company bridge: (production_companies_combinations_id, production_companies_id) per element."""
    return _published(spark, folder, "production_companies_combinations", _model(spark, folder).bridge("production_companies"))


# Films --------------------------------------------------------------------------

def movies_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the films table: one row per movie_id; a conflicting film fails the query."""
    return _published(spark, folder, "movies", _model(spark, folder).movies)


def movies_top_1000(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 1,000 films with the highest budget-to-revenue ratio, page columns empty."""
    return _published(spark, folder, "movies_top_1000", _model(spark, folder).top)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every primary-key violation of the five model tables."""
    return _model(spark, folder).primary_key_violations()


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows whose child id is missing from its dimension."""
    return _model(spark, folder).foreign_key_violations()


def _named_bridge(model: FilmModel, column: str) -> DataFrame:
    """(combination id, child id, name): distinct bridge pairs with the child's smallest name."""
    names = model.dimension(column).groupBy(f"{column}_id").agg(
        F.min(f"{column}_name").alias(f"{column}_name")
    )
    pairs = model.bridge(column).distinct()
    return pairs.join(names, f"{column}_id", "left")


def _film_children(model: FilmModel, column: str) -> DataFrame:
    """One row per (film, child) reached through the bridge, with the film's ratio, year and title."""
    comb = f"{column}_combinations_id"
    films = model.movies.select("movie_id", "title", "year", "budget", "revenue", "budget_revenue_ratio", comb)
    return films.where(F.col(comb).isNotNull()).join(_named_bridge(model, column), comb).drop(comb)


def film_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Films to genre names through the combination bridge; one row per film and genre."""
    rows = _film_children(_model(spark, folder), "genres")
    return rows.select("movie_id", "genres_id", "genres_name")


def film_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Films to production company names through the bridge; one row per film and company."""
    rows = _film_children(_model(spark, folder), "production_companies")
    return rows.select("movie_id", "production_companies_id", "production_companies_name")


def _child_names(model: FilmModel, column: str) -> DataFrame:
    return (
        model.dimension(column).where(F.col(f"{column}_id").isNotNull())
        .groupBy(f"{column}_id").agg(F.min(f"{column}_name").alias(f"{column}_name"))
    )


def genre_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per genre with the mean budget-to-revenue ratio of those films."""
    model = _model(spark, folder)
    counts = _film_children(model, "genres").groupBy("genres_id").agg(
        F.count("*").alias("films"),
        F.count("budget_revenue_ratio").alias("films_with_ratio"),
        (F.sum("budget_revenue_ratio").cast("double") / F.count("budget_revenue_ratio")).alias("mean_ratio"),
    )
    return _child_names(model, "genres").join(counts, "genres_id", "left").select(
        "genres_id", "genres_name",
        F.coalesce("films", F.lit(0)).alias("films"),
        F.coalesce("films_with_ratio", F.lit(0)).alias("films_with_ratio"),
        "mean_ratio",
    )


def company_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per production company with their total budget and revenue."""
    model = _model(spark, folder)
    col = "production_companies"
    counts = _film_children(model, col).groupBy(f"{col}_id").agg(
        F.count("*").alias("films"),
        F.sum("budget").cast("decimal(38,2)").alias("total_budget"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
    )
    return _child_names(model, col).join(counts, f"{col}_id", "left").select(
        f"{col}_id", f"{col}_name",
        F.coalesce("films", F.lit(0)).alias("films"), "total_budget", "total_revenue",
    )


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per unordered pair of different genres that occur together.

    Pairs are formed within each combination (a list's own elements), not
    within groups of films, and weighted by the films using the combination;
    each film has one combination, so the sum counts distinct films.
    """
    model = _model(spark, folder)
    comb = "genres_combinations_id"
    pairs_in = model.bridge("genres").where(F.col("genres_id").isNotNull()).distinct()
    a = pairs_in.select(comb, F.col("genres_id").alias("genres_id_a"))
    b = pairs_in.select(comb, F.col("genres_id").alias("genres_id_b"))
    pairs = a.join(b, comb).where(F.col("genres_id_a") < F.col("genres_id_b"))
    used = model.movies.where(F.col(comb).isNotNull()).groupBy(comb).agg(F.count("*").alias("n"))
    return (
        pairs.join(used, comb)
        .groupBy("genres_id_a", "genres_id_b")
        .agg(F.sum("n").alias("films"))
    )


def genre_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per (genre, production company) pair, read through both bridges.

    Films are first counted per (genre combination, company combination);
    the pairs of children come from the two bridges of each combination
    pair, so the expansion is over distinct combinations, not over films.
    """
    model = _model(spark, folder)
    g, c = "genres_combinations_id", "production_companies_combinations_id"
    per_pair = model.movies.where(F.col(g).isNotNull() & F.col(c).isNotNull()).groupBy(g, c).agg(
        F.count("*").alias("n")
    )
    genres = model.bridge("genres").where(F.col("genres_id").isNotNull()).distinct()
    companies = model.bridge("production_companies").where(F.col("production_companies_id").isNotNull()).distinct()
    return (
        per_pair.join(genres, g).join(companies, c)
        .groupBy("genres_id", "production_companies_id")
        .agg(F.sum("n").alias("films"))
    )


def _combination_counts(model: FilmModel, column: str) -> DataFrame:
    comb = f"{column}_combinations_id"
    used = model.movies.where(F.col(comb).isNotNull()).groupBy(comb).agg(F.count("*").alias("n"))
    return model.lookup(column).join(used, comb, "left").select(
        comb, column, F.coalesce("n", F.lit(0)).alias("films")
    )


def combination_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per genre combination, 0 for combinations only dropped records carried."""
    return _combination_counts(_model(spark, folder), "genres")


def company_combination_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per production company combination."""
    return _combination_counts(_model(spark, folder), "production_companies")


def combination_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of child ids spelled by two or more list texts, with their combination ids."""
    model = _model(spark, folder)
    lm = model.list_model.where(F.col("combination_id").isNotNull())
    child_ids = F.array_sort(F.array_distinct(F.filter("items.id", lambda x: x.isNotNull())))
    sets = lm.select("list_column", "text", "combination_id", child_ids.alias("child_ids"))
    usage = []
    for column in nested.LIST_COLUMNS:
        comb = f"{column}_combinations_id"
        usage.append(
            model.movies.where(F.col(comb).isNotNull()).groupBy(F.col(comb).alias("combination_id"))
            .agg(F.count("*").alias("n")).withColumn("list_column", F.lit(column))
        )
    used = quality.union_all(usage)
    return (
        sets.join(used, ["list_column", "combination_id"], "left")
        .groupBy("list_column", "child_ids")
        .agg(
            F.count("*").alias("texts"),
            F.array_sort(F.collect_list("combination_id")).alias("combination_ids"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("films"),
        )
        .where(F.col("texts") >= 2)
    )


def top_ratio_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films with the highest ratio in every genre."""
    rows = _film_children(_model(spark, folder), "genres").where(
        F.col("budget_revenue_ratio").isNotNull() & F.col("genres_id").isNotNull()
    )
    best = top_k_per_group(
        rows, ["genres_id"], 10,
        [F.desc("budget_revenue_ratio"), F.asc("movie_id")], "rank_in_genre",
    )
    return best.select("genres_id", F.col("rank_in_genre").cast("int"), "movie_id", "title", "budget_revenue_ratio")


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per genre and release year."""
    rows = _film_children(_model(spark, folder), "genres").where(F.col("year").isNotNull())
    return rows.groupBy("genres_id", "year").agg(F.count("*").alias("films"))


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Film counts and ratio range per release year (null year as its own row)."""
    return _model(spark, folder).movies.groupBy("year").agg(
        F.count("*").alias("films"),
        F.count("budget_revenue_ratio").alias("films_with_ratio"),
        F.min("budget_revenue_ratio").alias("min_ratio"),
        F.max("budget_revenue_ratio").alias("max_ratio"),
        F.count_if(F.col("revenue") == 0).alias("zero_revenue"),
    )


PROFILE_COLUMNS = [
    "movie_id", "budget", "revenue", "budget_revenue_ratio", "year", "rating",
    "genres_combinations_id", "production_companies_combinations_id",
]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values and exact range of each numeric column of the films table."""
    return quality.column_profile(_model(spark, folder).movies, PROFILE_COLUMNS)


def dimension_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Child ids seen with two or more names, per list column."""
    model = _model(spark, folder)
    frames = []
    for column in nested.LIST_COLUMNS:
        dim = model.dimension(column).where(F.col(f"{column}_id").isNotNull())
        frames.append(
            dim.groupBy(F.col(f"{column}_id").alias("child_id"))
            .agg(F.array_sort(F.collect_set(f"{column}_name")).alias("names"))
            .where(F.size("names") >= 2)
            .select(F.lit(column).alias("list_column"), "child_id", "names")
        )
    return quality.union_all(frames)


def unused_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Combination ids no published film uses."""
    model = _model(spark, folder)
    frames = []
    for column in nested.LIST_COLUMNS:
        comb = f"{column}_combinations_id"
        used = model.movies.select(comb).where(F.col(comb).isNotNull())
        frames.append(
            model.lookup(column).join(used.distinct(), comb, "left_anti").select(
                F.lit(column).alias("list_column"), F.col(comb).alias("combination_id"),
                F.col(column).alias("text"),
            )
        )
    return quality.union_all(frames)


def list_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per list column and kind of cell: distinct texts and the rows holding them.

    Kinds: 'elements' (a list with at least one dict element), 'empty' (a
    list without dict elements, such as '[]'), 'not_a_list' (a literal that
    is no list) and 'reject' (not a literal). Shows how much of the list
    data reaches the model.
    """
    parsed = _model(spark, folder).parsed
    kind = (
        F.when(~F.col("is_literal"), "reject")
        .when(F.col("items").isNull(), "not_a_list")
        .when(F.size("items") == 0, "empty")
        .otherwise("elements")
    )
    return parsed.groupBy("list_column", kind.alias("kind")).agg(
        F.count("*").alias("texts"), F.sum("records").alias("rows")
    )


def abstract_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Films with both a page abstract and a dump abstract, and whether the two texts are equal."""
    model = _model(spark, folder)
    pages = _pages_all(model, spark, folder).where(F.col("abstract").isNotNull()).select(
        "movie_id", "url", F.col("abstract").alias("page_abstract")
    )
    dump = E.dump_abstracts(model.movies.select("movie_id", "title"), tables.abstract_dump(spark, folder)).where(
        F.col("abstract").isNotNull() & (F.col("abstract") != "")
    ).select("movie_id", F.col("abstract").alias("dump_abstract"))
    return pages.join(dump, "movie_id").select(
        "movie_id", "url", "page_abstract", "dump_abstract",
        (F.col("page_abstract") == F.col("dump_abstract")).alias("same_text"),
    )


# Export records ------------------------------------------------------------------

def _staged_with_source(spark: SparkSession, folder: str) -> DataFrame:
    return clean_exports(tables.film_exports(spark, folder), ("export_file", "line_no"))


def duplicate_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Films held by several export records, and how many distinct versions those give."""
    model = _model(spark, folder)
    staged = model.staged_rows.where(F.col("id").isNotNull()).distinct()
    records = staged.select(
        "export_file", "line_no", F.col("id").alias("movie_id"), "title", "budget", "revenue", "year",
        F.col("vote_average").alias("rating"), "genres", "production_companies",
    )
    versioned = records
    for column in nested.LIST_COLUMNS:
        versioned = versioned.join(model.lookup(column), column, "left")
    version = F.struct(
        "title", "budget", "revenue",
        C.budget_revenue_ratio(F.col("budget"), F.col("revenue")),
        "year", "rating", "genres_combinations_id", "production_companies_combinations_id",
    )
    return (
        versioned.groupBy("movie_id")
        .agg(
            F.count_distinct("export_file", "line_no").alias("records"),
            F.count_distinct("export_file").alias("files"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("records") >= 2)
    )


def export_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, distinct records, records with unusable ids, cut and landing times."""
    raw = tables.film_exports(spark, folder)
    bad = C.integral_id(C.null_missing(F.col("id"))).isNull()
    return raw.groupBy("export_file").agg(
        F.count("*").alias("rows"),
        F.count_distinct("line_no").alias("records"),
        F.count_distinct(F.when(bad, F.col("line_no"))).alias("bad_ids"),
        F.min("exported_at").alias("exported_at"),
        F.max("landed_at").alias("landed_at"),
    )


def late_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that landed more than a day after they were cut."""
    raw = tables.film_exports(spark, folder)
    per_file = raw.groupBy("export_file").agg(
        F.min("exported_at").alias("exported_at"), F.max("landed_at").alias("landed_at")
    )
    delay = F.unix_micros("landed_at") - F.unix_micros("exported_at")
    return per_file.where(delay > F.lit(86_400_000_000)).select(
        "export_file", "exported_at", "landed_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def shifted_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the export records whose id is not a usable integer, with their raw cells."""
    return _staged_copy(spark, folder, "quarantine", quarantined(tables.film_exports(spark, folder)))


def release_year_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy mode: a missing year takes the nearest earlier record's year in the same file."""
    records = _staged_with_source(spark, folder).select("export_file", "line_no", "id", "year").distinct()
    filled = forward_fill(records, ["export_file"], "line_no", "year", "filled_year")
    return filled.select(
        "export_file", "line_no", "id", "filled_year", F.col("year").isNull().alias("year_was_null")
    )


# Sketches ----------------------------------------------------------------------

def approx_distinct_list_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct list texts per list column (HyperLogLog++, within 2%)."""
    cells = nested.stack_list_cells(tables.film_exports(spark, folder))
    return cells.groupBy("list_column").agg(sketches.approx_distinct(F.col("text")).alias("distinct_texts"))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null film titles of the films table."""
    movies = _model(spark, folder).movies
    return movies.agg(sketches.approx_distinct(F.col("title")).alias("distinct_titles"))


def approx_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper quantiles of the ratio, each within 1% of the exact value."""
    movies = _model(spark, folder).movies
    return sketches.relative_quantiles(movies, "budget_revenue_ratio", [0.5, 0.9, 0.99])


# URLs and pages -----------------------------------------------------------------

def title_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's article URL by the fixed rule."""
    return E.film_urls(_model(spark, folder).movies)


def title_urls_percent_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's article URL with the path percent-encoded."""
    movies = _model(spark, folder).movies
    return movies.select("movie_id", "title", percent_encoded_url(F.col("title")).alias("url"))


def title_url_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """URLs shared by several films because their titles are equal."""
    urls = E.film_urls(_model(spark, folder).movies).where(F.col("url").isNotNull())
    return (
        urls.groupBy("url")
        .agg(F.count("*").alias("films"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("films") >= 2)
    )


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_pages(tables.page_snapshots(spark, folder))


def page_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current page of each URL and whether that fetch succeeded."""
    return _latest(spark, folder)


def page_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of each current valid page, in document order."""
    return P.explode_paragraphs(P.page_paragraphs(_latest(spark, folder)))


def fetch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """URLs per current status (null for transport failures) and all their fetches."""
    fetches = tables.page_snapshots(spark, folder).select("url", "fetched_at", "status").distinct()
    per_url = fetches.groupBy("url").agg(
        F.max_by("status", "fetched_at").alias("status"), F.count("*").alias("fetches")
    )
    return per_url.groupBy("status").agg(F.count("*").alias("urls"), F.sum("fetches").alias("fetches"))


def _top_matched(spark: SparkSession, folder: str) -> tuple[FilmModel, DataFrame]:
    model = _model(spark, folder)
    top = F.broadcast(model.top.select("movie_id", "title"))
    return model, E.match_films(top, tables.page_snapshots(spark, folder))


def film_abstract_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the wiki rows: each top film's URL, page validity and chosen abstract."""
    return _staged_copy(spark, folder, "wiki", E.staging_wiki(_top_matched(spark, folder)[1]))


def wiki_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the page facts of the top films whose page is valid."""
    return _published(spark, folder, "wiki", E.wiki_rows(_top_matched(spark, folder)[1]))


def movies_top_1000_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top table with url and abstract filled from the wiki rows."""
    model, matched = _top_matched(spark, folder)
    return _published(spark, folder, "movies_top_1000", E.fill_top(model.top, E.wiki_rows(matched)))


def enrichment_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Why each top film without an abstract got none."""
    _, matched = _top_matched(spark, folder)
    return E.failure_reasons(matched)


def _pages_all(model: FilmModel, spark: SparkSession, folder: str) -> DataFrame:
    matched = E.match_films(model.movies.select("movie_id", "title"), tables.page_snapshots(spark, folder))
    return E.wiki_rows(matched)


def film_pages_all(spark: SparkSession, folder: str) -> DataFrame:
    """URL and abstract for every film with a valid page, not only the top ones."""
    return _pages_all(_model(spark, folder), spark, folder)


def _names_per_combination(model: FilmModel, column: str, out: str) -> DataFrame:
    comb = f"{column}_combinations_id"
    named = _named_bridge(model, column).where(F.col(f"{column}_name").isNotNull())
    return named.groupBy(comb).agg(F.array_sort(F.collect_set(f"{column}_name")).alias(out))


def film_catalog_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each film with its genre names, company names and abstract."""
    model = _model(spark, folder)
    films = model.movies
    for column, out in (("genres", "genre_names"), ("production_companies", "company_names")):
        films = films.join(_names_per_combination(model, column, out), f"{column}_combinations_id", "left")
    pages = _pages_all(model, spark, folder)
    empty = F.array().cast("array<string>")
    return films.join(pages, "movie_id", "left").select(
        "movie_id", "title", "year", "budget_revenue_ratio",
        F.coalesce("genre_names", empty).alias("genre_names"),
        F.coalesce("company_names", empty).alias("company_names"),
        "url", "abstract",
    )


def dump_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """One doc per article URL from the abstract dump (the first in dump order)."""
    return P.dump_by_url(tables.abstract_dump(spark, folder))


def dump_duplicate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Article URLs held by more than one doc of the dump."""
    dump = tables.abstract_dump(spark, folder).where(F.col("url").isNotNull())
    return (
        dump.groupBy("url")
        .agg(
            F.count("*").alias("docs"),
            F.min("doc_pos").alias("first_doc_pos"),
            F.max("doc_pos").alias("last_doc_pos"),
            F.count_distinct("abstract").alias("abstracts"),
        )
        .where(F.col("docs") >= 2)
    )


def film_abstracts_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every film's abstract from the article dump instead of fetched pages."""
    movies = _model(spark, folder).movies.select("movie_id", "title")
    return E.dump_abstracts(movies, tables.abstract_dump(spark, folder))


def abstract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year: films, films with a valid page, a page abstract and a dump abstract."""
    model = _model(spark, folder)
    movies = model.movies.select("movie_id", "title", "year")
    pages = _pages_all(model, spark, folder).select(
        "movie_id", F.lit(True).alias("valid_page"), F.col("abstract").isNotNull().alias("page_abstract")
    )
    dump = E.dump_abstracts(movies, tables.abstract_dump(spark, folder)).select(
        "movie_id", (F.col("abstract").isNotNull() & (F.col("abstract") != "")).alias("dump_abstract")
    )
    joined = movies.join(pages, "movie_id", "left").join(dump, "movie_id", "left")
    return joined.groupBy("year").agg(
        F.count("*").alias("films"),
        F.count_if(F.coalesce("valid_page", F.lit(False))).alias("valid_page"),
        F.count_if(F.coalesce("page_abstract", F.lit(False))).alias("page_abstract"),
        F.count_if(F.coalesce("dump_abstract", F.lit(False))).alias("dump_abstract"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views -----------------

YEARLY_PROFILE_SQL = f"""
SELECT year, count(*) AS films, count(budget_revenue_ratio) AS films_with_ratio,
  min(budget_revenue_ratio) AS min_ratio, max(budget_revenue_ratio) AS max_ratio,
  count(*) FILTER (WHERE revenue = 0) AS zero_revenue
FROM ({FILM_ROWS_SQL}) AS movies GROUP BY year
"""

TITLE_URLS_SQL = f"""
SELECT movie_id, title, '{DEFAULT_PREFIX}' || replace(title, ' ', '_') AS url
FROM ({FILM_ROWS_SQL}) AS movies
"""

TITLE_URL_COLLISIONS_SQL = f"""
SELECT url, count(*) AS films, list_sort(list(movie_id)) AS movie_ids
FROM ({TITLE_URLS_SQL}) AS urls WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2
"""

EXPORT_FILE_PROFILE_SQL = f"""
SELECT export_file, count(*) AS rows, count(DISTINCT line_no) AS records,
  count(DISTINCT CASE WHEN id IS NULL THEN line_no END) AS bad_ids,
  min(exported_at) AS exported_at, max(landed_at) AS landed_at
FROM ({CLEANED_EXPORTS_SQL}) AS cleaned GROUP BY export_file
"""

LATE_EXPORT_FILES_SQL = """
SELECT export_file, exported_at, landed_at,
  (epoch_us(landed_at) - epoch_us(exported_at)) // 1000000 AS delay_seconds
FROM (SELECT export_file, min(exported_at) AS exported_at, max(landed_at) AS landed_at
      FROM film_exports GROUP BY export_file) AS per_file
WHERE epoch_us(landed_at) - epoch_us(exported_at) > 86400000000
"""

SHIFTED_ROW_QUARANTINE_SQL = f"""
SELECT DISTINCT export_file, line_no, raw_id, raw_title AS title, raw_release_date AS release_date,
  raw_budget AS budget
FROM ({CLEANED_EXPORTS_SQL}) AS cleaned WHERE id IS NULL
"""

RELEASE_YEAR_FORWARD_FILL_SQL = f"""
SELECT export_file, line_no, id,
  last_value(year IGNORE NULLS) OVER (PARTITION BY export_file ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_year,
  year IS NULL AS year_was_null
FROM (SELECT DISTINCT export_file, line_no, id, year FROM ({CLEANED_EXPORTS_SQL}) AS c) AS records
"""

PAGE_LATEST_SQL = """
SELECT url, status, html, fetched_at, coalesce(status < 400, false) AS url_valid
FROM page_snapshots
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS urls, sum(fetches) AS fetches
FROM (SELECT url, arg_max(status, fetched_at) AS status, count(*) AS fetches
      FROM (SELECT DISTINCT url, fetched_at, status FROM page_snapshots) AS f GROUP BY url) AS per_url
GROUP BY status
"""

DUMP_BY_URL_SQL = """
SELECT url, doc_pos,
  CASE WHEN starts_with(title, 'Wikipedia: ') THEN substr(title, 12) ELSE title END AS article_title,
  abstract
FROM abstract_dump WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY doc_pos) = 1
"""

DUMP_DUPLICATE_URLS_SQL = """
SELECT url, count(*) AS docs, min(doc_pos) AS first_doc_pos, max(doc_pos) AS last_doc_pos,
  count(DISTINCT abstract) AS abstracts
FROM abstract_dump WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2
"""

FILM_ABSTRACTS_FROM_DUMP_SQL = f"""
SELECT u.movie_id, u.url, d.abstract
FROM ({TITLE_URLS_SQL}) AS u JOIN ({DUMP_BY_URL_SQL}) AS d ON u.url = d.url
WHERE d.abstract IS NULL OR NOT contains(d.abstract, 'may refer to:')
"""
