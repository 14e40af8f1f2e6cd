"""Merging newly landed film records into the films table by ``movie_id``.

The table is kept in three pieces, committed together:

* ``films``: film rows in buckets by ``movie_id``. A batch reads and rewrites only the buckets of its films.
* ``list_texts``: every distinct list text with a key that never changes and its present combination id.
* ``list_items``: the distinct (id, name) elements of all list texts.

Combination ids follow the order of all texts, so one new text can move the ids of many others. Film rows
therefore hold the lasting keys in the columns of the combination ids, and readers put the ids in. A new text
renumbers the narrow table of texts and leaves the films alone; a text seen before is not parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators import nested, quality
from cinelake.operators.ranking import ordinal_within
from cinelake.plans.model import MOVIE_COLUMNS, film_rows, unique_versions, with_combinations
from cinelake.session import checkpoint_dir
from cinelake.sinks.publish import TableStore

MERGED = "merged"
# Buckets of films. Each is rewritten by one task, so let them grow with the table; a store keeps its number.
BUCKETS = 64
TEXTS_SCHEMA = "list_column string, text string, text_key bigint, combination_id bigint"
ITEMS_SCHEMA = "list_column string, id int, name string"
FILMS_SCHEMA = (
    "movie_id bigint, title string, budget decimal(18,2), revenue decimal(18,2), budget_revenue_ratio decimal(18,4), "
    "year int, rating decimal(6,3), genres_combinations_id bigint, production_companies_combinations_id bigint"
)


def _add_texts(known: DataFrame, parsed: DataFrame) -> DataFrame:
    """``known`` list texts and newly ``parsed`` ones, with keys for the new and combination ids for all."""
    last = known.agg(F.coalesce(F.max("text_key"), F.lit(0))).first()[0]
    has_items = F.coalesce(F.size("items") > 0, F.lit(False))
    new = ordinal_within(parsed.select("list_column", "text", has_items.alias("numbered")), [], ["list_column", "text"], "nth")
    new = new.select("list_column", "text", (F.col("nth") + last).alias("text_key"), "numbered")
    texts = known.select("list_column", "text", "text_key", F.col("combination_id").isNotNull().alias("numbered")).unionByName(new)
    ranked = ordinal_within(texts.where("numbered"), ["list_column"], ["text"], "combination_id")
    rest = texts.where("not numbered").withColumn("combination_id", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("numbered")


def _item_violations(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """Ids with several names among all elements, and ids that a new text repeats; null ids count as both."""
    bridge = parsed.select("list_column", "text", F.explode("items.id").alias("id"))
    return quality.union_all([
        quality.primary_key_violations("list_items", items, ["list_column", "id"]),
        quality.primary_key_violations("list_texts", bridge, ["list_column", "text", "id"]),
    ])


def merge_films(store: TableStore, staged: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge distinct ``staged`` film records into the table of ``store``, all or nothing.

    Merging records again changes nothing. A film whose values differ from those it has, or a broken key
    among the list elements, raises and leaves the table as it was.
    """
    spark = store.spark
    checkpoint_dir(spark)
    staged = staged.checkpoint()
    paths = store.current_paths(MERGED)
    has_texts = "list_texts" in paths
    texts = spark.read.parquet(paths["list_texts"]) if has_texts else spark.createDataFrame([], TEXTS_SCHEMA)
    items = spark.read.parquet(paths["list_items"]) if has_texts else spark.createDataFrame([], ITEMS_SCHEMA)

    cells = nested.distinct_texts(nested.stack_list_cells(staged, clean=False))
    parsed = nested.parse_texts(cells.join(texts, ["list_column", "text"], "left_anti")).checkpoint()
    changed: dict[str, DataFrame] = {}
    if not has_texts or not parsed.isEmpty():
        texts = _add_texts(texts, parsed).checkpoint()
        found = parsed.select("list_column", F.inline("items"))
        changed = {"list_texts": texts, "list_items": items.unionByName(found).distinct()}

    def text_keys(column: str) -> DataFrame:
        numbered = texts.where((F.col("list_column") == column) & F.col("combination_id").isNotNull())
        return numbered.select(F.col("text").alias(column), F.col("text_key").alias(f"{column}_combinations_id"))

    bucket = F.pmod(F.xxhash64("movie_id"), F.lit(buckets)).alias("bucket")
    films = with_combinations(film_rows(staged), text_keys).distinct().checkpoint()
    touched = [x.bucket for x in films.select(bucket).distinct().collect()]
    if touched:
        before = store.read_parts(paths, "films", touched)
        merged = unique_versions(films if before is None else before.unionByName(films))
        changed["films"] = merged.select("*", bucket).repartition("bucket")

    def check(written: dict[str, DataFrame]) -> None:
        if "list_items" in written:
            quality.require_empty(_item_violations(parsed, written["list_items"]), "primary key check")

    if changed:
        store.publish(MERGED, changed, check, parts={"films": "bucket"})


def read_films(store: TableStore) -> DataFrame:
    """The films table as of the last merged batch, with the combination ids that its list texts have now."""
    paths = store.current_paths(MERGED)
    films = store.read_parts(paths, "films")
    if films is None:
        return store.spark.createDataFrame([], FILMS_SCHEMA)
    texts = store.spark.read.parquet(paths["list_texts"]).where("combination_id is not null")
    for column in nested.LIST_COLUMNS:
        name = f"{column}_combinations_id"
        ids = texts.select(F.col("text_key").alias(name), F.col("combination_id").alias(f"{column}_now"))
        films = films.join(ids, name, "left").drop(name).withColumnRenamed(f"{column}_now", name)
    return films.select(*MOVIE_COLUMNS)
