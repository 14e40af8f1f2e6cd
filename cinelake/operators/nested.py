"""Normalising Python-literal list columns into dimensions and bridges.

A film row carries its genres and production companies as list texts. Each
distinct text is parsed once (never per film), numbered as a combination in
binary text order, and split into a bridge (combination -> child id) and a
dimension (child id -> name). The identity of a combination is its raw text:
the same elements in another order or spelling form another combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import literals
from cinelake.functions.cleaning import null_missing
from cinelake.operators.ranking import ordinal_within
from cinelake.session import checkpoint_dir

LIST_COLUMNS = ("genres", "production_companies")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("list_column", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("id", T.IntegerType()),
            T.StructField("name", T.StringType()),
        ]))),
        T.StructField("is_literal", T.BooleanType()),
    ]
)


def stack_list_cells(raw: DataFrame, columns=LIST_COLUMNS, clean: bool = True) -> DataFrame:
    """One row per (list_column, text) cell of every input row, nulls dropped.

    With ``clean`` the missing tokens are nulled first (raw export cells);
    staged rows are already clean.
    """
    cells = [
        F.struct(
            F.lit(c).alias("list_column"),
            (null_missing(F.col(c)) if clean else F.col(c)).alias("text"),
        )
        for c in columns
    ]
    return raw.select(F.inline(F.array(*cells))).where(F.col("text").isNotNull())


def distinct_texts(cells: DataFrame) -> DataFrame:
    """Distinct (list_column, text) with the number of rows holding each.

    Partial aggregation collapses a hot text (one list text in a tenth of all
    rows) on the map side, so no task receives it whole.
    """
    return cells.groupBy("list_column", "text").agg(F.count("*").alias("records"))


def parse_texts(texts: DataFrame) -> DataFrame:
    """Add ``items`` and ``is_literal`` to distinct (list_column, text, records) rows.

    Texts in the exporter's strict shape are parsed JVM-side with
    ``from_json``; the rest go in Arrow batches through the literal parser.
    The two halves are split with ``where`` so the Python step only sees the
    texts that need it, and the distinct texts are checkpointed before, so that
    the input is scanned once and only distinct texts are tested.
    """
    checkpoint_dir(texts.sparkSession)
    texts = texts.checkpoint()
    strict = literals.is_strict_list(F.col("text"))
    fast = texts.where(strict).select(
        "list_column", "text", "records",
        literals.strict_items(F.col("text")).alias("items"),
        F.lit(True).alias("is_literal"),
    )
    slow = (
        texts.where(~strict)
        .select("list_column", "text", "records")
        .mapInArrow(literals.parse_batches, PARSED_SCHEMA)
    )
    return fast.unionByName(slow)


def number_combinations(parsed: DataFrame) -> DataFrame:
    """Add ``combination_id``: dense rank of the text within its list column.

    Only texts with at least one element are numbered, from 1 without gaps,
    in ascending binary (UTF-8 byte) order; the others get null.
    """
    has_items = F.coalesce(F.size("items") > 0, F.lit(False))
    ranked = ordinal_within(
        parsed.where(has_items), ["list_column"], ["text"], "combination_id"
    )
    rest = parsed.where(~has_items).withColumn("combination_id", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).checkpoint()


def lookup(model: DataFrame, column: str) -> DataFrame:
    """(text, combination id) for one list column; one row per numbered text."""
    return model.where(
        (F.col("list_column") == column) & F.col("combination_id").isNotNull()
    ).select(F.col("text").alias(column), F.col("combination_id").alias(f"{column}_combinations_id"))


def staged_bridge(model: DataFrame, column: str) -> DataFrame:
    """(text, child id) per element of every text that parses to a list; repeats kept."""
    return model.where(F.col("list_column") == column).select(
        F.col("text").alias(column), F.explode("items").alias("item")
    ).select(column, F.col("item.id").alias(f"{column}_id"))


def bridge(model: DataFrame, column: str) -> DataFrame:
    """(combination id, child id) per element of every numbered text; repeats and null ids kept."""
    return model.where(
        (F.col("list_column") == column) & F.col("combination_id").isNotNull()
    ).select(
        F.col("combination_id").alias(f"{column}_combinations_id"),
        F.explode("items").alias("item"),
    ).select(f"{column}_combinations_id", F.col("item.id").alias(f"{column}_id"))


def dimension(model: DataFrame, column: str) -> DataFrame:
    """Distinct (child id, child name) pairs over every parsed element of a list column."""
    return (
        model.where(F.col("list_column") == column)
        .select(F.explode("items").alias("item"))
        .select(F.col("item.id").alias(f"{column}_id"), F.col("item.name").alias(f"{column}_name"))
        .distinct()
    )


def normalise_list_column(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalise one list column of any name into (lookup, bridge, dimension).

    ``lookup`` maps each distinct text with elements to its combination id,
    ``bridge`` maps combination ids to child ids and ``dimension`` child ids
    to names. Each distinct text is parsed once.
    """
    model = number_combinations(parse_texts(distinct_texts(stack_list_cells(df, (column,)))))
    return lookup(model, column), bridge(model, column), dimension(model, column)
