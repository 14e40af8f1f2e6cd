"""Recognising the same film under other ids and spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.components import connected_components
from cinelake.operators.ranking import ordinal_within
from cinelake.operators.skew import join_per_key
from cinelake.operators.text_index import TERM
from cinelake.session import checkpoint_dir

# Shorter titles match only if they are equal.
LEAST_LETTERS = 8
# Enough that no two forms of billions share a digest by chance.
DIGEST_BYTES = 16


def plain_title(title: Column) -> Column:
    """The title in lower case with its letters, combining marks and digits only; all between them is one space."""
    return F.array_join(F.regexp_extract_all(F.lower(title), F.lit(TERM), 0), " ")


def _spellings(year: Column, name: Column) -> Column:
    """A short digest of the title and of each form of it without one letter, and the letter's place (0: none).

    Titles that differ in one letter share a form that lacks it at the same place. A title that lacks a letter of
    another one equals a form of it. The year is part of the digests, so titles of other years do not meet.
    """

    def form(text: Column, place: Column) -> Column:
        digest = F.unhex(F.sha2(F.concat_ws(" ", year.cast("string"), text), 256))
        return F.struct(F.substring(digest, 1, DIGEST_BYTES).alias("form"), place.cast("int").alias("place"))

    def without(place: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))

    letters = F.filter(F.sequence(F.lit(1), F.length(name)), lambda k: F.substring(name, k, F.lit(1)).rlike(r"\p{L}"))
    return F.concat(F.array(form(name, F.lit(0))), F.transform(letters, lambda k: form(without(k), k)))


def _respelled(titles: DataFrame) -> DataFrame:
    """Links ``a, b`` between the ``first`` films of titles of eight characters or more that are one letter apart.

    Where a whole title meets forms of others, all of them match it. Elsewhere only forms that lack a letter at the
    same place match. Every form is shuffled once, as its digest, place and film.
    """
    long_titles = titles.where(F.length("called.name") >= LEAST_LETTERS)
    forms = long_titles.select("first", F.inline(_spellings(F.col("called.year"), F.col("called.name")))).repartition("form")
    at_place, at_form = Window.partitionBy("form", "place"), Window.partitionBy("form")
    met = forms.withColumn("near", F.min("first").over(at_place))
    met = met.withColumn("least", F.min("first").over(at_form)).withColumn("whole", F.min("place").over(at_form) == 0)
    return met.select(F.when(F.col("whole"), F.col("least")).otherwise(F.col("near")).alias("a"), F.col("first").alias("b")).where("a != b")


def same_films(named: DataFrame) -> DataFrame:
    """The group of each film: ``source, movie_id, same_source, same_id, films``.

    ``named(source, movie_id, title, year)`` has any number of rows for a film. Two films match if they have titles
    of the same year that are equal as ``plain_title`` writes them, or of eight characters or more and one letter
    apart. Chains of matches form a group, named by its first film by source and id; ``films`` is its size. Titles
    that are null, without a letter or digit, or without a year match nothing, and rows without an id are left out.

    Films are never compared in pairs. Each distinct title is handled once, through the first film that has it, so a
    title that many films share is one node, and at one form of a title only as many meet as there are letters.
    """
    checkpoint_dir(named.sparkSession)
    called = F.struct("year", plain_title(F.col("title")).alias("name")).alias("called")
    rows = named.where("movie_id is not null").select("source", "movie_id", called).distinct().checkpoint()
    films = ordinal_within(rows.select("source", "movie_id").distinct(), [], ["source", "movie_id"], "film").checkpoint()
    names = rows.where("called.year is not null and called.name != ''").join(films, ["source", "movie_id"]).select("film", "called").checkpoint()
    titles = names.groupBy("called").agg(F.min("film").alias("first"), F.count("*").alias("n")).checkpoint()

    held = join_per_key(names, titles, "called", "n").select("film", "first").checkpoint()
    leads = held.groupBy("film").agg(F.min("first").alias("lead"), F.count("*").alias("n")).checkpoint()
    renamed = join_per_key(held, leads, "film", "n").select(F.col("lead").alias("a"), F.col("first").alias("b"))

    groups = connected_components(renamed.union(_respelled(titles)).where("a != b").distinct()).withColumnsRenamed({"node": "lead", "component": "same"})

    members = films.join(leads.select("film", "lead"), "film", "left").withColumn("lead", F.coalesce("lead", "film")).checkpoint()
    per_lead = members.groupBy("lead").agg(F.count("*").alias("n")).join(groups, "lead", "left")
    per_lead = per_lead.withColumn("same", F.coalesce("same", "lead")).checkpoint()
    sizes = per_lead.groupBy("same").agg(F.sum("n").alias("films"), F.count("*").alias("leads"))
    first = films.select(F.col("film").alias("same"), F.col("source").alias("same_source"), F.col("movie_id").alias("same_id"))
    described = join_per_key(per_lead, sizes.join(first, "same").checkpoint(), "same", "leads").checkpoint()
    return join_per_key(members, described, "lead", "n").select("source", "movie_id", "same_source", "same_id", "films")
