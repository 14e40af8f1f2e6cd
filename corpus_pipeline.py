"""The training-text pipeline: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before it kept, and returns a DataFrame. All but
the last return the columns of ``documents``. Rows of a null ``doc_id`` pass through unless their text is rejected.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, decontamination, language_id, near_duplicates, personal_data
from cinelake.session import checkpoint_dir

LEAST_SCORE = 0.5
BATCH_BYTES = 4 << 20


def _limit_batches(spark: SparkSession) -> None:
    """Let Spark hand Python at most ``BATCH_BYTES`` of rows at once, so that long texts do not add up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose most probable language is doubtful; fill in a missing ``lang``.

    If no text has a ``lang`` to learn from, only those without a letter are dropped.
    """
    _limit_batches(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = _unused(docs, "found_language")
    found = language_id.with_language(docs, model, language)
    found = found.where((F.col(f"{language}.lang") != language_id.UNKNOWN) & (F.col(f"{language}.score") >= LEAST_SCORE))
    return found.withColumn("lang", F.coalesce("lang", f"{language}.lang")).select(docs.columns)


def _keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a ``key`` that tells texts apart even if they share a ``doc_id``."""
    return docs.withColumn(key, F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the text with the smallest id of each near-duplicate group, and one of rows that repeat an id and its text."""
    _limit_batches(spark)
    key = _unused(docs, "key")
    known = _keyed(docs.where("doc_id is not null"), key)
    groups = near_duplicates.near_duplicates(known.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), "component_id").distinct().join(known.select(key, "doc_id"), key)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}")
    kept = known.join(first, key, "left_semi").dropDuplicates(["doc_id", key])
    return docs.where("doc_id is null").union(kept.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of ``benchmark``."""
    key = _unused(docs, "key")
    keyed = _keyed(docs, key)
    leaks = decontamination.contained_items(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in ``text`` by its kind, and set ``n_chars`` to the new length."""
    _limit_batches(spark)
    data = _unused(docs, "found_data")
    found = personal_data.with_personal_data(docs, personal_data.fit(docs), data)
    return found.withColumn("text", F.col(f"{data}.masked")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    _limit_batches(spark)
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read by the next stage."""
    work = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
