"""Token counts of whole texts, kept in a cache by the digests of content and tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinelake.llm import tokenizer_files
from cinelake.llm.arrays import text_slices
from cinelake.operators.skew import join_per_key
from cinelake.session import checkpoint_dir

CACHE = "digest binary, n_tokens long, version string"
# Up to so many missing digests (32 bytes each) are broadcast to find their texts; more are found by a shuffled join.
BROADCAST_DIGESTS = 200_000


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` of one tokenizer version, once each; concurrent runs may have appended the same ones."""
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    return found.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """The tokens of every whole text of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_tokens`` for each row.

    Counts are looked up in the folder ``cache`` by a digest of the text and one of the tokenizer. Only distinct texts
    that it lacks are encoded, and their counts are appended, so the next run on the same texts encodes nothing. Another
    tokenizer file or library version has counts of its own. ``normalise`` may map texts that the tokenizer cannot
    tell apart to one, as lower-casing does for one that ignores case; the mapped text is what is counted. A null text
    counts as empty, and other columns are ignored. ``n_bytes`` is the length of the given text in UTF-8.

    Copies are collapsed within each task before texts are shuffled, and the counts of common texts are broadcast back,
    so a text that many documents share never gathers them in one task.
    """
    spark, version = docs.sparkSession, tokenizer_files.file_version(tokenizer_file)
    checkpoint_dir(spark)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = tokenizer_files.counter(tokenizer_file)
        for batch in text_slices(batches):
            counts = pa.array(counted(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    given = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = normalise(given)
    keyed = docs.select(F.col("doc_id").cast("long"), F.octet_length(given).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    rows = keyed.drop("text").checkpoint()
    contents = rows.groupBy("digest").agg(F.count("*").alias("copies")).checkpoint()
    missing = contents.join(stored_counts(spark, cache, version), "digest", "left_anti").select("digest").checkpoint()
    if number := missing.count():
        few = number <= BROADCAST_DIGESTS
        wanted = keyed.join(F.broadcast(missing), "digest", "left_semi") if few else keyed
        texts = wanted.groupBy("digest").agg(F.any_value("text").alias("text"))
        texts = texts if few else texts.join(missing, "digest", "left_semi")
        counted = texts.mapInArrow(count, "digest binary, n_tokens long").withColumn("version", F.lit(version))
        counted.write.mode("append").partitionBy("version").parquet(cache)
    counts = contents.join(stored_counts(spark, cache, version), "digest").checkpoint()
    return join_per_key(rows, counts, "digest", "copies").select("doc_id", "n_bytes", "n_tokens")
