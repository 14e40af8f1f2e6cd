"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.arrays import mix, text_slices, utf8

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probability of each n-gram bucket (row) in each language (column), and of each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sparse rows of a text column: the n-gram buckets of all texts, and where each text's begin.

    An n-gram belongs to the text in which it starts; those running into the next text go to bucket 0,
    which the model leaves at zero.
    """
    data, offsets = utf8(column)
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    bounds = starts[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    points[(points >= 65) & (points <= 90)] += np.uint64(32)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
    found = np.zeros((len(points), len(ORDERS)), np.uint16)
    code = np.zeros(len(points), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        code = code[: len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1 :] + np.uint64(1)
        if n in ORDERS and len(code):
            bucket = (mix(code) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.uint16)
            found[: len(code), ORDERS.index(n)] = np.where(left[: len(code)] >= n, bucket, 0)
    return found, bounds


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in text_slices(batches):
        found, bounds = _features(batch.column("text"))
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for language in set(languages):
            rows = np.repeat(languages == language, np.diff(bounds))
            counts[language] += np.bincount(found[rows].ravel(), minlength=BUCKETS)
    for language, each in counts.items():
        used = np.flatnonzero(each[1:]) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(each[used])], ["lang", "bucket", "n"]
        )


def fit(labelled: DataFrame, rows_per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the rows of ``labelled(doc_id, text, lang)`` that have a text and a language.

    At most about ``rows_per_language`` rows of each language are used, chosen by a hash of ``doc_id``
    and therefore the same ones in every run; counting is done by Spark, and the driver receives one
    count per language and bucket. Without any labelled row the model knows no language and every text
    is undetermined.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = chosen.select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long")
    table = np.full((BUCKETS, len(languages)), smoothing)
    counted = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    at = [languages.index(x) for x in counted.column("lang").to_pylist()]
    table[counted.column("bucket").to_numpy(), at] += counted.column("n").to_numpy()
    log_prob = np.log(table / table[1:].sum(axis=0))
    log_prob[0] = 0
    rows = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(rows / rows.sum()), log_prob.astype(np.float32))


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function from a text column to ``struct<lang, score>``.

    The language is the most probable one and the score its posterior probability; a null text and a
    text without a letter give ``und`` with score 0. The model, whose size is fixed by the number of
    buckets and languages, is broadcast.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.log_prior, model.log_prob))

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, log_prior, log_prob = shared.value
        for column in columns:
            parts = []
            for batch in text_slices([pa.RecordBatch.from_arrays([column], ["text"])]):
                texts = batch.column("text")
                found, bounds = _features(texts)
                totals = np.zeros((len(bounds) - 1, len(languages)))
                full = np.flatnonzero(np.diff(bounds))
                if len(full) and languages:
                    for k in range(len(languages)):
                        each = np.take(np.ascontiguousarray(log_prob[:, k]), found).sum(axis=1, dtype=np.float64)
                        totals[full, k] = np.add.reduceat(each, bounds[full])
                totals += log_prior
                lettered = [any(map(str.isalpha, x or "")) for x in texts.to_pylist()]
                if languages:
                    best = totals.argmax(axis=1)
                    score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                    names = [languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
                    score = np.where(lettered, score, 0.0)
                else:
                    names, score = [UNKNOWN] * len(lettered), np.zeros(len(lettered))
                parts.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    predict.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang string, score double")


def with_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a further column ``struct<lang, score>``, the prediction for its ``text``."""
    predict = predictor(docs.sparkSession, model)
    return docs.withColumn(column, predict(F.col("text")))


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the fold of ``crc32(doc_id as text)`` that is kept out of training."""
    return F.crc32(doc_id.cast("string")) % modulus == remainder
