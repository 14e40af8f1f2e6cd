"""The operators applied to the tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, decontamination, language_id, language_model, near_duplicates, personal_data, repeated_text, token_alignment, token_counts, token_files, vector_duplicates
from cinelake.session import checkpoint_dir
from cinelake.sinks.publish import TableStore

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item of ``benchmark``, with how much of it."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of the ids is kept out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    out = language_id.held_out(F.col("doc_id"), 3, 1)
    model = language_id.fit(docs.where(~out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level token ids of each document and of the text decoded from them."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word-level token ids of all documents to shards and report what the shards hold."""
    path = f"{checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_shards(_table(spark, folder, "documents"), tokenizer, 2, path)
    return token_files.read_documents(spark, path)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each vector of ``embeddings``."""
    return vector_duplicates.similar_vectors(_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit(docs)).select("doc_id", F.col("personal.spans").alias("spans"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    sure = F.filter("spans", lambda x: ~x["tagged"])
    kinds = F.transform(sure, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of each document; a tenth of the ids is kept out of training."""
    out = language_id.held_out(F.col("doc_id"), 10, 0)
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    left = repeated_text.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level token count of each document, and whether it exceeds a context of 1,024 tokens.

    Counts are cached beside the tables published for the folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer, f"{TableStore.for_input(spark, folder).root}/token_counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokens of each document line up, with a digest of the groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
