"""The operators applied to a folder of tables, each job a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    decontamination,
    extendible_sharding,
    fair_mixing,
    fingerprints,
    language_id,
    language_model,
    preference_quality,
    rule_ledger,
    token_counts,
    token_store,
    toxicity,
)
from tripflow.llm.logistic import fold
from tripflow.llm.stage import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under context-tree weighting and under a word unigram model.

    A tenth of the documents, by a hash of the id, is held out from learning.
    """
    held_out = fold("doc_id", 10) == 0
    scores = language_model.score_documents(_table(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _crc32_of_ids(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_id_shards(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as binary token ids, finds each through the index and reads it back."""
    with open(tokenizer or _tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs, store = _table(spark, folder, "documents"), new_path(spark, "token-store")
    id_bytes = token_store.write_store(docs, store, definition)
    places = token_store.locate(docs, store)
    read = token_store.read_documents(places, store, id_bytes, _crc32_of_ids, "long")
    starts = token_store.shard_starts(spark, store)
    return read.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", F.col("value").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from preferences between labelled ones; a quarter is held out."""
    held_out = fold("doc_id", 4) == 2
    scores = preference_quality.quality_scores(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out
    )
    good = F.col("score") >= preference_quality.AT_THRESHOLD
    return scores.select("doc_id", held_out.alias("held_out"), "score", good.cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    sized = fair_mixing.sizes(_table(spark, folder, "documents"))
    plan = fair_mixing.plan_mix(sized)
    sent = fair_mixing.with_copies(sized, plan, F.col("source"), F.col("key"))
    return sent.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, judged by the base and the strict policy."""
    rows = rule_ledger.ledger(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.passes(rule_ledger.BASE)).alias("base_failed"),
        rule_ledger.passes(rule_ledger.STRICT).alias("kept"),
        "failed_rules",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with up to a fifth of their words edited."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def unigram_token_counts(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary of ranked pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=pieces or _tokenizer("piece_bpe_32k.model"))
    ranked = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    vocabulary = token_counts.UnigramVocabulary.ranked(ranked)
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it is in."""
    found = fingerprints.near_duplicates(_table(spark, folder, "documents"))
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", code.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none of which exceeds its byte limit."""
    sized = extendible_sharding.sizes(_table(spark, folder, "documents"))
    return extendible_sharding.assign(sized, extendible_sharding.directory(sized))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned under weak supervision; a fifth is held out."""
    held_out = fold("doc_id", 5) == 0
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)
    toxic = F.col("score") >= 0.5
    return scores.select("doc_id", held_out.alias("held_out"), "score", toxic.cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by character models; a third is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 3) == 1
    found = language_id.languages(docs, language_id.fit(docs, held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted"
    )
