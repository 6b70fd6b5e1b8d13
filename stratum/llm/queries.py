"""The corpus operators over a folder of tables, with the settings used in production.

Each query reads the whole ``documents`` table and returns a row for each of
its documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    byte_bpe,
    decontamination,
    divergence,
    language_id,
    language_model,
    licenses,
    personal_data,
    piece_counts,
    quality,
    quality_classifier,
    sharding,
    simhash,
)
from stratum.llm.storage import written
from stratum.sources.tables import read_table

#: Tokens that fit a training sequence.
TOKEN_LIMIT = 4096
SHARDS = 40
#: A document that is less likely than this to be a good one counts as a bad one.
LEAST_QUALITY = 0.3
#: Kinds of personal data that count as such wherever they stand; the others need context.
BASE_KINDS = ("email", "ip", "card", "phone")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, id_column: str = "doc_id") -> Column:
    """Whether a document belongs to one of five folds, dealt out by the CRC-32 of its id; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on four of five folds."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~in_fold(0)))
    found = docs.select("doc_id", in_fold(0).alias("held_out"), language_id.identify(F.col("text"), model).alias("i"))
    return found.select("doc_id", "held_out", F.col("i.language").alias("lang_pred"), "i.score")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to, to compare runs and releases."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = documents(spark, folder).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("e"))
    return encoded.select(
        "doc_id",
        "e.n_tokens",
        F.sha2("e.ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("e.ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a training sequence."""
    count = piece_counts.piece_count(F.col("text"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents(spark, folder).select("doc_id", n_bytes, count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    docs = documents(spark, folder).select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    printed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash.near_duplicates(docs, "doc_id").select("doc_id", printed, "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses whose notices stand in each document."""
    found = documents(spark, folder).select("doc_id", licenses.licenses(F.col("text")).alias("licenses"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document, by models that learn from four of five folds."""
    docs = documents(spark, folder).select("doc_id", "text", in_fold(1).alias("held_out"))
    return language_model.score_texts(docs, ~F.col("held_out"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for each document, along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        "lang",
    )
    assigned = sharding.assign_shards(docs, ["source", "lang", "size"], SHARDS)
    unused = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", unused, "curve")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts by kind, and where it stands."""
    found = documents(spark, folder).select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document, and whether it is worth keeping."""
    measured = quality.measure(documents(spark, folder).select("doc_id", "text", "source"), keep_text=False)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_words"
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, by rules learnt from the labels of four of five folds."""
    stats = quality_classifier.statistics(F.col("text")).alias("stats")
    docs = written(documents(spark, folder).select("doc_id", in_fold(0).alias("held_out"), stats), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs.where("not held_out").join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", quality_classifier.quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary lies from its language's other sources, and the terms it prefers."""
    return divergence.source_divergence(documents(spark, folder))
