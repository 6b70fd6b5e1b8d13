"""Prepare a corpus for training: from raw documents to token ids.

    run(spark, folder)

reads ``documents`` (and ``benchmark``) from the folder and applies ``STAGES`` in
turn. What each stage keeps is written as Parquet below ``spark.checkpoint.dir``
and read again by the next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, decontamination, language_id, personal_data, simhash
from stratum.llm.queries import documents, tokenizer_file
from stratum.llm.storage import written
from stratum.sources.tables import read_table

#: A document whose likeliest language has a lower probability is rejected.
MIN_LANGUAGE_SCORE = 0.5
#: A document of which fewer of the n-grams are common in the corpus's languages is in another language.
MIN_FAMILIAR = 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters, NULL texts among them, and those in none of the languages that ``lang`` names.

    Where no document has a language there is nothing to learn, and all of them stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), model).alias("found"))
    known = (F.col("found.score") >= MIN_LANGUAGE_SCORE) & (F.col("found.familiar") >= MIN_FAMILIAR)
    return found.where(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the least id; texts without words are one group."""
    prints = docs.select(F.struct("*").alias("doc"), "doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    return simhash.one_of_each(simhash.near_duplicates(prints, "doc_id"), "doc_id").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that share a window of words with a benchmark item; a NULL or empty text shares none."""
    items = read_table(spark, sf_dir, "benchmark")
    found = decontamination.find_benchmark(docs.select(F.struct("*").alias("doc"), "text"), items, keep_text=False)
    return found.where("n_hit = 0").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark for its kind in place of each piece of personal data; a NULL text stays NULL."""
    text = personal_data.redact(docs["text"], personal_data.personal_data(docs["text"]))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, packed, and their number, in place of columns of these names; a NULL text has none."""
    tokens = byte_bpe.encode(docs["text"], tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = docs.select(F.struct("*").alias("doc"), tokens.alias("tokens"))
    added = found.select("tokens.*").columns
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], "tokens.*")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
