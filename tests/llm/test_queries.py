"""The corpus queries and the pipeline over small and odd tables, held against plain computations."""

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import queries
from tests.llm.test_decontamination import plain as plain_hits
from tests.llm.test_divergence import plain as plain_divergences
from tests.llm.test_personal_data import plain as plain_spans
from tests.llm.test_quality import plain as plain_quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The smallest tables, with odd rows added."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = docs.limit(3).unionByName(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    odd = odd.unionByName(docs.limit(1).withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")}))
    odd = odd.unionByName(docs.limit(2).withColumn("text", F.lit(" 12 .\n")))
    docs.unionByName(odd).write.parquet(f"{path}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text) for r in queries.documents(spark, folder).collect()]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_document_languages(spark, folder, docs):
    rows = queries.document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.lang_pred == "und" for r in rows) == sum(not any(map(str.isalpha, t or "")) for _, t in docs)


def test_document_tokens(spark, folder, docs):
    with open(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [library.encode_ordinary(t or "") for _, t in docs]
    want = [(i, len(x), sha(struct.pack(f"<{len(x)}I", *x)), sha(t or "")) for (i, t), x in zip(docs, ids)]
    assert Counter(map(tuple, queries.document_tokens(spark, folder).collect())) == Counter(want)


def test_document_lengths(spark, folder, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in docs]
    assert Counter(map(tuple, queries.document_lengths(spark, folder).collect())) == Counter(want)


def test_benchmark_hits(spark, folder, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = [(i, n, hit, len(found), sha(",".join(found)), hit > 0) for i, t in docs for n, hit, found in [plain_hits(t, items)]]
    assert Counter(map(tuple, queries.benchmark_hits(spark, folder).collect())) == Counter(want)


def test_document_personal_data(spark, folder, docs):
    rows = queries.document_personal_data(spark, folder).collect()
    want = Counter()
    for i, text in docs:
        spans = plain_spans(text)
        kinds = Counter(s[3] for s in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        want[(i, kinds["email"], kinds["ip"], kinds["card"], kinds["phone"], sha(listed))] += 1
    assert Counter(tuple(r)[:6] for r in rows) == want
    assert all(re.fullmatch(r"(\w+:\d+:\d+(,|$))*", r.spans) for r in rows)


def test_document_quality(spark, folder, docs):
    rows = queries.document_quality(spark, folder).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((i, *plain_quality(t)) for i, t in docs)
    assert not any(r.kept and r.base_failed for r in rows)


def test_document_quality_scores(spark, folder, docs):
    rows = queries.document_quality_scores(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((i, zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert {r.predicted for r in rows} == {0, 1}


def test_source_divergences(spark, folder):
    docs = [(r.text, r.lang, r.source) for r in queries.documents(spark, folder).collect()]
    assert sorted(map(tuple, queries.source_divergences(spark, folder).collect())) == plain_divergences(docs)


def test_document_shards(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs)
    assert Counter(tuple(r)[:3] for r in rows) == want
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert Counter((r.shard, r.slot) for r in rows) == Counter((s, i) for s, n in sizes.items() for i in range(n))


def test_document_licenses_and_near_duplicates(spark, folder, docs):
    rows = queries.document_licenses(spark, folder).collect()
    noted = Counter(i for i, t in docs if re.search(r"Apache License, Version 2\.0|the MIT License|CC BY-NC 4|Public License, version 3", t or ""))
    assert Counter(r.doc_id for r in rows if r.n_licenses) == noted
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(docs)
    assert all(r.component_id <= r.doc_id and re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows)


def test_pipeline(spark, folder, docs):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = [r.doc_id for r in rows]
    assert 0.3 * len(docs) < len(kept) == len(set(kept))
    assert not any(set(plain_spans(r.text)) for r in rows)
    assert all(len(r.ids) == 4 * r.n_tokens and len(r.text) == r.n_chars for r in rows)


def test_pipeline_stages_take_odd_tables(spark, folder):
    odd = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row string, doc string, n_hit string"
    rows = [(None, None, None, None, None, "a", "b", "c", "d")] * 2 + [(1, "the cat", "en", None, None, "a", "b", "c", "d")] * 2
    for docs in (spark.createDataFrame(rows, odd), spark.createDataFrame([], odd)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder)
            assert docs.columns[:9] == [c.split()[0] for c in odd.split(", ")]
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert len(docs.collect()) <= 1


def test_a_corpus_without_languages_is_kept(spark, folder):
    docs = queries.documents(spark, folder).withColumns({"lang": F.lit(None).cast("string"), "ids": F.lit(1), "n_tokens": F.lit("x")})
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.count() == docs.count()
    found = corpus_pipeline.encode_texts(spark, kept, folder)
    assert sorted(found.columns) == sorted(docs.columns) and dict(found.dtypes)["ids"] == "binary"
