"""Token counts against the SentencePiece library."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from stratum.llm.piece_counts import PieceCounter, piece_count


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark, model):
    rng = random.Random(11)
    parts = [" ", "  ", " " * 15, " " * 31, "\n", "\t", "the", "ing", "a", "aaaa", "Été", "漢", "字", "😀", "▁", "1", "23"]
    parts += ["<s>", "</s>", "<unk>", "<0x41>", "\x00", "ﬁ", "é", "--", "http://", "ation", "T", "h", "e", "in", "n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", " ", "   ", "a" * 50_000, " " * 5001, "".join(rng.choices("theinosr", k=20_000)), "\n" * 99, None]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = [len(library.encode(t or "")) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", piece_count(F.col("t"), model)).collect()
    assert dict(map(tuple, rows)) == dict(enumerate(want))


def test_counts_equal_the_library_on_documents(model, sf001):
    import pyarrow.parquet as pq

    texts = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["text"])["text"].to_pylist()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        assert PieceCounter(file.read()).count(texts) == [len(library.encode(t)) for t in texts]
