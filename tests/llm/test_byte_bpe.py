"""Byte-level BPE against the tiktoken library, and as an exact round trip."""

import base64
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import decode, encode

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　", "the", "ing", "'s", "'", "a", "É", "é", "漢", "字"]
    parts += ["😀", "‍", "1", "½", "23", "...", "<|endoftext|>", "ا", "\x00", "T"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", " ", "a" * 30_000, " " * 9999, "the cat " * 20_000, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = frame.select("i", "t", encode(F.col("t"), ranks, offsets=True).alias("e")).withColumn("back", decode(F.col("e.ids"), ranks))
    for row in rows.collect():
        text = row.t or ""
        ids = struct.unpack(f"<{row.e.n_tokens}I", row.e.ids)
        assert list(ids) == library.encode_ordinary(text)
        assert row.back == text.encode()
        at = 0
        for i, start in zip(ids, row.e.starts) if len(text) < 99 else ():
            assert len(text[:start].encode()) <= at < len(text[: start + 1].encode())
            at += len(library.decode_single_token_bytes(i))


def test_decoding_a_cut_keeps_parts_of_characters(spark, ranks, library):
    ids = library.encode_ordinary("𓂀")
    assert len(ids) > 1
    row = spark.createDataFrame([(struct.pack("<I", ids[0]),), (None,)], "ids binary").select(decode(F.col("ids"), ranks)).collect()
    assert [bytes(r[0]) for r in row] == [library.decode_single_token_bytes(ids[0]), b""]
