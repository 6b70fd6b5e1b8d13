"""Encode and decode text with a byte-level BPE vocabulary.

The tokenizers library does the merging. It writes each byte as a printable
character, so the vocabulary's byte strings are brought into that form for
encoding and back for decoding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.llm.words import pieces

#: Words whose ids a Python worker remembers; beyond that it starts anew.
_REMEMBERED = 200_000
#: Words the library encodes at a time; what it returns for a word takes about a kilobyte.
_AT_ONCE = 4096
#: Unicode white space, as in the split pattern.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts are cut where no token can reach over: before white space, and between a letter and punctuation.
_WORDS = re.compile(rf"[{_WHITE}]*(?:[A-Za-z\xdf-\xf6\xf8-\xff]+(?=[ \n.,;:!?])|[^{_WHITE}]+)|[{_WHITE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, then those from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBPE:
    """Encodes as tiktoken does with the same ranks and the split pattern of GPT-2, without special tokens.

    ``ranks`` is the content of a rank file: a line for each token, its bytes
    in base64 and its rank. With ``encodes=False`` it can only decode, which
    takes a small part of the memory.
    """

    def __init__(self, ranks: bytes, encodes: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        tokens = {base64.b64decode(token): int(rank) for token, rank in lines}
        to_text = dict(enumerate(byte_characters()))
        written = {token: token.decode("latin-1").translate(to_text) for token in tokens}
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        self._bytes = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, i in ((written[t], i) for t, i in tokens.items()):
            self._bytes[i] = token.translate(to_byte).encode("latin-1")
        self._sizes = np.array([*map(len, self._bytes), 0])
        self._ids: dict[str, bytes] = {}
        if not encodes:
            return
        # A pair merges wherever its bytes make a token, whichever pair made that token in training.
        merges = [
            (written[token[:i]], written[token[i:]])
            for token in sorted(tokens, key=tokens.get)
            for i in range(1, len(token))
            if token[:i] in tokens and token[i:] in tokens
        ]
        model = tokenizers.models.BPE(vocab={written[t]: i for t, i in tokens.items()}, merges=merges)
        self._library = tokenizers.Tokenizer(model)
        self._library.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [_WORDS.findall(t) for t in texts]
        if len(self._ids) > _REMEMBERED:
            self._ids.clear()
        new = list(set().union(*split) - self._ids.keys())
        for i in range(0, len(new), _AT_ONCE):
            some = new[i : i + _AT_ONCE]
            for word, found in zip(some, self._library.encode_batch(some, add_special_tokens=False)):
                self._ids[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed ids. A token may hold part of a character only, so these need not be whole text."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes, text: str) -> np.ndarray:
        """For each token the character of ``text`` that its first byte belongs to."""
        sizes = self._sizes[np.frombuffer(ids, "<u4")]
        leads = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        return (np.cumsum(leads) - 1)[np.cumsum(sizes) - sizes]


def _read(ranks: str) -> bytes:
    with open(ranks, "rb") as file:
        return file.read()


def encode(text: Column, ranks: str, offsets: bool = False) -> Column:
    """Token ids of each whole text (NULL: of the empty text) by the ranks in the file ``ranks``.

    A struct of ``n_tokens`` and ``ids``, packed as little-endian unsigned
    32-bit integers; with ``offsets`` also ``starts``, the character each token
    begins in (several tokens may share one). The file is read here and sent
    to the executors.
    """
    content = _read(ranks)
    kinds = {"n_tokens": pa.int64(), "ids": pa.binary()} | ({"starts": pa.list_(pa.int32())} if offsets else {})

    @F.arrow_udf("struct<n_tokens long, ids binary" + ", starts array<int>" * offsets + ">")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ByteBPE(content)
        # Each piece is handed on by itself, so a worker never holds the ids of a whole batch.
        for _, piece in (p for texts in batches for p in pieces(texts)):
            piece = [t or "" for t in piece.to_pylist()]
            ids = coder.encode(piece)
            columns = [[len(i) // 4 for i in ids], ids] + [[*map(coder.offsets, ids, piece)]] * offsets
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return scan(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes of packed token ids (NULL: none), as ``encode`` with the same ranks packs them.

    Cast the result to a string only where ids of a whole text are decoded: a
    cut may leave parts of characters at the ends.
    """
    content = _read(ranks)

    @F.arrow_udf("binary")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ByteBPE(content, encodes=False)
        for _, packed in (p for ids in batches for p in pieces(ids)):
            yield pa.array((coder.decode(i.as_py() or b"") for i in packed), pa.binary())

    return scan(ids)
