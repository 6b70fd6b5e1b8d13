"""Count tokens of a SentencePiece BPE model by merging many words at once.

The words of a batch lie end to end in one array of symbols. In each step every
word merges its best-ranked pair, all words together, so the number of steps is
that of the longest merge history and not the number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.llm.words import pieces

_SPACE = "▁"  # how the model writes a space
_NEVER = np.iinfo(np.int64).max
#: Words whose counts a Python worker remembers; beyond that it starts anew.
_REMEMBERED = 500_000
#: No piece reaches over these boundaries: before a run of spaces, and around a line end.
_WORDS = re.compile(" *[^ \n]+| +|\n")


class PieceCounter:
    """Counts the tokens of texts as the library would, without making them.

    For models with byte fallback, identity normalisation and a space put
    before each text, whose pieces of spaces alone rank below all others; any
    other model is refused.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = (
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        )
        scores = {library.id_to_piece(i): library.get_score(i) for i in usable}
        ids = {piece: i for i, piece in enumerate(scores)}
        merges = sorted((p for p in scores if len(p) > 1 and set(p) != {_SPACE}), key=lambda p: -scores[p])
        spaces = [p for p in scores if set(p) == {_SPACE} and len(p) > 1]
        if (
            len({scores[p] for p in merges}) < len(merges)
            or any(_SPACE in p[1:] for p in merges)
            or spaces and merges and max(scores[p] for p in spaces) >= scores[merges[-1]]
            or any("\n" in p or " " in p for p in scores)
            or library.encode("a ａ\n", out_type=str)[:1] != library.encode("a", out_type=str)
            or library.encode("ａ", out_type=str)[-1] not in ("ａ", "<0x81>")
        ):
            raise ValueError("this kind of model is not supported")
        parts = [
            (ids[p[:i]] * len(ids) + ids[p[i:]], rank, ids[p])
            for rank, p in enumerate(merges)
            for i in range(1, len(p))
            if p[:i] in ids and p[i:] in ids
        ]
        self._size = len(ids)
        self._keys, self._ranks, self._merged = np.array(sorted(parts), np.int64).reshape(-1, 3).T.copy()
        self._symbols = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._space = ids.get(_SPACE, -1)
        neighbours = {(self._symbols[ord(a)], self._symbols[ord(b)]) for p in merges for a, b in zip(p, p[1:])}
        self._neighbours = np.array(sorted(a * self._size + b for a, b in neighbours), np.int64)
        # Runs of spaces: one token for each of the longest such piece, and what the library makes of the rest.
        longest = max([1, *map(len, spaces)])
        self._rest_of_run = np.array([0, 1, *(len(library.encode(" " * (n - 1))) for n in range(2, longest))][:longest])
        self._counts: dict[str, int] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``_NEVER`` where the pair makes no piece."""
        if not len(self._keys):
            return np.full(len(left), _NEVER), left
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER), self._merged[at]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, a space in it written as the model does."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        symbol = self._symbols[codes]
        known = symbol >= 0
        size = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        counts = np.bincount(word[~known], size[~known], len(words)).astype(np.int64)
        # A sequence ends where no piece holds the two neighbouring characters.
        pair = symbol[:-1] * self._size + symbol[1:]
        joined = np.isin(pair, self._neighbours) & known[:-1] & known[1:] & (word[:-1] == word[1:])
        group = np.concatenate([[0], np.cumsum(~joined)])[known]
        spaces = np.zeros(len(words), np.int64)
        word, symbol = word[known], symbol[known]
        while len(symbol):
            group = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
            rank, merged = self._pair_ranks(symbol[:-1], symbol[1:])
            rank = np.append(np.where(group[1:] == group[:-1], rank, _NEVER), _NEVER)
            best = np.minimum.reduceat(rank, np.flatnonzero(np.diff(group, prepend=-1)))[group]
            done = best == _NEVER
            counts += np.bincount(word[done & (symbol != self._space)], minlength=len(words))
            spaces += np.bincount(word[done & (symbol == self._space)], minlength=len(words))
            take = self._without_overlap(np.flatnonzero((rank == best) & ~done), symbol, group, merged, rank)
            symbol[take] = merged[take]
            done[take + 1] = True  # the right half is gone
            word, symbol, group = word[~done], symbol[~done], group[~done]
        period = len(self._rest_of_run)
        return counts + spaces // period + self._rest_of_run[spaces % period]

    def _without_overlap(self, at, symbol, group, merged, rank) -> np.ndarray:
        """Of the best pairs of each sequence those that merging one by one, from the left, would take next."""
        if not len(at):
            return at
        begins = np.diff(at, prepend=-2) != 1
        at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
        # If a merged pair makes a better one with a neighbour, that one comes before the sequence's others.
        new, last = merged[at], len(symbol) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        left = np.where(np.diff(at, prepend=-3) == 2, merged[np.maximum(at - 2, 0)], symbol[before])
        better = (self._pair_ranks(left, new)[0] < rank[at]) & (group[before] == group[at]) & (at > 0)
        better |= (self._pair_ranks(new, symbol[after])[0] < rank[at]) & (group[after] == group[at]) & (at + 2 <= last)
        first = np.diff(group[at], prepend=-1) != 0
        return at[first | ~np.isin(group[at], group[at[better]])]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [_WORDS.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts]
        if len(self._counts) > _REMEMBERED:
            self._counts.clear()
        new = list(set().union(*split) - self._counts.keys())
        if new:
            self._counts.update(zip(new, self.count_words([w.replace(" ", _SPACE) for w in new]).tolist()))
        return [sum(map(self._counts.__getitem__, words)) for words in split]


def piece_count(text: Column, model: str) -> Column:
    """Number of tokens of each text (NULL: 0) under the SentencePiece model in the file ``model``.

    Without begin, end or other added tokens; the strings of special tokens
    are ordinary text. The file is read here and sent to the executors.
    """
    with open(model, "rb") as file:
        content = file.read()

    @F.arrow_udf("long")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(content)
        for texts in batches:
            counts = [n for _, piece in pieces(texts) for n in counter.count([t or "" for t in piece.to_pylist()])]
            yield pa.array(counts, pa.int64())

    return scan(text)
