"""Find benchmark passages in training documents by winnowed fingerprints.

Of every window of words, winnowing keeps the least hash of its shorter word
runs. Two texts that share a whole window therefore share a kept fingerprint,
whatever surrounds it, though only a fraction of all hashes is kept. The
benchmark's fingerprints select the places worth a look; there the hit is
extended to whole windows, which are joined with the benchmark's windows by
their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import packed, unpacked, written
from stratum.llm.words import ALPHANUMERIC, Words, find_words, gram_hashes, pieces, runs_inside, word_hashes

#: Words that must agree in a row; an item with fewer words must agree as a whole.
WINDOW = 10
#: Words of a fingerprint.
GRAM = 5
#: Bits of the filter over the benchmark's fingerprints: 8 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 26

_WINDOWS = "array<struct<start int, length int, text string>>"


def _sliding(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    out = values[: len(values) - n + 1].copy()
    for i in range(1, n):
        pick(out, values[i : len(values) - n + 1 + i], out=out)
    return out


def winnow(hashes: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (of first words) and hashes of the word runs that winnowing keeps.

    Every ``window`` words of one text hold at least one kept run of ``gram``
    words, and which one depends on these words alone. Of equal least hashes
    all are kept.
    """
    grams, span = gram_hashes(hashes, gram), window - gram + 1
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = np.where(runs_inside(first, window), _sliding(grams, span, np.minimum), np.uint64(0))
    margin = np.zeros(span - 1, np.uint64)
    kept = np.flatnonzero(_sliding(np.concatenate([margin, least, margin]), span, np.maximum) == grams)
    return kept, grams[kept]


def _window_text(words: Words, start: int, length: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(start, start + length))


def _as_lists(rows: int, found: list[tuple[int, int, int, bytes]], first: np.ndarray) -> pa.Array:
    """One list of windows per row; ``found`` holds (row, start, length, text) by row."""
    at = np.searchsorted(np.array([f[0] for f in found], np.int64), np.arange(rows + 1))
    fields = [
        pa.array([f[1] - first[f[0]] for f in found], pa.int32()),
        pa.array([f[2] for f in found], pa.int32()),
        pa.array([f[3].decode("utf-8", "replace") for f in found], pa.string()),
    ]
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "text"]))


def item_windows(text: Column, window: int = WINDOW, gram: int = GRAM) -> Column:
    """The windows of a benchmark text, and its fingerprints."""

    @F.arrow_udf(f"struct<windows {_WINDOWS}, fingerprints array<long>>")
    def scan(texts: pa.Array) -> pa.Array:
        windows, prints = [], []
        for i in range(len(texts)):
            words = find_words(texts.slice(i, 1), ALPHANUMERIC)
            n = min(window, len(words.start))
            starts = range(len(words.start) - n + 1) if n else ()
            windows.append([{"start": s, "length": n, "text": _window_text(words, s, n).decode()} for s in starts])
            prints.append(winnow(word_hashes(words), words.first, n, min(gram, n))[1].view(np.int64) if n else [])
        window_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("text", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(windows, window_type), pa.array(prints, pa.list_(pa.int64()))], ["windows", "fingerprints"]
        )

    return scan(text)


def _filter(items: DataFrame) -> np.ndarray:
    """A bit set of the benchmark's fingerprints, as 64-bit words."""
    slot = F.expr(f"fingerprint & {FILTER_BITS - 1}")
    rows = (
        items.select(F.explode("scan.fingerprints").alias("fingerprint"))
        .select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(fingerprint & 63 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _document_windows(text: Column, bits, lengths: list[int], gram: int) -> Column:
    """Number of words of each text, and its windows that hold a fingerprint of the benchmark."""

    def near(words: Words, hashes: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
        size = min(gram, length)
        at, prints = winnow(hashes, words.first, length, size)
        slot = prints & np.uint64(FILTER_BITS - 1)
        at = at[(known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
        starts = np.unique((at[:, None] - np.arange(length - size + 1)).ravel())
        inside = runs_inside(words.first, length)
        starts = starts[(starts >= 0) & (starts < len(inside))]
        return starts[inside[starts]]

    @F.arrow_udf(f"struct<n_words long, windows {_WINDOWS}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = bits.value
        for texts in batches:
            parts = []
            for _, piece in pieces(texts):
                words = find_words(piece, ALPHANUMERIC)
                hashes, found = word_hashes(words), []
                for length in lengths:
                    starts = near(words, hashes, known, length)
                    rows = np.searchsorted(words.first, starts, "right") - 1
                    found += [(r, s, length, _window_text(words, s, length)) for r, s in zip(rows, starts)]
                lists = _as_lists(len(piece), sorted(found, key=lambda f: f[0]), words.first)
                parts.append(pa.StructArray.from_arrays([pa.array(np.diff(words.first)), lists], ["n_words", "windows"]))
            if parts:
                yield pa.concat_arrays(parts)
            else:
                yield pa.nulls(0, pa.struct([("n_words", pa.int64())]))

    return scan(text)


def find_benchmark(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    gram: int = GRAM,
    keep_text: bool = True,
) -> DataFrame:
    """Count the words of each document that lie in a window it shares with an item.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    compared without regard to the case of A-Z. A window is ``window``
    neighbouring words of an item, or the whole of a shorter item.

    All rows of ``docs`` stay, repeated rows too, and all columns, but for the
    text if ``keep_text`` is false. Added, in place
    of columns of these names: ``row`` (a number of its own for each row),
    ``n_words``, ``n_hit`` (words in shared windows), ``n_items`` and ``items``
    (the distinct non-NULL ids, as sorted text, of the items those windows
    come from). A NULL or empty text has no words; with no items nothing is hit.
    """
    own = ["row", "n_words", "n_hit", "n_items", "items"]
    known = written(
        items.select(F.col(item_id).cast("string").alias("item"), item_windows(F.col(text), window, gram).alias("scan")),
        "benchmark-windows",
    )
    # At most `window` different lengths.
    lengths = [r[0] for r in known.select(F.explode("scan.windows.length")).distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_filter(known))
    columns = [c for c in docs.columns if c not in own and (keep_text or c != text)]
    scanned = written(
        docs.select(
            packed(docs, columns).alias("_doc"),
            F.monotonically_increasing_id().alias("row"),
            _document_windows(docs[text], bits, sorted(lengths), gram).alias("_scan"),
        ),
        "document-windows",
    )
    hits = scanned.select("row", F.explode("_scan.windows").alias("w")).select("row", "w.start", "w.length", "w.text")
    of_items = known.select("item", F.explode("scan.windows.text").alias("text")).distinct()
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, acc.upto))).alias("n"),
            F.greatest(acc.upto, s.end).alias("upto"),
        ),
        lambda acc: acc.n.cast("long"),
    )
    found = (
        hits.join(of_items, "text")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
        .select("row", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")
    )
    return scanned.join(found, "row", "left").select(
        *unpacked("_doc", columns),
        scanned["row"],
        F.col("_scan.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
