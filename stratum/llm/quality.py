"""Quality rules: text measures, and lines that many documents of a host share.

Navigation, notices and other boilerplate repeat over a host's documents. Their
lines are found by the share of the host's distinct documents that hold them, so
small and large hosts are judged alike; a document of which too little is left
without them is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.storage import packed, unpacked, written

#: A line in a greater share of one host's distinct documents than this is boilerplate,
MAX_SHARE = 0.1
#: unless no more than this many hold it: in so few, lines can agree by chance.
MAX_DOCUMENTS = 5
#: Fewer words than this make no document, with or without boilerplate.
MIN_WORDS = 50
#: A document needs this share of its words outside boilerplate.
MIN_SHARE_LEFT = 0.5
#: At most this percentage of the words may lie in repeated three-word windows.
MAX_PERCENT_REPEATED = 50

_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more; all occurrences count."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda acc, s: F.struct((acc.n + s + 3 - F.greatest(s, acc.upto)).alias("n"), (s + 3).alias("upto")),
            lambda acc: acc.n,
        )

    def repeated(windows: Column) -> Column:
        def by_hash(w: Column) -> Column:
            last = F.size(w) - 1
            same = lambda x, i: (
                (x.hash == w[F.greatest(i - 1, F.lit(0))].hash) & (i > 0) | (x.hash == w[F.least(i + 1, last)].hash) & (i < last)
            )
            return covered(F.array_sort(F.transform(F.filter(w, same), lambda x: x.at)))

        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(placed, by_hash))

    def of(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))
        return F.when(F.size(w) > 3, _with(hashes, repeated)).otherwise(0)

    return _with(found, of)


def _line_hash(line: Column) -> Column:
    """A hash of the line without regard to case, digits and the width of spaces; NULL for a blank line."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), _SPACE, " "), "[0-9]+", "0"))
    return F.when(plain != "", F.xxhash64(plain))


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hashes ``measure`` lists as ``shared_lines``."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(hashes, _line_hash(line)), F.lit(False)))
    return F.array_join(kept, "\n")


def measure(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    keep_text: bool = True,
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """Add each document's measures and the verdict on it.

    Added, in place of columns of these names: ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words``,
    ``shared_lines`` (hashes of the lines above both limits), ``n_shared_words``
    (words on them), ``base_failed`` and ``kept``.

    Copies of a whole text count as one document, so a page is not rejected for
    having been crawled often. All rows stay, and all columns, but for the text
    if ``keep_text`` is false. A NULL text is an empty one and
    fails; rows without a host make up a host of their own.
    """
    own = "n_words word_chars n_symbols n_dup_lines n_repeat_words shared_lines n_shared_words base_failed kept".split()
    content, host_name = F.coalesce(docs[text], F.lit("")), F.coalesce(docs[host].cast("string"), F.lit(""))
    lines = F.transform(
        F.split(content, "\n"), lambda line: F.struct(_line_hash(line).alias("line"), F.size(words(line)).alias("n"))
    )
    filled = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    columns = [c for c in docs.columns if c not in own and (keep_text or c != text)]
    measured = written(
        docs.select(
            packed(docs, columns).alias("_doc"),
            F.monotonically_increasing_id().alias("_row"),
            host_name.alias("_host"),
            F.xxhash64(content).alias("_text"),
            _with(words(content), of_words).alias("_m"),
            F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _with(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.filter(lines, lambda x: x.line.isNotNull()).alias("_lines"),
        ),
        "text-measures",
    )
    each = measured.select("_row", "_host", "_text", F.inline("_lines"))
    sizes = measured.select("_host", "_text").distinct().groupBy("_host").agg(F.count("*").alias("size"))
    common = (
        each.select("_host", "line", "_text")
        .distinct()
        .groupBy("_host", "line")
        .count()
        .where(F.col("count") > max_documents)
        .join(sizes, "_host")
        .where(F.col("count") > max_share * F.col("size"))
        .select("_host", "line")
    )
    shared = (
        each.join(common, ["_host", "line"])
        .groupBy("_row")
        .agg(F.sum("n").alias("n_shared_words"), F.collect_set("line").alias("shared_lines"))
    )
    left = F.col("n_words") - F.col("n_shared_words")
    return (
        measured.join(shared, "_row", "left")
        .select(
            *unpacked("_doc", columns),
            "_m.n_words",
            "_m.word_chars",
            "n_symbols",
            "n_dup_lines",
            "_m.n_repeat_words",
            F.coalesce("shared_lines", F.array().cast("array<long>")).alias("shared_lines"),
            F.coalesce("n_shared_words", F.lit(0)).alias("n_shared_words"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_PERCENT_REPEATED * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= MIN_SHARE_LEFT * F.col("n_words")))
    )
