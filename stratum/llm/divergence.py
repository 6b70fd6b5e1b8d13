"""Source divergence audit: how far the vocabulary of each source lies from the others of its language.

A group is the documents of one language and source. Its terms' shares are
compared with those of every other source of the language by triangular
discrimination, the sum of (p - q)² / (p + q), and with the language as a whole
to name the terms it uses most beyond the rest. All of it is whole-number
arithmetic, so results don't depend on the order of additions.

The comparisons of all pairs of groups over all terms form a cube. It is cut
into cells of a block of groups, another block of groups and a block of terms.
A task holds one cell at a time, from copies of the slices that it needs, and
the cells' partial sums are added up along the terms. So neither a large source
nor a large vocabulary, nor many sources, come together in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import written

#: A term counts if so many documents of the language have it.
MIN_DOCUMENTS = 10
#: Terms reported for each group.
TOP_TERMS = 10
# Shares are counted in parts of a billion, the product of these, rounded down, and one more.
_DIGITS = (31_250, 32_000)
GROUPS_PER_BLOCK = 64
TERMS_PER_BLOCK = 4096

# Letters of ASCII, lower-cased before, and all bytes of characters beyond ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
# A long text is read in parts that end where a term ends.
_PART = re.compile(rb"(?s).{1,1048576}[a-z\x80-\xff]*")
#: Different terms a task counts before it hands them on.
_TERMS_HELD = 500_000
_GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """For each language, source and term: ``n`` occurrences, in ``docs`` documents.

    Tasks count the terms they read, so few rows would merge before the shuffle.
    It deals by language and term, which also brings a term's sources together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                columns = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                columns += [pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column for column in batch.columns)):
                n, docs = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, terms = len(n), set()
                for part in _PART.findall(text.as_py().encode().lower()):
                    words = _TERM.findall(part)
                    n.update(words)
                    terms.update(words)
                docs.update(terms)
                held += len(n) - before
                if held >= _TERMS_HELD:
                    yield from counted()
                    held = 0
        yield from counted()

    counts = docs.select(*_GROUP, "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.repartition("lang", "term").groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term that occurs ``n`` times, as if each term occurred twice more.

    Long division, a few digits at a time, stays within 64 bits for totals up to
    10^14, and is much faster than decimals.
    """
    left, whole = n + 2, total + 2 * terms
    share = _div(left, whole)
    for digits in _DIGITS:
        left = left % whole * digits
        share = share * digits + _div(left, whole)
    return 1 + share


def _discrimination(p, q):
    """(p - q)² / (p + q), rounded down."""
    return _div((p - q) * (p - q), p + q)


def _compare(cell: pa.Table) -> pa.Table:
    """Partial sums for the pairs of groups of one cell; rows without a term name its groups."""
    named = cell["term"].is_null().to_numpy()
    groups, shares = cell.filter(pa.array(named)), cell.filter(pa.array(~named))
    sources = groups["source"].to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    terms = shares["term"].combine_chunks().dictionary_encode()
    # A column for each term that any of the groups has, and one for all the others.
    p = np.repeat(groups["share"].to_numpy()[:, None], len(terms.dictionary) + 1, axis=1)
    p[[place[s] for s in shares["source"].to_pylist()], terms.indices.to_numpy()] = shares["share"].to_numpy()
    times = np.append(np.ones(len(terms.dictionary), np.int64), groups["terms"][0].as_py() - len(terms.dictionary))
    block, within = groups["block"].to_numpy(), cell["i"][0] == cell["j"][0]
    found: list[tuple[str, str, int]] = []
    for a, source in enumerate(sources):
        if not within and block[a] != cell["i"][0].as_py():
            continue
        others = np.arange(a + 1, len(sources)) if within else np.flatnonzero(block != block[a])
        values = ((p[others] - p[a]) ** 2 // (p[others] + p[a])) @ times
        found += [(source, sources[b], int(v)) for b, v in zip(others, values)]
    first, second, values = zip(*found) if found else ([], [], [])
    return pa.table(
        {
            "lang": pa.array([cell["lang"][0].as_py()] * len(found), pa.string()),
            "source": pa.array(first, pa.string()),
            "item": pa.array(second, pa.string()),
            "value": pa.array(values, pa.int64()),
        }
    )


def _blocks(n: int, size: int) -> int:
    return max(1, -(-n // size))


def source_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    groups_per_block: int = GROUPS_PER_BLOCK,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Ranked divergences of each (lang, source) group of ``docs``, which has ``text``, ``lang`` and ``source``.

    Rows of part ``pair`` compare the group with each other source of its
    language, over all terms of the language; rows of part ``term`` name the
    terms that it uses more than its language does. ``value`` is in parts of a
    billion; of equal values the item that comes first in UTF-8 ranks first.
    A NULL text, language or source counts as empty. A group without terms is
    compared like any other; a language without terms has only zeros. An empty
    table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    sources = Window.partitionBy("lang", "term").orderBy("source")
    over_all = lambda c: F.sum(c).over(sources.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    kept = term_counts(docs).select(
        *_GROUP, "term", "n", over_all("docs").alias("lang_docs"), over_all("n").alias("lang_n"), (F.row_number().over(sources) == 1).alias("first")
    )
    kept = written(kept.where(F.col("lang_docs") >= min_documents).drop("lang_docs"), "terms")
    vocabulary = kept.where("first")  # one row for each term of a language

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left").fillna(0)
    groups = written(groups, "groups")
    most_terms = langs.agg(F.max("v")).first()[0] or 0
    most_groups = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0

    # Part "pair": the cube.
    term_blocks, group_blocks = _blocks(most_terms, terms_per_block), _blocks(most_groups, groups_per_block)
    term_block = F.pmod(F.xxhash64("term"), F.lit(term_blocks)).alias("t")
    sizes = vocabulary.groupBy("lang", term_block).agg(F.count("*").alias("terms"))
    named = groups.join(sizes, "lang", "left").select(
        *_GROUP, F.coalesce("t", F.lit(0)).alias("t"), F.lit(None).cast("string").alias("term"),
        F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"), F.greatest("v", F.lit(1)))).otherwise(1).alias("share"),
        F.coalesce("terms", F.lit(0)).alias("terms"),
    )
    shares = kept.join(groups.drop("lang_total"), _GROUP)
    share = _share(F.col("n"), F.col("total"), F.col("v")).alias("share")
    slices = shares.select(*_GROUP, term_block, "term", share, F.lit(0).cast("long").alias("terms")).unionByName(named)
    block, other = F.pmod(F.xxhash64("source"), F.lit(group_blocks)), F.sequence(F.lit(0).cast("long"), F.lit(group_blocks - 1).cast("long"))
    copies = slices.select("*", block.alias("block"), F.explode(other).alias("other"))
    cells = copies.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    partial = cells.groupBy("lang", "i", "j", "t").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", "value", both.alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    # Part "term".
    p, q = _share(F.col("n"), F.col("total"), F.col("v")), _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    used = kept.join(groups, _GROUP).select(*_GROUP, "term", p.alias("p"), q.alias("q")).where("p > q")
    terms = used.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _discrimination(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(best)
