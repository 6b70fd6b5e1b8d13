"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each table of the covering scheme compares fingerprints under one bit mask. The
masks are built so that for any two fingerprints within the radius some mask
leaves out every differing bit: the pair then meets in that table, always.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.storage import written

BITS = 64
SHINGLE = 3
DISTANCE = 2
#: Fingerprints of one bucket that are compared with each other; larger buckets are split.
BUCKET = 64

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text; 0 for one without words.

    A bit is set if it is set in over half of the XXH64 hashes of the text's
    word shingles, repeats included. Words are divided by ASCII white space,
    with A-Z lowered; fewer words than a shingle has make one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    set_in = np.zeros(BITS, np.int64)
    while hashes := [xxhash.xxh64_intdigest(s, _SEED) for s in islice(shingles, _SHINGLES_AT_ONCE)]:
        held = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(held, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * set_in > len(words) - size + 1
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """``simhash`` of a text column, as a long."""

    @F.arrow_udf("long")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())

    return scan(text)


def covering_masks(distance: int = DISTANCE, held: int = 0) -> list[int]:
    """Signed masks such that any two values differing in ``distance`` bits or fewer agree under one.

    The values agree in the bits of ``held`` already, which all masks contain.
    Each other bit gets a non-zero vector of distance + 1 binary digits, and
    each non-zero vector v a mask: the bits whose vectors have an odd product
    with v. The vectors of ``distance`` bits leave a v that has an even product
    with them all, so the mask of v holds none of these bits. Vectors with few
    digits set come first, so that distance + 1 bits suffice for no mask to be
    empty.
    """
    vectors = sorted(range(1, 1 << distance + 1), key=int.bit_count)
    free = [i for i in range(BITS) if not held >> i & 1]
    given = [(1 << bit, vectors[i % len(vectors)]) for i, bit in enumerate(free)]
    masks = [held % (1 << BITS) | sum(bit for bit, vector in given if (v & vector).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _links(prints: DataFrame, distance: int, bucket: int) -> DataFrame:
    """All pairs of the distinct fingerprints ``print`` that differ in ``distance`` bits or fewer.

    Those that agree under a mask are a bucket of its table. Up to ``bucket`` of
    them are compared with each other. A larger bucket is split by further
    tables, whose masks cover the bits that its members may still differ in.
    Each split settles about half of these bits, and n bits leave room for 2^n
    fingerprints, so a few splits make any bucket small.
    """
    spark = prints.sparkSession
    members, masks, found = prints.select("print", F.lit(0).cast("long").alias("held")), [0], []
    while masks:
        tables = spark.createDataFrame([(h, m) for h in masks for m in covering_masks(distance, h)], "held long, mask long")
        members = members.join(F.broadcast(tables), "held").select("print", F.col("mask").alias("held"))
        if found:  # two buckets may hold the same fingerprints, and be split into the same ones
            members = members.distinct()
        members = members.withColumn("value", F.expr("print & held"))
        sizes = members.groupBy("held", "value").agg(F.count("*").alias("size")).where("size > 1")
        members = written(members.join(sizes, ["held", "value"]), "buckets")
        small = members.where(F.col("size") <= bucket).groupBy("held", "value").agg(F.collect_list("print").alias("prints"))
        near = f"filter(prints, b -> b < a and bit_count(a ^ b) <= {distance})"
        found.append(small.select(F.expr(f"inline(flatten(transform(prints, a -> transform({near}, b -> struct(a, b)))))")).toDF("a", "b"))
        members = members.where(F.col("size") > bucket)
        masks = [r.held for r in members.select("held").distinct().collect()]
    return reduce(DataFrame.unionByName, found)


def near_duplicates(docs: DataFrame, id_column: str, distance: int = DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """Add ``component_id``: the least id among all documents reachable over similar fingerprints.

    ``docs`` has a long column ``fingerprint``; documents are similar if
    theirs differ in ``distance`` bits or fewer. There are 2^(distance + 1) - 1
    tables, so the work doubles with each bit. Buckets of up to ``bucket``
    different fingerprints are searched whole. All rows and columns stay. ``row`` numbers the rows and ``component`` is the component's least
    fingerprint; columns that have these names already are replaced. Where ids
    repeat, two components may have one ``component_id``; it is NULL where all
    ids are.
    """
    if not 0 <= distance <= log2(bucket):
        raise ValueError(f"distance must be between 0 and the binary logarithm of {bucket}, not {distance}")
    columns = [c for c in docs.columns if c not in ("component_id", "component", "row")]
    docs = written(docs.select(*[docs[c] for c in columns], F.monotonically_increasing_id().alias("row")), "fingerprints")
    prints = docs.groupBy(F.col("fingerprint").alias("print")).agg(F.min(docs[id_column]).alias("least_id"))
    if distance:
        prints = written(prints, "distinct-fingerprints")
        parts = connected_components(_links(prints, distance, bucket))
        prints = prints.join(parts, prints["print"] == parts["node"], "left").select(
            "print", "least_id", F.coalesce("component", "print").alias("component")
        )
        least = prints.groupBy("component").agg(F.min("least_id").alias("component_id"))
        prints = prints.join(least, "component").select("print", "component", "component_id")
    else:
        prints = prints.select("print", F.col("print").alias("component"), F.col("least_id").alias("component_id"))
    return docs.join(prints, docs["fingerprint"] == prints["print"], "left").drop(prints["print"])


def one_of_each(docs: DataFrame, id_column: str) -> DataFrame:
    """Of each component that ``near_duplicates`` found, the row with the least id."""
    first = docs.groupBy("component").agg(F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), "row")).alias("kept"))
    return docs.join(first.select(F.col("kept.row").alias("row")), "row", "left_semi")
