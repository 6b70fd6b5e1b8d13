"""SimHash near duplicates against plain loops over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.simhash import covering_masks, fingerprint, near_duplicates, one_of_each, simhash


def classes(nodes, linked):
    """The least node reachable from each node, by repeated relaxation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_every_close_pair_meets_under_a_mask():
    rng = random.Random(1)
    for distance in range(1, 7):
        for held in (0, 0x0F0F_00FF_1234_FFFF, (1 << 64) - 1 - 0b1111111 * 8):
            masks = covering_masks(distance, held)
            assert len(masks) == 2 ** (distance + 1) - 1
            free = [i for i in range(64) if not held >> i & 1]
            assert all(m % (1 << 64) & held == held and m % (1 << 64) != held for m in masks)
            for _ in range(300):
                differing = sum(1 << i for i in rng.sample(free, distance))
                assert any(not m & differing for m in masks)


def test_fingerprint_follows_its_definition(spark):
    texts = ["A b\tC d  a b c d", "é É x", "one", "two words", "", None, " \n", "a b c " * 30000]
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if n else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text) % (1 << 64) == want
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprint(F.col("t"))).collect()
    assert [r[0] for r in rows] == [simhash(t) for t in texts]


def test_components_equal_plain_search(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(40)]
    edges += [(500, 600 + i) for i in range(30)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    both = set(edges) | {(b, a) for a, b in edges}
    nodes = sorted({n for a, b in edges if a != b for n in (a, b)})
    assert got == classes(nodes, lambda a, b: (a, b) in both)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    prints = [0, -1, 1 << 62]
    for _ in range(25):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            prints.append((p := p ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))})))
    signed = [(p & (1 << 64) - 1) - (1 << 64) * (p >> 63 & 1) for p in prints]
    docs = [(i * 7 % 1000, p) for i, p in enumerate(signed)] + [(3, 0), (3, 0), (None, 0), (None, 123456789)]
    frame = spark.createDataFrame([(*d, "kept", 1, "a") for d in docs], "id long, fingerprint long, component string, row int, print string")
    for distance, bucket in ((0, 64), (1, 2), (3, 8), (4, 64), (5, 64), (6, 64), (2, 64)):
        close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance
        least = classes(sorted({p for _, p in docs}), close)
        want = {}
        for i, p in docs:
            if i is not None:
                want[least[p]] = min(i, want.get(least[p], i))
        out = near_duplicates(frame, "id", distance, bucket).collect()
        assert {r.print for r in out} == {"a"}
        assert sorted((str(r.id), r.fingerprint, r.component_id or -1) for r in out) == sorted(
            (str(i), p, want.get(least[p]) or -1) for i, p in docs
        )
    kept = one_of_each(near_duplicates(frame, "id"), "id").collect()
    assert sorted(r.component for r in kept) == sorted(set(least.values()))
    assert all(r.id == r.component_id for r in kept)
    assert near_duplicates(frame.limit(0), "id").collect() == []


def test_large_buckets_are_split(spark):
    rng = random.Random(3)
    ball = {sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for _ in range(400)}
    ball |= set(range(1 << 40, (1 << 40) + 300))  # these share all but nine bits
    signed = sorted(p - (1 << 64) * (p >> 63) for p in ball)
    least = classes(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    out = near_duplicates(spark.createDataFrame([(p, p) for p in signed], "id long, fingerprint long"), "id", bucket=8)
    assert {r.id: r.component_id for r in out.collect()} == least
