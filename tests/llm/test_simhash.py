"""SimHash groups against a brute-force version over small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hirelake.llm import simhash
from hirelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id long, root int"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    return sorted((str(rows[i][0]), f"{prints[i]:016x}", str(names[group[i]])) for i in range(len(rows)))


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    rows, number = [], 0
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 60, 400]))]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            rows.append((1000 - number, " ".join(copy).upper() if number % 5 == 0 else " ".join(copy)))
            number += 1
    rows += [(1, None), (2, ""), (3, "   "), (4, "one"), (5, "One"), (None, "no id"), (7, "same"), (7, "same")]
    rows.append((8, "long " * 70_000))
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    got = simhash.near_duplicate_groups(df).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == plain_groups(rows)


def test_one_row_of_each_group_stays(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    expected = sorted({g for _, _, g in plain_groups(rows)})
    assert sorted(str(r.doc_id) for r in kept.collect()) == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(df).count() == 0
    assert simhash.keep_one_per_group(df).count() == 0


def test_large_key_is_linked_across_tiles(spark):
    """A dense ball of fingerprints, larger than several tiles."""
    rng = np.random.default_rng(3)
    flips = {int(sum(1 << int(b) for b in rng.choice(24, 3, replace=False))) for _ in range(6000)}
    far = int(0xFFFF << 40)
    df = spark.createDataFrame([(x,) for x in flips | {far}], "fingerprint long")
    groups = simhash.fingerprint_groups(df)
    assert groups.groupBy("root").count().count() == 2
    links = simhash.linked_fingerprints(df)
    assert links.count() < 20 * 21 * len(flips)


def test_components_of_a_long_chain(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(-5, -9), (7, 7), (None, 4)], "a long, b long"))
    roots = connected_components(links)
    assert roots.count() == 3003
    assert sorted(r["count"] for r in roots.groupBy("root").count().collect()) == [2, 3001]
