"""The conversation trie against a brute-force version over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from hirelake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        content = hashlib.md5(f"{len(role)}:{role}:{text}".encode()).hexdigest()
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0, content), (role, text)))
    own = {c: [t for _, t in sorted(found)] for c, found in own.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv, turns in own.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    result = []
    for node, found in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        children = sum(len(m) == len(node) + 1 for m in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        result.append((min(found), len(node), min(members[node[:-1]]) if node else None,
                       len(found), children, len(childless), saved, digest))
    return sorted(result, key=str)


def trie(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return conversations.prefix_trie(conversations.numbered_turns(df, **options))


def test_equals_brute_force(spark):
    """Made-up turns, many of them equal, with odd rows and one long conversation."""
    rng = random.Random(2)
    say = lambda: rng.choice(["yes", "no  no", "tell me\tmore", "", None, "Why?   So"])
    rows = []
    for conv in rng.sample(range(200), 110):
        for turn in range(rng.choice([1, 2, 3, 4, 8])):
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", None]), say()))
    rows += [(61, t, "user", say()) for t in range(40)] + rows[:30] + [(None, 1, "user", "lost"), (10**15, 5, "user", "far")]
    assert sorted(map(tuple, trie(spark, rows, partitions=7).collect()), key=str) == plain(rows)


def test_empty_table(spark):
    assert trie(spark, []).count() == 0


def test_totals_of_a_long_chain_with_leaves(spark):
    """Contraction takes far fewer rounds than the tree is deep."""
    chain = spark.range(400).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    leaves = spark.range(400).select((F.col("id") + 1000).alias("node"), F.lit(7).cast("long").alias("parent"))
    nodes = chain.union(leaves).withColumn("value", F.lit(1).cast("long"))
    got = {r.node: r.value for r in conversations.subtree_totals(nodes, ["value"]).collect()}
    assert len(got) == 800 and all(got[i] == 400 - i + 400 * (i <= 7) for i in range(400)) and got[1200] == 1
