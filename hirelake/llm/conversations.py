"""A trie of shared conversation beginnings, and totals of its subtrees.

Conversations that begin with the same turns share nodes.  What a subtree
holds is summed by parallel tree contraction, so neither deep conversations nor
nodes with very many children need a task or a round each:

- rake: all leaves are added to their parents and removed;
- compress: in chains of nodes with one child, about every third is taken out
  and its child tied to its parent, which takes over its own values.

The two alternate, each a join over the nodes that are left, until the root
alone remains.  Then the nodes taken out return in reverse order: a node's total
is its own value and its child's total."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.storage import map_batches, stored

WORD = r"[^\x20\x09-\x0D]+"


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over the node and all below it.

    ``nodes`` has the columns ``node`` and ``parent``, long (null: a root; there
    may be several), and the long columns ``values``, without nulls."""
    live = stored(nodes.select("node", "parent", *values), "live_nodes")
    done: list[DataFrame] = []  # totals of raked nodes, in the order of rounds
    out: list[DataFrame] = []  # nodes taken out of chains in the same round
    while not live.isEmpty():
        known = live.join(_children(live), "node", "left")
        raked = stored(known.where("children is null").select("node", "parent", *values), "raked_leaves")
        done.append(raked.select("node", *values))
        gained = raked.where("parent is not null").groupBy(F.col("parent").alias("node"))
        gained = gained.agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        added = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        live = stored(
            known.where("children is not null").join(gained, "node", "left").select("node", "parent", *added), "live_nodes"
        )

        known = live.join(_children(live), "node", "left")
        order = lambda node: F.xxhash64(F.lit(len(done)), node)
        lower = (order("node") < order("child")) & (order("node") < order("parent"))
        taken = stored(
            known.where((F.col("children") == 1) & F.col("parent").isNotNull() & lower)
            .select("node", "parent", "child", *values),
            "chain_nodes",
        )
        out.append(taken.select("node", "child", *values))
        if taken.isEmpty():
            continue
        # A taken node's parent and child both stay: it gives its values to one and its parent to the other.
        tied = taken.select(F.col("child").alias("node"), F.col("parent").alias("new_parent"))
        gained = taken.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        live = stored(
            live.join(taken.select("node"), "node", "left_anti").join(tied, "node", "left").join(gained, "node", "left")
            .select("node", F.coalesce("new_parent", "parent").alias("parent"), *added),
            "live_nodes",
        )

    totals = live.select("node", *values)
    for raked, taken in zip(reversed(done), reversed(out)):
        below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        if not taken.isEmpty():
            back = taken.join(below, "child").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
            totals = stored(totals.unionByName(back), "subtree_totals")
        totals = totals.unionByName(raked)
    return totals


def _children(live: DataFrame) -> DataFrame:
    """``node, children, child``: how many children a node has, and one of them."""
    return live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.min("node").alias("child")
    )


def _running(rows: DataFrame, result: str, total: Column, carried: Column) -> DataFrame:
    """Add ``result``, an aggregate ``total`` over the rows of ``conv_id`` up to
    this one, in order of ``block`` and then ``place``.

    Each block is summed on its own, and ``carried`` joins it to the blocks
    before.  So a very long conversation is spread over many tasks."""
    here = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(total.alias("of_block"))
    earlier = blocks.select("conv_id", "block", carried.over(before).alias("earlier"))
    return rows.withColumn(result, total.over(here)).join(earlier, ["conv_id", "block"])


def numbered_turns(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """``conv_id, block, place, content, words, number``: the turns of each
    conversation, numbered from 1 in order of ``turn``, null first.

    ``content`` stands for role and text, which aren't carried on.  Turns with
    equal numbers are ordered by their content."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.md5(F.concat_ws(":", F.char_length(role), role, text).cast("binary")).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("content")]
    count = partitions or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(
        rows.repartitionByRange(count, "conv_id", *order).withColumn("block", F.spark_partition_id()), "turn_blocks"
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order))
    placed = blocks.withColumn("place", place)
    counted = _running(placed, "number", F.count("*"), F.sum("of_block"))
    return counted.select("conv_id", "block", "place", "content", "words",
                          (F.col("number") + F.coalesce("earlier", F.lit(0))).alias("number"))


def _hashes_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for each node of ``ends(node, conv_id)``.

    Ids stream past in order, so a node at which very many conversations end
    takes no more memory than others."""

    def run(batches):
        current, digest = None, None
        for batch in batches:
            nodes, found = [], []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == current:
                    digest.update(b",%d" % conv)
                    continue
                if current is not None:
                    nodes.append(current)
                    found.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], names=names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=names)

    names = ["node", "ends_sha256"]
    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return map_batches(ordered, run, "node bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie over ``turns``, numbered turns of conversations with integer ids.

    One row for each different sequence of first turns, and one for the empty
    sequence, the root: ``conv_id`` (the smallest member, a member being a
    conversation that begins so), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words not
    stored again, as members share them, in the subtree) and ``ends_sha256`` (of
    the ids of conversations that end here, in order and joined by commas).

    A conversation without turns has a row with a null ``number`` and is a member
    of the root alone.  No conversations give an empty result."""
    value = [F.xxhash64("number", "content", F.lit(lane)) for lane in (1, 2)]
    rows = turns.where("number is not null").select(
        "conv_id", "block", "place", "number", "words", *(v.alias(f"own{i}") for i, v in enumerate(value))
    )
    # A sequence's key is the exclusive or of its placed turns, so the key without the last turn is its parent's.
    for lane in (0, 1):
        rows = _running(rows, f"key{lane}", F.bit_xor(f"own{lane}"), F.bit_xor("of_block")).withColumn(
            f"key{lane}", F.col(f"key{lane}").bitwiseXOR(F.coalesce("earlier", F.lit(0)))
        ).drop("earlier")
    rows = stored(rows.select(
        "conv_id", F.col("number").alias("depth"), "words", "key0", "key1",
        *(F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"up{i}") for i in (0, 1)),
    ), "keyed_turns")

    key = ["depth", "key0", "key1"]
    lengths = turns.groupBy("conv_id").agg(F.max("number").alias("length"))
    convs = stored(lengths, "conversation_lengths")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("key0"), F.lit(0).cast("long").alias("key1"),
        "conv_id", "n_convs", *(F.lit(None).cast("long").alias(c) for c in ("up0", "up1")), F.lit(0).cast("long").alias("words"),
    )
    found = rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("up0", "up1", "words")),
    )
    nodes = stored(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie_nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                         (F.col("depth") + 1).alias("depth"), F.col("key0").alias("up0"), F.col("key1").alias("up1"))
    nodes = nodes.join(above, ["depth", "up0", "up1"], "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        nodes.join(children, "node", "left").select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "key0", "key1",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "trie",
    )
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])

    last = rows.join(convs, "conv_id").where("depth = length").select("conv_id", *key)
    bare = convs.where("length is null").select("conv_id", *(F.lit(0).cast("long").alias(k) for k in key))
    ends = last.unionByName(bare).join(nodes.select("node", *key), key)
    return (
        nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(_hashes_of_ends(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
