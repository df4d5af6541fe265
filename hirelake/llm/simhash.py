"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits.  Two texts are linked if their fingerprints
differ in at most ``max_bits`` bits; groups are what links connect.

Fingerprints that close agree on at least three of six bit blocks, so they meet
under one of twenty keys.  Where they meet, a table of their Hamming distances
to reference fingerprints discards pairs: by the triangle inequality, two
fingerprints whose distances to any pivot differ by more than ``max_bits`` are
too far apart.  Survivors are compared bit by bit.  Each key gives a spanning
forest of its links, never all its pairs, and large keys are cut into tiles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.storage import map_batches, slices, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
TILE_ROWS = 512
SHORT_RUN = 12


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of its shingles'
    hashes have it.  ASCII letters are lower-cased; words end at ASCII white
    space.  A text of fewer words is one shingle; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, a long with the 64 bits
    (a null text has no words).  The other columns stay."""
    names = df.columns
    at = names.index(text)

    def run(batches):
        for batch in slices(batches, 2000):
            texts = batch.column(at).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], dtype=np.uint64)
            rest = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(prints.view(np.int64))], names=[*(n for n in names if n != text), "fingerprint"]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != text)
    return map_batches(df, run, f"{kept}, fingerprint bigint")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of which two fingerprints must agree on at least one if they
    differ in ``max_bits`` bits or fewer."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _forest(prints: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Spanning links of one large run: each fingerprint is compared only with
    those that no link has reached yet."""
    left, right = [], []
    rest, frontier = np.arange(len(prints)), []
    while len(rest) or frontier:
        if not frontier:
            frontier, rest = [int(rest[0])], rest[1:]
        i = frontier.pop()
        near = rest[np.abs(table[rest] - table[i]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= max_bits]
        if len(near):
            left += [i] * len(near)
            right += near.tolist()
            frontier += near.tolist()
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return left, right


def _links(prints: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within runs of fingerprints that share a key."""
    row_length = np.repeat(lengths, lengths)
    row_end = np.repeat(starts + lengths, lengths)
    table = np.zeros((len(prints), len(PIVOTS)), dtype=np.int16)
    shared = np.flatnonzero(row_length > 1)
    table[shared] = np.bitwise_count(prints[shared, None] ^ PIVOTS)
    left, right = [], []
    short = np.flatnonzero((row_length > 1) & (row_length <= SHORT_RUN))
    for step in range(1, SHORT_RUN):
        a = short[short + step < row_end[short]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        left.append(a)
        right.append(a + step)
    for start, length in zip(starts[lengths > SHORT_RUN].tolist(), lengths[lengths > SHORT_RUN].tolist()):
        a, b = _forest(prints[start : start + length], table[start : start + length], max_bits)
        left.append(np.array(a, dtype=np.int64) + start)
        right.append(np.array(b, dtype=np.int64) + start)
    ends = [prints[np.concatenate(x).astype(np.int64)].view(np.int64) for x in (left, right)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = 6) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints of the table
    ``prints(fingerprint)`` that connect all that lie within ``max_bits``."""
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(block_masks(max_bits, blocks))))
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.mask", "k.key")
    large = stored(
        keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > TILE_ROWS)
        .select("mask", "key", F.ceil(F.col("n") / TILE_ROWS).alias("cuts")),
        "large_keys",
    )
    # A large key's rows fall into cuts; each pair of cuts meets in one tile.
    cut = F.pmod(F.xxhash64("fingerprint"), F.coalesce("cuts", F.lit(1)))
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), F.coalesce("cuts", F.lit(1)) - 1),
        lambda other: F.least(other, F.col("cut")) * 1_000_000 + F.greatest(other, F.col("cut")),
    )
    tiled = (
        keyed.join(large, ["mask", "key"], "left").withColumn("cut", cut)
        .select("mask", "key", F.explode(tiles).alias("tile"), "fingerprint")
        .repartition("mask", "key", "tile").sortWithinPartitions("mask", "key", "tile")
    )

    def run(batches):
        rest: list[np.ndarray] | None = None
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            rows = [np.concatenate(x) for x in zip(rest, rows)] if rest else rows
            new = np.any([x[1:] != x[:-1] for x in rows[:3]], axis=0)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            last = int(starts[-1])  # this run may go on in the next batch
            rest = [x[last:] for x in rows]
            if last:
                yield _links(rows[3][:last].view(np.uint64), starts[:-1], np.diff(starts), max_bits)
        if rest and len(rest[3]):
            yield _links(rest[3].view(np.uint64), np.array([0]), np.array([len(rest[3])]), max_bits)

    return map_batches(tiled, run, "a bigint, b bigint")


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fingerprint, root)`` for each distinct fingerprint of ``prints``."""
    nodes = stored(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    roots = connected_components(linked_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    return nodes.join(roots, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in the row's group, for every row of ``df``.

    Null and empty texts have fingerprint zero and group with each other.
    Repeated rows each keep a row.  A null id never names a group unless the
    group has no other id.  Other columns are not read."""
    rows = stored(
        with_fingerprints(df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words),
        "simhash",
    )
    groups = stored(fingerprint_groups(rows, max_bits), "fingerprint_groups")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = stored(
        firsts.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("component_id")), "group_names"
    )
    named = stored(groups.join(named, "root").select("fingerprint", "component_id"), "named_fingerprints")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    df: DataFrame, id_column: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``df``, one of each group of near duplicates: the smallest
    id's (null ids last), ties to the smaller hash of the whole row.

    All columns stay as they are, whatever their names."""
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    keys = df.select(F.col(id_column).alias("id"), row_hash.alias("row_hash"), F.col(text).alias("text"))
    rows = stored(with_fingerprints(keys, "text", shingle_words), "simhash")
    groups = stored(fingerprint_groups(rows, max_bits), "fingerprint_groups")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_hash")
    firsts = rows.groupBy("fingerprint", "id", "row_hash").agg(F.count("*").alias("n"))
    firsts = stored(firsts.groupBy("fingerprint").agg(F.min(F.struct(order.alias("order"), "n")).alias("first")), "firsts")
    kept = stored(
        firsts.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
        .select(F.col("first.order.row_hash").alias("kept_hash"), F.col("first.n").alias("copies")),
        "kept_rows",
    )
    # As many keys as texts: never a table to broadcast, so the texts are shuffled once at every size.
    once = df.join(kept.where("copies = 1").hint("merge"), row_hash == F.col("kept_hash"), "left_semi")
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return once
    # Rows equal in every column can't be told apart: one of them stays.
    return once.unionByName(df.join(repeated, row_hash == F.col("kept_hash"), "left_semi").dropDuplicates())
