"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words; a document is
contaminated where a window occurs in it word for word.  A window is a set of
placed shingles, all of which a document must hold, so it is enough to join on
one: the window's rarest shingle over all documents.  Its place in the window
and in the document then says where the window would lie.  Windows that would
not fit into the document are dropped, and the words of the rest are compared.

Documents are never shuffled with their texts.  A bit table of shingles, whose
size is bounded, picks the few places of a text that can take part in the join,
and only these travel, each with the words around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.storage import map_batches, slices, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
SLICE_BYTES = 2 << 20

# Letters and digits of ASCII, and every byte of a longer character, are part of words.
WORD_BYTES = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
LOWERED = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], dtype=np.uint8)
BYTE_VALUES = np.random.default_rng(13).integers(1, 2**64, 256, dtype=np.uint64)[LOWERED]
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
SPACED = bytes(int(LOWERED[b]) if WORD_BYTES[b] else 32 for b in range(256))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of all texts in one Arrow array, found without a loop over them.

    ``begin`` and ``end`` are byte places in ``data``, ``text`` says which text
    a word is in, ``first[i]`` to ``first[i + 1]`` are the words of text ``i``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary()).fill_null(b"")
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body, np.uint8)[edges[0] : edges[-1]] if body else np.empty(0, np.uint8)
        edges = (edges - edges[0]).astype(np.int64)
        inside = WORD_BYTES[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = edges[:-1][edges[1:] > edges[:-1]]  # words end where texts do
        opens[filled] = inside[filled]
        last = edges[1:][edges[1:] > edges[:-1]] - 1
        closes[last] = inside[last]
        self.begin, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, edges)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, letters A-Z lower-cased."""
        if not len(self.begin):
            return np.empty(0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(FACTOR, len(self.data)), out=sums[1:])
        return mixed((sums[self.end] - sums[self.begin]) * powers(INVERSE, len(self.data))[self.begin])

    def shingles(self, sizes: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, places, hashes)`` of all runs of so many words within a text."""
        one = joined = self.hashes()
        for size in range(1, max(sizes, default=0) + 1):
            if size > 1:
                joined = mixed(joined[:-1] * np.uint64(FACTOR) + one[size - 1 :])
            if size in sizes:
                places = np.flatnonzero(self.text[: len(joined)] == self.text[size - 1 :])
                yield size, places, joined[places] + np.uint64(size)

    def spelled(self, begin: int, end: int) -> str:
        """Words ``begin`` to ``end``, lower-cased and joined by single spaces."""
        piece = self.data[self.begin[begin] : self.end[end - 1]].tobytes().translate(SPACED)
        return b" ".join(piece.split()).decode("utf-8", "replace")


def item_windows(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """``item_id, words, n, size, shingles`` for each window of each item; the
    hashes of its shingles, ``size`` words each, are in order."""

    def run(batches):
        for batch in slices(batches, 500, SLICE_BYTES):
            words = Words(batch.column(1))
            counts = np.diff(words.first)
            rows = []
            of_size = {size: dict(zip(places.tolist(), hashes.view(np.int64).tolist()))
                       for size, places, hashes in words.shingles(tuple(range(1, shingle_words + 1)))}
            for item, first, count in zip(batch.column(0).to_pylist(), words.first.tolist(), counts.tolist()):
                n = min(count, window_words)
                size = min(n, shingle_words)
                for at in range(first, first + count - n + 1 if n else first):
                    found = [of_size[size][i] for i in range(at, at + n - size + 1)]
                    rows.append((item, words.spelled(at, at + n), n, size, found))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (batch.schema.types[0], pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["item_id", "words", "n", "size", "shingles"]
            )

    kind = items.schema["item_id"].dataType.simpleString()
    return map_batches(items, run, f"item_id {kind}, words string, n int, size int, shingles array<bigint>")


class ShingleFilter:
    """A bit table of 64-bit hashes that knows all it was given, and by chance
    some others.  It has 32 bits a hash, and at most ``2 ** max_bits`` bits."""

    def __init__(self, hashes: DataFrame, max_bits: int = 27):
        sizes = hashes.groupBy("size").agg(F.count("*").alias("n")).collect()
        self.sizes = tuple(sorted(r["size"] for r in sizes))
        self.bits = min(max(16, (32 * sum(r.n for r in sizes)).bit_length()), max_bits)
        places = hashes.select(F.shiftrightunsigned("hash", 64 - self.bits).alias("place"))
        rows = places.groupBy(F.expr("place >> 3")).agg(F.expr("bit_or(1 << cast(place & 7 as int))")).toArrow()
        self.table = np.zeros(1 << (self.bits - 3), np.uint8)
        self.table[rows.column(0).to_numpy()] = rows.column(1).to_numpy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.bits)
        return self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def shingle_counts(texts: DataFrame, known: ShingleFilter) -> DataFrame:
    """``hash, n``: how often each shingle that the filter knows occurs in all texts."""

    def run(batches):
        for batch in slices(batches, 4000, SLICE_BYTES):
            for _, _, hashes in Words(batch.column(0)).shingles(known.sizes):
                values, counts = np.unique(hashes[known(hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], names=["hash", "n"]
                )

    return map_batches(texts, run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def candidate_places(documents: DataFrame, known: ShingleFilter, window_words: int) -> DataFrame:
    """``doc_id, n_words, found`` for every document of ``(doc_id, text)``.

    ``found`` lists the shingles that the filter knows: place, hash, and the
    words around it, of which ``before`` come before the shingle."""
    found = pa.list_(pa.struct(
        [("place", pa.int64()), ("hash", pa.int64()), ("before", pa.int32()), ("around", pa.string())]
    ))

    def run(batches):
        for batch in slices(batches, 4000, SLICE_BYTES):
            words = Words(batch.column(1))
            lists: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            for size, places, hashes in words.shingles(known.sizes):
                kept = known(hashes)
                for place, value in zip(places[kept].tolist(), hashes[kept].view(np.int64).tolist()):
                    text = int(words.text[place])
                    first, last = int(words.first[text]), int(words.first[text + 1])
                    begin = max(first, place - window_words + size)
                    around = words.spelled(begin, min(last, place + window_words))
                    lists[text].append((place - first, value, place - begin, around))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first).astype(np.int64)), pa.array(lists, found)],
                names=["doc_id", "n_words", "found"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents, run,
        f"doc_id {kind}, n_words bigint, found array<struct<place:bigint,hash:bigint,before:int,around:string>>",
    )


def contaminated_words(
    df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text",
    window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """How much of every row of ``df`` repeats passages of ``benchmark``.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased.  A window is ``window_words`` consecutive words of an item;
    an item with fewer is one window, an item without words has none.  Returns
    ``doc_id, n_words, n_hit`` (words inside any window's occurrence),
    ``n_items`` (items with a window that occurs), ``items_sha256`` (of their ids,
    sorted as strings and joined by commas) and ``contaminated``.

    A null text has no words.  Repeated rows each keep a row.  Items that share
    an id count as one; an item without an id is looked for, but neither counted
    nor listed.  An empty benchmark hits nothing; other columns are not read."""
    documents = df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("text"))
    cut = stored(item_windows(items, window_words, shingle_words), "item_windows")
    windows = stored(
        cut.dropDuplicates(["words"]).drop("item_id").withColumn("window", F.monotonically_increasing_id()), "windows"
    )
    tokens = windows.select("window", "words", "n", "size", F.posexplode("shingles").alias("offset", "hash"))

    counts = shingle_counts(documents.select("text"), ShingleFilter(tokens.select("size", "hash").distinct()))
    counts = counts.withColumnRenamed("n", "seen")
    rarest = stored(
        tokens.join(counts, "hash").groupBy("window", "words", "n", "size")
        .agg(F.min(F.struct("seen", "hash", "offset")).alias("rarest"), F.count("*").alias("held"))
        .where(F.col("held") == F.col("n") - F.col("size") + 1)  # else a shingle occurs nowhere
        .select("window", "words", "n", "size", F.col("rarest.hash").alias("hash"), "rarest.offset"),
        "rarest_shingles",
    )

    scanned = stored(
        candidate_places(documents, ShingleFilter(rarest.select("size", "hash").distinct()), window_words)
        .withColumn("row", F.monotonically_increasing_id()),
        "candidate_places",
    )
    start = F.col("place") - F.col("offset")
    there = F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, F.col("n"))
    hits = stored(
        scanned.select("row", "n_words", F.explode("found").alias("at")).select("row", "n_words", "at.*")
        .join(rarest, "hash")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.array_join(there, " ") == F.col("words"))
        .select("row", "window", start.alias("start"), (start + F.col("n")).alias("end")),
        "window_hits",
    )

    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = (
        hits.select("row", "start", "end").distinct().select("row", F.greatest(new, F.lit(0)).alias("new"))
        .groupBy("row").agg(F.sum("new").alias("n_hit"))
    )
    members = cut.where("item_id is not null").join(windows.select("words", "window"), "words").select("window", "item_id")
    listed = (
        hits.select("row", "window").distinct().join(members, "window").select("row", "item_id").distinct()
        .groupBy("row").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    )
    none = F.coalesce("items", F.array().cast("array<string>"))
    return (
        scanned.select("row", "doc_id", "n_words").join(covered, "row", "left").join(listed, "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(none).cast("long").alias("n_items"),
            F.sha2(F.array_join(none, ",").cast("binary"), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
