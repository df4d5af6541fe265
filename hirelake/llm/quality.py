"""Text quality by a factorisation machine.

Inputs are hashed words weighted by their share of the text, statistics of the
text's structure, and optional numeric metadata columns.  The machine adds a
weight for each input and, for each pair, the product of the inputs and of their
low-rank vectors.  The pairs cost linear time, since their sum is half of the
squared sum less the sum of squares."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import map_batches, slices

WORD_BUCKETS = 1 << 16
RANK = 8
SAMPLE_ROWS = 6000
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\r\x0b\x0c"
STATISTICS = 14


class WordBuckets(dict):
    """The hashed input of each word, kept for words that come up again."""

    def __missing__(self, word: bytes) -> int:
        bucket = xxhash.xxh32_intdigest(word) % WORD_BUCKETS
        if len(self) < 300_000:
            self[word] = bucket
        return bucket


def structure(text: bytes, words: list[bytes], kinds: int, top: int) -> list[float]:
    """Shares of letters, capitals, digits and signs, word lengths, repetition
    and line shape; all near 0 to 1."""
    size, count = max(len(text), 1), max(len(words), 1)

    def share(signs: bytes) -> float:
        return 1 - len(text.translate(None, signs)) / size

    letters, spaces, digits = share(LETTERS), share(SPACE), share(DIGITS)
    lines = text.split(b"\n")
    return [
        1.0,
        letters,
        share(UPPER) / max(letters, 0.01),
        digits,
        1 - letters - spaces - digits,
        text.count(b"|") / count,
        text.count(b"!") / count,
        text.count(b".") / count,
        min(size / count / 12, 3.0),
        math.log1p(len(words)) / 10,
        kinds / count,
        top / count,
        1 - len(set(lines)) / len(lines),
        min(len(lines) / count, 1.0),
    ]


@dataclass
class QualityModel:
    """Weights of a factorisation machine.  The statistics and metadata come
    after the word buckets."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()


@dataclass
class Inputs:
    """Sparse rows: ``column`` and ``value`` of each input, from ``starts[i]``
    on for row ``i``.  Each row has at least the statistics."""

    column: np.ndarray
    value: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Inputs:
        ends = np.append(self.starts, len(self.column))
        lengths = (ends[1:] - ends[:-1])[rows]
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        at = np.arange(lengths.sum()) - np.repeat(starts - self.starts[rows], lengths)
        return Inputs(self.column[at], self.value[at], starts)


def inputs(texts: list[bytes | None], metadata: np.ndarray, buckets: WordBuckets) -> Inputs:
    """The inputs of whole texts.  ``metadata`` has a row for each; null values
    are 0, others enter as signed logarithms."""
    columns, values, starts, size = [], [], [], 0
    metadata = np.nan_to_num(np.asarray(metadata, dtype=np.float64), posinf=0.0, neginf=0.0)
    metadata = np.sign(metadata) * np.log1p(np.abs(metadata)) / 10
    for text, extra in zip(texts, metadata):
        text = text or b""
        words = text.lower().split()
        hashed = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
        counts = np.bincount(hashed, minlength=1)
        used = np.flatnonzero(counts)
        numbers = np.concatenate((structure(text, words, len(set(words)), int(counts.max())), extra))
        columns += [used, np.arange(WORD_BUCKETS, WORD_BUCKETS + len(numbers))]
        values += [np.sqrt(counts[used] / max(len(words), 1)), numbers]
        starts.append(size)
        size += len(used) + len(numbers)
    return Inputs(np.concatenate(columns), np.concatenate(values), np.array(starts))


def margins(model: QualityModel, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each row, and the summed factors."""
    scaled = model.factors[x.column] * x.value[:, None]
    sums = np.add.reduceat(scaled, x.starts, axis=0)
    squares = np.add.reduceat((scaled**2).sum(axis=1), x.starts)
    linear = np.add.reduceat(model.weights[x.column] * x.value, x.starts)
    return model.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def fit(x: Inputs, labels: np.ndarray, metadata: tuple[str, ...] = (), epochs: int = 12, rank: int = RANK) -> QualityModel:
    """Minimise the logistic loss with per-input adaptive steps."""
    rng = np.random.default_rng(1)
    size = WORD_BUCKETS + STATISTICS + len(metadata)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(math.log(share / (1 - share)), np.zeros(size), rng.normal(0, 0.05, (size, rank)), metadata)
    past_w, past_v = np.full(size, 1e-3), np.full(size, 1e-3)
    for epoch in range(epochs if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            part = x.take(rows)
            output, sums = margins(model, part)
            error = 1 / (1 + np.exp(-np.clip(output, -30, 30))) - labels[rows]
            lengths = np.diff(np.append(part.starts, len(part.column)))
            pull = np.repeat(error, lengths) * part.value / len(rows)
            of_sum = np.repeat(sums, lengths, axis=0)
            pull_v = pull[:, None] * (of_sum - model.factors[part.column] * part.value[:, None])
            columns, where = np.unique(part.column, return_inverse=True)
            g = np.bincount(where, pull) + 1e-5 * model.weights[columns]
            gv = np.stack([np.bincount(where, pull_v[:, k]) for k in range(rank)], axis=1) + 1e-5 * model.factors[columns]
            past_w[columns] += g**2
            past_v[columns] += (gv**2).mean(axis=1)
            model.weights[columns] -= 0.1 * g / np.sqrt(past_w[columns])
            model.factors[columns] -= 0.03 * gv / np.sqrt(past_v[columns])[:, None]
    return model


def _numbers(batch: pa.RecordBatch, columns: list[int]) -> np.ndarray:
    values = [batch.column(i).cast(pa.float64()).to_numpy(zero_copy_only=False) for i in columns]
    return np.stack(values, axis=1) if values else np.zeros((batch.num_rows, 0))


def train(
    df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
    metadata: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit on about ``sample_rows`` of the rows of ``df`` that have a label of 0 or 1
    in ``labels``, chosen by the hash of their id.  Without labelled rows the
    model gives every text 0.5.  Of labels that differ for one id, the lowest holds."""
    known = (
        labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("labelled_id"))
        .agg(F.min(label).cast("int").alias("label"))
    )
    total = known.count()
    share = min(1.0, sample_rows / max(total, 1)) * 1_000_000
    known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < share)
    rows = df.select(
        F.col(id_column).alias("labelled_id"), F.col(text).cast("binary").alias("text"),
        *(F.col(c).cast("double").alias(f"metadata_{i}") for i, c in enumerate(metadata)),
    ).join(F.broadcast(known), "labelled_id")  # bounded by sample_rows

    def featurise(batches):
        buckets = WordBuckets()
        for batch in slices(batches, 500):
            numbers = _numbers(batch, list(range(2, 2 + len(metadata))))
            x = inputs(batch.column(1).to_pylist(), numbers, buckets)
            ends = np.append(x.starts, len(x.column)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(batch.num_columns - 1),
                 pa.ListArray.from_arrays(ends, x.column.astype(np.int32)), pa.ListArray.from_arrays(ends, x.value.astype(np.float32))],
                names=["id", "label", "columns", "amounts"],
            )

    kind = rows.schema["labelled_id"].dataType.simpleString()
    sample = map_batches(rows, featurise, f"id {kind}, label int, columns array<int>, amounts array<float>").toArrow()
    sample = sample.sort_by("id").combine_chunks()
    if not sample.num_rows:
        return QualityModel(0.0, np.zeros(WORD_BUCKETS + STATISTICS + len(metadata)), np.zeros((WORD_BUCKETS + STATISTICS + len(metadata), 1)), metadata)
    columns, amounts = (sample[c].combine_chunks() for c in ("columns", "amounts"))
    lengths = columns.value_lengths().to_numpy()
    x = Inputs(columns.flatten().to_numpy(), amounts.flatten().to_numpy().astype(float), np.concatenate(([0], np.cumsum(lengths)[:-1])))
    return fit(x, sample["label"].to_numpy(), metadata)


def scorer(df: DataFrame, model: QualityModel, text: str = "text"):
    """A function from Arrow batches of ``df`` to ``(batch, scores)`` for each slice of rows."""
    at, extra = df.columns.index(text), [df.columns.index(c) for c in model.metadata]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        buckets = WordBuckets()
        for batch in slices(batches, 500, 4 << 20):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            output, _ = margins(shared.value, inputs(texts, _numbers(batch, extra), buckets))
            yield batch, 1 / (1 + np.exp(-np.clip(output, -30, 30)))

    return run


def score_quality(df: DataFrame, model: QualityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``df``: the probability of
    label 1, and 1 where it is at least 0.5.  Null and empty texts are scored by
    their statistics; repeated rows keep a row each; other columns are not read."""
    rows = df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), *(
        F.col(c).alias(f"metadata_{i}") for i, c in enumerate(model.metadata)))
    named = QualityModel(model.bias, model.weights, model.factors, tuple(f"metadata_{i}" for i in range(len(model.metadata))))
    judge = scorer(rows, named)

    def run(batches):
        for batch, scores in judge(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, score double, predicted int")


def keep_good_texts(df: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``df`` that score at least ``least``, all columns as they are."""
    judge = scorer(df, model, text)

    def run(batches):
        for batch, scores in judge(batches):
            yield batch.filter(pa.array(scores >= least))

    return map_batches(df, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
