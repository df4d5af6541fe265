"""Document likelihood under a gated recurrent language model.

The output softmax is factored: first a word's class, then the word within its
class.  Frequent words have classes of their own and a softmax in each.  All other
words fall into classes by their ending, where their corpus counts decide, so that
every word ever seen has a probability and each class keeps one share for unseen
words.  Counts cover the whole corpus.  Training is truncated backpropagation in
numpy: every task trains on its own documents and the weights are averaged."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import map_batches, slices, stored

HIDDEN = 16
CLASSES, CLASS_WORDS = 32, 32
ENDINGS = 32
WINDOW, LANES = 32, 256  # a window of all lanes fits a core's share of the cache
SLICE_ROWS, SLICE_BYTES = 10_000, 32 << 20  # so many texts that the longest don't run on alone
BLOCK = 1024  # tokens whose class scores fit a core's cache
KNOWN_WORDS = 150_000
FIRST_ROWS = 1500
LONG_WORD = 40
STOP = b""  # the end of a document; no word is empty


def word_key(word: bytes) -> bytes:
    """The word, or a digest of a very long one."""
    return word if len(word) <= LONG_WORD else b"\x00" + xxhash.xxh128_digest(word)


class Endings(dict):
    """The class of each pair of last bytes, kept for the next word that has them."""

    def __missing__(self, tail: bytes) -> int:
        self[tail] = found = (sum(tail[:1]) * 7 + sum(tail[1:]) * 31) % ENDINGS
        return found


_endings = Endings()


def ending_class(word: bytes) -> int:
    return _endings[word.rstrip(b".,;:!?*#%$&|()\"'")[-2:]]


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all texts of ``df``, one end of document each."""

    def run(batches):
        def rows(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )

        counts: Counter = Counter()
        for batch in slices(batches, 1000):
            for body in batch.column(0).cast(pa.binary()):
                counts.update((body.as_py() or b"").lower().split())
            counts[STOP] += batch.num_rows
            if len(counts) > 300_000:
                yield rows(_short(counts))
                counts = Counter()
        yield rows(_short(counts))

    partial = map_batches(df.select(text), run, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _short(counts: Counter) -> dict[bytes, int]:
    short: Counter = Counter()
    for word, n in counts.items():
        short[word_key(word)] += n
    return short


@dataclass
class LanguageModel:
    """Word statistics and weights.  ``words`` holds the most frequent words in
    falling order of ``counts``; the first ``CLASSES * CLASS_WORDS`` are the
    network's own.  ``ending_tokens`` and ``ending_types`` count the rest by ending."""

    tokens: int
    types: int
    words: list[bytes]
    counts: np.ndarray
    ending_tokens: np.ndarray
    ending_types: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    symbols: np.ndarray | None = None  # what the network reads for each of ``words``

    @property
    def own(self) -> int:
        return min(len(self.words), CLASSES * CLASS_WORDS)

    def start(self) -> None:
        """Weights under which words have their corpus frequencies."""
        endings = np.array([ending_class(w) for w in self.words[self.own :]], dtype=np.int32)
        self.symbols = np.concatenate((np.arange(self.own, dtype=np.int32), endings + np.int32(CLASSES * CLASS_WORDS)))
        rng = np.random.default_rng(2)
        inner = np.zeros(CLASSES * CLASS_WORDS)
        inner[: self.own] = self.counts[: self.own]
        inner = inner.reshape(CLASSES, CLASS_WORDS)
        mass = np.concatenate((inner.sum(axis=1), self.ending_tokens + self.ending_types + 1.0))
        symbols = CLASSES * CLASS_WORDS + ENDINGS
        shapes = {
            "input": rng.normal(0, 0.3, (symbols, 3 * HIDDEN)),
            "state": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
            "classes": rng.normal(0, 0.05, (HIDDEN, CLASSES + ENDINGS)),
            "class_bias": np.log(np.maximum(mass, 1e-6) / mass.sum()),
            "inner": rng.normal(0, 0.05, (CLASSES, HIDDEN, CLASS_WORDS)),
            "inner_bias": np.log(np.maximum(inner, 1e-6) / np.maximum(inner.sum(axis=1, keepdims=True), 1e-6)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in shapes.items()}


def gather_statistics(counts: DataFrame) -> LanguageModel:
    """Sums over the whole table ``counts(word, n)`` and its ``KNOWN_WORDS`` most
    frequent words at most; words of equal count come in or stay out together."""
    tokens = types = known = 0
    least = 1 << 62
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        tokens += r.n * r.words
        types += r.words
        if types <= KNOWN_WORDS:
            least, known = r.n, types
    top = counts.where(F.col("n") >= least).toArrow() if known else None
    pairs = sorted(zip(top["word"].to_pylist(), top["n"].to_pylist()), key=lambda p: (-p[1], p[0])) if known else []
    own = pa.array([w for w, _ in pairs[: CLASSES * CLASS_WORDS]], pa.binary())

    def run(batches):
        table = np.zeros((2, ENDINGS), dtype=np.int64)
        skip = set(own.to_pylist())
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in skip:
                    table[:, ending_class(word)] += (n, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(ENDINGS), pa.int32()), pa.array(table[0]), pa.array(table[1])], names=["ending", "tokens", "types"]
        )

    by_ending = np.zeros((2, ENDINGS), dtype=np.int64)
    sums = map_batches(counts.select("word", "n"), run, "ending int, tokens bigint, types bigint").groupBy("ending")
    for r in sums.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).collect():
        by_ending[:, r.ending] = r.tokens, r.types
    model = LanguageModel(tokens, types, [w for w, _ in pairs], np.array([n for _, n in pairs], dtype=np.int64), *by_ending)
    model.start()
    return model


class Words(dict):
    """Numbers of words: known ones by falling count, others as they come up."""

    def __init__(self, model: LanguageModel):
        super().__init__(zip(model.words, range(len(model.words))))
        self.known, self.others = len(model.words), []
        self.symbols = model.symbols
        self.hashes = np.zeros(self.known, dtype=np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.known + len(self.others)
        self.others.append(word)
        return number

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def settle(self) -> None:
        """Extend ``symbols`` and ``hashes`` to the words that came up."""
        new = self.others[len(self.symbols) - self.known :]
        endings = np.array([ending_class(w) for w in new], dtype=np.int32) + CLASSES * CLASS_WORDS
        self.symbols = np.concatenate((self.symbols, endings.astype(np.int32)))
        hashes = np.array([xxhash.xxh64_intdigest(word_key(w), 42) for w in new], dtype=np.uint64)
        self.hashes = np.concatenate((self.hashes, hashes.view(np.int64)))

    def forget(self) -> None:
        """Drop the words beyond the known ones when they have become many."""
        if len(self.others) > 300_000:
            for word in self.others:
                del self[word]
            self.others = []
            self.symbols, self.hashes = self.symbols[: self.known], self.hashes[: self.known]


class Lanes:
    """Symbol sequences laid end to end in lanes of near equal length, the longest
    lane first, and read a window at a time.

    Memory follows the number of symbols, not the longest sequence."""

    def __init__(self, texts: list[np.ndarray], stop: int, number: int = LANES):
        number, self.stop = max(1, min(number, len(texts))), stop
        heap, held = [(0, i) for i in range(number)], [[] for _ in range(number)]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            load, lane = heap[0]
            held[lane].append(i)
            heapq.heapreplace(heap, (load + len(texts[i]) + 1, lane))
        heap.sort(reverse=True)
        order = [i for _, lane in heap for i in held[lane]]
        sizes = np.array([len(texts[i]) + 1 for i in order], dtype=np.int64)
        ends = np.cumsum(sizes)
        self.lengths = np.array([load for load, _ in heap], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.symbols = np.full(ends[-1] if order else 0, stop, dtype=np.int32)
        for i, size, end in zip(order, sizes.tolist(), ends.tolist()):
            self.symbols[end - size : end - 1] = texts[i]
        self.first = np.zeros(len(self.symbols), dtype=bool)
        self.first[ends - sizes] = True
        self.owner = np.repeat(np.array(order, dtype=np.int32), sizes)

    def windows(self, size: int = WINDOW):
        """For each window: what each step reads (the symbol before), what it
        predicts (-1 past the end), whether a text goes on, and the text's number.
        Lanes that have ended drop out."""
        for start in range(0, int(self.lengths[0]), size):
            live = int((self.lengths > start).sum())
            step = np.arange(start, min(start + size, int(self.lengths[0])))[:, None]
            inside = step < self.lengths[:live]
            at = np.where(inside, self.starts[:live] + step, 0)
            goes_on = inside & ~self.first[at]
            before = np.where(goes_on, self.symbols[at - 1], self.stop)
            yield before, np.where(inside, self.symbols[at], -1), goes_on.astype(np.float32), self.owner[at]


def run_states(w: dict[str, np.ndarray], before: np.ndarray, goes_on: np.ndarray, state: np.ndarray):
    """The state at each step of a window, and what the way back needs.  All have
    a column for each lane, so that each gate of a step lies in one piece."""
    steps, number = before.shape
    # A sigmoid is taken as a tanh of half its argument.
    half = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)[:, None]
    turn = w["state"].T * half
    gates = np.ascontiguousarray((w["input"] * half.T)[before].transpose(0, 2, 1))
    states = np.empty((steps, HIDDEN, number), dtype=np.float32)
    past, inner = np.empty_like(states), np.empty_like(states)
    for t in range(steps):
        np.multiply(state, goes_on[t], out=past[t])
        moved = turn @ past[t]
        g = gates[t]
        pair = g[: 2 * HIDDEN]
        pair += moved[: 2 * HIDDEN]
        np.tanh(pair, out=pair)
        pair += 1
        pair *= 0.5
        inner[t] = moved[2 * HIDDEN :]
        new = g[2 * HIDDEN :]
        new += pair[HIDDEN:] * inner[t]
        np.tanh(new, out=new)
        state = states[t]
        np.subtract(past[t], new, out=state)
        state *= pair[:HIDDEN]
        state += new
    return states, gates, past, inner


def _log_shares(logits: np.ndarray, label: np.ndarray, back: bool) -> np.ndarray:
    """Log softmax of each column at its label.  With ``back``, ``logits`` become
    the gradient of the summed negative results."""
    columns = np.arange(len(label))
    logits -= logits.max(axis=0)
    chosen = logits[label, columns]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if back:
        logits *= 1 / total
        logits[label, columns] -= 1
    return chosen - np.log(total)


def predict(w: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray, grads: dict[str, np.ndarray] | None = None):
    """Natural log probability of each target given its state; for words with
    ending classes, of the class.  With ``grads``, also adds the gradients of the
    summed negative log probability, and returns the states' own."""
    own = CLASSES * CLASS_WORDS
    label = np.where(target < own, target // CLASS_WORDS, target - own + CLASSES).astype(np.int16)
    order = np.argsort(label, kind="stable")
    label, target, states = label[order], target[order], states[order]
    found = np.empty(len(label), dtype=states.dtype)
    pull = None if grads is None else np.empty_like(states)
    for start in range(0, len(label), BLOCK):
        at = slice(start, start + BLOCK)
        logits = w["classes"].T @ states[at].T
        logits += w["class_bias"][:, None]
        found[at] = _log_shares(logits, label[at], grads is not None)
        if grads is not None:
            grads["classes"] += (logits @ states[at]).T
            grads["class_bias"] += logits.sum(axis=1)
            pull[at] = (w["classes"] @ logits).T
    edges = np.searchsorted(label, np.arange(CLASSES + 1))
    for c in range(CLASSES):
        at = slice(edges[c], edges[c + 1])
        if at.start < at.stop:
            logits = w["inner"][c].T @ states[at].T
            logits += w["inner_bias"][c][:, None]
            found[at] += _log_shares(logits, target[at] - c * CLASS_WORDS, grads is not None)
            if grads is not None:
                grads["inner"][c] += (logits @ states[at]).T
                grads["inner_bias"][c] += logits.sum(axis=1)
                pull[at] += (w["inner"][c] @ logits).T
    result = np.empty_like(found)
    result[order] = found
    if grads is not None:
        sorted_pull, pull = pull, np.empty_like(pull)
        pull[order] = sorted_pull
    return result, pull


def learn_window(w, squares, before, target, goes_on, state, rate):
    """One step of truncated backpropagation; returns the last state."""
    states, gates, past, inner = run_states(w, before, goes_on, state)
    grads = {k: np.zeros_like(v) for k, v in w.items() if k != "input"}
    valid = target >= 0
    _, pull = predict(w, states.transpose(0, 2, 1)[valid], target[valid], grads)
    outer = np.zeros((*before.shape, HIDDEN), dtype=np.float32)
    outer[valid] = pull
    d = np.ascontiguousarray(outer.transpose(0, 2, 1))
    z, r, n = (gates[:, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
    # What a step's gates pass on is its own pull times factors known beforehand.
    stay = 1 - z
    to_new = stay * (1 - n * n)
    through = np.empty((len(before), 3, *state.shape), dtype=np.float32)
    np.multiply((past - n) * z, stay, out=through[:, 0])
    np.multiply(to_new * inner, r * (1 - r), out=through[:, 1])
    np.multiply(to_new, r, out=through[:, 2])
    flat = through.reshape(gates.shape)
    back = np.zeros_like(state)
    for t in range(len(before) - 1, -1, -1):
        d[t] += back
        through[t] *= d[t]
        back = w["state"] @ flat[t]
        back += d[t] * z[t]
        back *= goes_on[t]
        grads["state"] += past[t] @ flat[t].T
    np.multiply(d, to_new, out=through[:, 2])
    scale = 1 / max(int(valid.sum()), 1)
    symbols = before.ravel().astype(np.int16)
    order = np.argsort(symbols, kind="stable")
    used, first = np.unique(symbols[order], return_index=True)
    pulls = np.add.reduceat(flat.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], first, axis=0) * scale
    squares["input"][used] += pulls**2
    w["input"][used] -= rate * pulls / np.sqrt(squares["input"][used])
    for k, g in grads.items():
        g *= scale
        squares[k] += g**2
        w[k] -= rate * g / np.sqrt(squares[k])
    return states[-1]


def learn(model: LanguageModel, batches, rate: float) -> tuple[dict[str, np.ndarray], int]:
    """Train a copy of the weights on whole texts; also the number of tokens seen."""
    w = {k: v.copy() for k, v in model.weights.items()}
    squares = {k: np.full_like(v, 1e-6) for k, v in w.items()}
    words, tokens = Words(model), 0
    stop = int(words.symbols[words[STOP]]) if words.known else CLASSES * CLASS_WORDS
    for batch in slices(batches, SLICE_ROWS, SLICE_BYTES):
        numbers = [words.numbers(t.as_py()) for t in batch.column(0).cast(pa.binary())]
        words.settle()
        laid = Lanes([words.symbols[n] for n in numbers], stop)
        tokens += len(laid.symbols)
        state = np.zeros((HIDDEN, len(laid.lengths)), dtype=np.float32)
        for before, target, goes_on, _ in laid.windows():
            state = learn_window(w, squares, before, target, goes_on, state[:, : before.shape[1]], rate)
        words.forget()
    return w, tokens


def train_round(df: DataFrame, model: LanguageModel, text: str, rate: float) -> None:
    """Let each partition of ``df`` train on its texts, then set the model's
    weights to the average, weighted by tokens."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = list(model.weights)

    def run(batches):
        w, tokens = learn(shared.value, batches, rate)
        flat = np.concatenate([w[k].ravel() for k in names])
        if tokens:
            parts = [x.astype(np.float32).tobytes() for x in np.array_split(flat, 64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(64), pa.int32()), pa.array(parts, pa.binary()), pa.array([tokens] * 64, pa.int64())],
                names=["part", "weights", "tokens"],
            )

    def average(batches):
        sums: dict[int, np.ndarray] = {}
        tokens: Counter = Counter()
        for batch in batches:
            for part, data, n in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, dtype=np.float32).astype(np.float64) * n
                tokens[part] += n
        parts = [(sums[p] / tokens[p]).astype(np.float32).tobytes() for p in sums]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(parts, pa.binary())], names=["part", "weights"])

    copies = map_batches(df.select(text), run, "part int, weights binary, tokens bigint")
    rows = map_batches(copies.repartition("part"), average, "part int, weights binary").collect()
    if rows:
        flat = np.concatenate([np.frombuffer(r.weights, dtype=np.float32) for r in sorted(rows, key=lambda r: r.part)])
        ends = np.cumsum([v.size for v in model.weights.values()])[:-1]
        model.weights = {k: x.reshape(model.weights[k].shape) for k, x in zip(names, np.split(flat, ends))}


def train(df: DataFrame, counts: DataFrame, text: str = "text") -> LanguageModel:
    """A model of all texts of ``df``, whose words ``counts`` holds.

    The counts, and with them the words' shares within and between classes,
    cover every text, and the network trains on every text: one task first trains
    on about ``FIRST_ROWS`` texts, so that the copies trained next start from the
    same place, and two rounds over all partitions follow, each on the half of
    the texts that the other leaves out."""
    model = gather_statistics(counts)
    rows = int(model.counts[model.words.index(STOP)]) if STOP in model.words else 0
    draw = F.pmod(F.xxhash64(F.col(text), F.lit(3)), F.lit(1_000_000))
    if rows:
        first = df.where(draw < min(1.0, FIRST_ROWS / rows) * 1_000_000)
        train_round(first.select(text).repartition(1), model, text, 0.05)
        for part in (0, 1):
            train_round(df.where(draw % 2 == part), model, text, 0.02)
    return model


def score_batches(model: LanguageModel, batches):
    """For each slice of rows ``(id, text)``: the slice, its texts' numbers of
    tokens and of known ones, both partial scores, and the hashes of words whose
    counts are still to be added."""
    words = Words(model)
    stop = int(words.symbols[words[STOP]]) if words.known else CLASSES * CLASS_WORDS
    end_count = int(model.counts[words[STOP]]) if words.known else 0
    own = CLASSES * CLASS_WORDS
    shares = np.log10(model.ending_tokens + model.ending_types + 1.0)
    for batch in slices(batches, SLICE_ROWS, SLICE_BYTES):
        numbers = [words.numbers(t.as_py()) for t in batch.column(1).cast(pa.binary())]
        words.settle()
        logs = np.zeros(len(words.symbols))
        logs[: words.known] = np.log10(model.counts + 1.0)
        inner = np.where(words.symbols >= own, logs - shares[np.maximum(words.symbols - own, 0)], 0.0)
        laid = Lanes([words.symbols[n] for n in numbers], stop)
        scores = np.zeros(len(numbers))
        state = np.zeros((HIDDEN, len(laid.lengths)), dtype=np.float32)
        for before, target, goes_on, owner in laid.windows():
            states = run_states(model.weights, before, goes_on, state[:, : before.shape[1]])[0]
            state = states[-1]
            valid = target >= 0
            found, _ = predict(model.weights, states.transpose(0, 2, 1)[valid], target[valid])
            scores += np.bincount(owner[valid], found.astype(np.float64), len(numbers))
        scores /= math.log(10)
        scores += [inner[n].sum() for n in numbers]
        tokens = np.array([len(n) + 1 for n in numbers])
        known = np.array([int((n < words.known).sum()) for n in numbers]) + (end_count > 0)
        base = np.array([logs[n].sum() for n in numbers]) + math.log10(end_count + 1)
        base -= tokens * math.log10(model.tokens + model.types + 1)
        yield batch, tokens, known, base, scores, [words.hashes[n[n >= words.known]] for n in numbers]
        words.forget()


def score_texts(df: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score, score`` to the other
    columns of ``df``, which must not have these names; ``text`` is dropped.

    Scores are log10 probabilities of the whole text and its end.  ``base_score``
    takes each word by its count alone.  Null texts are empty: only the end counts."""
    kept = [c for c in df.columns if c != text]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col(text).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch, tokens, known, base, scores, others in score_batches(shared.value, batches):
            ends = np.concatenate(([0], np.cumsum([len(x) for x in others]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.arange(row, row + len(tokens))), pa.array(tokens), pa.array(known), pa.array(base),
                 pa.array(scores), pa.ListArray.from_arrays(ends, np.concatenate(others))],
                names=["kept", "row", "n_tokens", "n_known", "base_score", "score", "others"],
            )
            row += len(tokens)

    kind = rows.schema["kept"].dataType.simpleString()
    scored = stored(
        map_batches(rows, run, f"kept {kind}, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, others array<bigint>"),
        "partial_scores",
    )
    rare = counts.select(F.xxhash64("word").alias("other"), "n")
    added = (
        scored.select("row", F.explode("others").alias("other")).join(rare, "other")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "kept.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )
