"""Language identification by Kneser-Ney character language models.

Each language has an interpolated Kneser-Ney model of the characters of a word,
given those before it in the word.  All models share one sorted array of n-gram
hashes, with a column of log probabilities and of back-off weights for each
language.  The language with the lowest cross-entropy per character wins; a text
that fits no language as well as held-back training texts do is rejected."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import map_batches, slices

ORDER = 4
DISCOUNT = 0.75
SAMPLE_ROWS = 400
SAMPLE_CHARS = 4_000_000
REJECT_FACTOR = 1.5
UNKNOWN = "und"
START, END = "\x02", "\x03"
LETTER = regex.compile(r"\p{L}")
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModels:
    """``hashes`` is sorted; ``log_p`` and ``log_back`` have a row for each
    hash and a column for each language.  ``log_p`` is NaN where a language
    lacks the n-gram."""

    languages: list[str]
    hashes: np.ndarray
    log_p: np.ndarray
    log_back: np.ndarray
    log_base: float
    sharpness: float = 1.0
    limits: np.ndarray | None = None


def gram_hashes(codes: np.ndarray, inside: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the characters ending at each
    place, or 0 where they would begin before their word."""
    result, current = [], np.zeros(len(codes), dtype=np.uint64)
    for n in range(order):
        earlier = np.zeros(len(codes), dtype=np.uint64)
        earlier[n:] = codes[: len(codes) - n]
        current = (current ^ (earlier + np.uint64(n + 1))) * STEP
        current ^= current >> np.uint64(29)
        result.append(np.where(inside >= n, current | np.uint64(1), np.uint64(0)))
    return result


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with their marks, each one's place within its
    word, and where the words start."""
    codes = np.frombuffer("".join(f"{START}{w}{END}" for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    return codes.astype(np.uint64), np.arange(len(codes)) - np.repeat(starts, lengths), starts


def kneser_ney(words: Counter, order: int, discount: float, base: float) -> dict[str, tuple[float, float]]:
    """``(probability, back-off weight)`` of each n-gram in ``words``.

    The longest n-grams, and those at a word's start, count occurrences; shorter
    ones count the distinct characters before them."""
    counts: list[Counter] = [Counter() for _ in range(order + 1)]
    for word, n in words.items():
        marked = f"{START}{word}{END}"
        for end in range(2, len(marked) + 1):
            counts[order if end > order else end][marked[max(0, end - order) : end]] += n
    for k in range(order, 1, -1):
        for gram in counts[k]:
            counts[k - 1][gram[1:]] += 1
    table: dict[str, tuple[float, float]] = {}
    probability: dict[str, float] = {"": base}
    back: dict[str, float] = {}
    for k in range(1, order + 1):
        total, kinds = defaultdict(int), defaultdict(int)
        for gram, n in counts[k].items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        for context, n in total.items():
            back[context] = discount * kinds[context] / n
        for gram, n in counts[k].items():
            lower = gram[1:]
            below = probability.get(lower, base)
            probability[gram] = max(n - discount, 0) / total[gram[:-1]] + back[gram[:-1]] * below
    for gram in probability.keys() | back.keys():
        if gram:
            table[gram] = (probability.get(gram, math.nan), back.get(gram, 1.0))
    table[""] = (base, back.get("", 1.0))
    return table


def fit(texts: list[tuple[str, str]], order: int = ORDER, discount: float = DISCOUNT) -> LanguageModels:
    """Train on ``(language, text)`` pairs; every fifth text of a language is
    held back to set the sharpness of the score and the rejection limits."""
    languages = sorted({language for language, _ in texts})
    words: dict[str, Counter] = {language: Counter() for language in languages}
    held, seen = [], Counter()
    for language, text in texts:
        seen[language] += 1
        if seen[language] % 5 == 0:
            held.append((language, text))
        else:
            words[language].update(text.lower().split())
    signs = len({c for counter in words.values() for w in counter for c in w}) + 2
    base = 1 / max(signs, 256)
    tables = [kneser_ney(words[language], order, discount, base) for language in languages]
    grams = sorted({g for t in tables for g in t if g})
    hashes = np.zeros(len(grams), dtype=np.uint64)
    for n in range(1, order + 1):
        chosen = [i for i, g in enumerate(grams) if len(g) == n]
        codes = np.frombuffer("".join(grams[i] for i in chosen).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        hashes[chosen] = gram_hashes(codes.astype(np.uint64), np.tile(np.arange(n), len(chosen)), n)[-1][n - 1 :: n]
    sort = np.argsort(hashes)
    log_p = np.array([[t.get(g, (math.nan, 1.0))[0] for t in tables] for g in grams], dtype=np.float32).reshape(len(grams), len(tables))
    log_back = np.array([[t.get(g, (math.nan, 1.0))[1] for t in tables] for g in grams], dtype=np.float32).reshape(len(grams), len(tables))
    empty = np.array([[t[""][1] for t in tables]])
    with np.errstate(divide="ignore"):
        models = LanguageModels(languages, hashes[sort], np.log(log_p[sort]), np.log(log_back[sort]), math.log(base))
        models.log_back = np.vstack([models.log_back, np.log(empty)])  # the last row is the empty context
    _calibrate(models, held)
    return models


def _calibrate(models: LanguageModels, held: list[tuple[str, str]]) -> None:
    scorer = WordScores(models)
    own: dict[str, list[float]] = defaultdict(list)
    entropies, right = [], []
    for language, text in held:
        if text.split():
            entropy = scorer.cross_entropy(text)
            entropies.append(entropy)
            right.append(models.languages.index(language))
            own[language].append(entropy[right[-1]])
    if entropies:
        e, r = np.array(entropies), np.array(right)

        def loss(sharpness: float) -> float:
            s = -sharpness * (e - e.min(axis=1, keepdims=True))
            return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(r)), r]))

        models.sharpness = min((0.5 * 2**k for k in range(8)), key=loss)
    models.limits = np.array([
        rejection_limit(own[x], [e[i] for e, r in zip(entropies, right) if r != i], -models.log_base)
        for i, x in enumerate(models.languages)
    ])


def rejection_limit(own: list[float], others: list[float], uniform: float) -> float:
    """The cross-entropy above which a text isn't in a language.

    It lies between nearly all held-back texts of the language and nearly all of
    the other languages, nearer to the latter so that odd genuine texts stay.
    Where these overlap or are missing, only a text that fits much worse than the
    language's own goes."""
    if not own:
        return uniform
    high = float(np.quantile(own, 0.99))
    low = float(np.quantile(others, 0.05)) if others else 0.0
    return high + 0.7 * (low - high) if low > high else REJECT_FACTOR * high


class WordScores(dict):
    """Log probabilities of words in each language, filled in batches as new
    words come up.  Maps a word to its row in ``table``."""

    def __init__(self, models: LanguageModels, most: int = 300_000):
        super().__init__()
        self.models, self.most, self.new = models, most, []
        self.table = np.zeros((0, len(models.languages)))

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def settle(self) -> None:
        """Score the words that came up since the last call."""
        parts, size, block = [self.table], 0, []
        for word in self.new:
            block.append(word)
            size += len(word) + 2
            if size > 400_000:
                parts.append(self._score(block))
                size, block = 0, []
        if block:
            parts.append(self._score(block))
        self.table, self.new = np.concatenate(parts), []

    def _score(self, words: list[str]) -> np.ndarray:
        m = self.models
        codes, inside, starts = spell(words)
        absent = len(m.hashes)
        logs = np.full((len(codes), len(m.languages)), m.log_base, dtype=np.float32)
        context = np.full(len(codes), absent)  # the empty context
        for grams in gram_hashes(codes, inside, ORDER):
            at = np.searchsorted(m.hashes, grams)
            at[at == absent] = 0
            known = m.hashes[at] == grams if absent else np.zeros(len(codes), dtype=bool)
            backed = np.flatnonzero((context >= 0) & (grams != 0))
            logs[backed] += m.log_back[context[backed]]
            hit = np.flatnonzero(known)
            found = m.log_p[at[hit]]
            logs[hit] = np.where(np.isnan(found), logs[hit], found)
            # The next longer n-gram's context is this n-gram one place earlier.
            context = np.concatenate(([-1], np.where(known, at, -1)[:-1]))
        logs[starts] = 0.0  # the start mark is given
        return np.add.reduceat(logs, starts, axis=0, dtype=np.float64)

    def cross_entropy(self, text: str) -> np.ndarray:
        """Nats per character of ``text`` in each language."""
        words = text.lower().split()
        rows = self.rows(words)
        self.settle()
        return -self.table[rows].sum(axis=0) / (sum(map(len, words)) + len(words))


def training_sample(df: DataFrame, text: str, language: str, rows: int, chars: int) -> list[tuple[str, str]]:
    """About ``rows`` whole texts of each language, or fewer that have about ``chars``
    characters in all, chosen by hash.  The shortest text of a language is always in."""
    known = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text, F.lit(7)).alias("draw")
    )
    counts = known.groupBy("language").agg(
        F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars"), F.min(F.struct(F.length("text"), "draw"))["draw"].alias("shortest")
    ).collect()
    chosen = F.lit(False)
    for r in counts:
        share = F.lit(min(1.0, rows / r.texts, chars / max(r.chars, 1)) * 1_000_000)
        drawn = (F.pmod("draw", F.lit(1_000_000)) < share) | (F.col("draw") == r.shortest)
        chosen = chosen | ((F.col("language") == r.language) & drawn)
    return sorted((r.language, r.text) for r in known.where(chosen).select("language", "text").distinct().collect())


def identify(df: DataFrame, models: LanguageModels, text: str = "text"):
    """A function from Arrow batches of ``df`` to ``(batch, language, score,
    rejected)`` for each slice of rows."""
    at = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        m = shared.value
        scores = WordScores(m)
        for batch in slices(batches, 1000):
            languages, confidence, rejected = [], [], []
            rows, lengths = [], []
            texts = batch.column(at).to_pylist()
            for body in texts:
                words = (body or "").lower().split()
                rows.append(scores.rows(words))
                lengths.append(sum(map(len, words)) + len(words))
            scores.settle()
            for body, row, length in zip(texts, rows, lengths):
                if not m.languages or not body or not LETTER.search(body):
                    languages.append(UNKNOWN)
                    confidence.append(0.0)
                    rejected.append(True)
                    continue
                entropy = -scores.table[row].sum(axis=0) / length
                best = int(entropy.argmin())
                languages.append(m.languages[best])
                confidence.append(float(1 / np.exp(-m.sharpness * (entropy - entropy[best])).sum()))
                rejected.append(bool(entropy[best] > m.limits[best]))
            if len(scores) > scores.most:
                scores = WordScores(m)
            yield batch, languages, confidence, rejected

    return run


def train(
    df: DataFrame, text: str = "text", language: str = "lang", sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS
) -> LanguageModels:
    """Models for every non-null language of ``df``, from a sample of about
    ``sample_rows`` texts and at most about ``sample_chars`` characters of each.
    Without any, every text is ``und``."""
    return fit(training_sample(df, text, language, sample_rows, sample_chars))


def predict_language(df: DataFrame, models: LanguageModels, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``df``.

    ``lang_pred`` is ``und`` and the score 0 if the text is null or has no letter.
    ``score`` is the chosen language's share of the likelihood per character,
    with a sharpness set on held-back texts.  ``rejected`` marks ``und`` and texts
    that fit their best language as badly as texts of other languages do.  Whole texts
    are read; repeated rows keep a row each; other columns are not read."""
    rows = df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    judge = identify(rows, models)

    def run(batches):
        for batch, languages, scores, rejected in judge(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_known_languages(df: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose language is not rejected, all columns as they are.

    Texts that are null or have no letter go; repeated rows all stay or all go."""
    judge = identify(df, models, text)

    def run(batches):
        for batch, _, _, rejected in judge(batches):
            yield batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return map_batches(df, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
