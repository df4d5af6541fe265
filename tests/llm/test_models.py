"""The corpus models' arithmetic against plain step-by-step versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hirelake.llm import language, quality, recurrent


def test_recurrent_scores_equal_a_plain_version():
    """One very long text among short ones, with known, rare and unseen words."""
    rng = random.Random(7)
    common = [f"w{i}" for i in range(recurrent.CLASSES * recurrent.CLASS_WORDS - 1)]
    words = [b"", *(w.encode() for w in common), b"rare", b"other"]
    counts = np.array([9000 - i for i in range(len(words))])
    model = recurrent.LanguageModel(int(counts.sum()), len(words), words, counts, np.arange(recurrent.ENDINGS), np.ones(recurrent.ENDINGS, int))
    model.start()
    say = lambda n: " ".join(rng.choice([*common[:50], "rare", "unseen"]) for _ in range(n))
    texts = [say(3000), None, "", *(say(rng.choice([1, 5, 40])) for _ in range(30))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    got = np.concatenate([scores for _, _, _, _, scores, _ in recurrent.score_batches(model, iter([batch]))])

    w, h, own = {k: v.astype(float) for k, v in model.weights.items()}, recurrent.HIDDEN, recurrent.CLASSES * recurrent.CLASS_WORDS
    number = {word: i for i, word in enumerate(words)}
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    share = lambda logits, i: logits[i] - np.log(np.exp(logits).sum())
    for text, score in zip(texts, got):
        state, before, total = np.zeros(h), 0, 0.0
        for word in [*(text or "").encode().split(), b""]:
            i, moved = number.get(word, len(words)), state @ w["state"]
            x = w["input"][before]
            z, r = sigmoid(x[:h] + moved[:h]), sigmoid(x[h : 2 * h] + moved[h : 2 * h])
            new = np.tanh(x[2 * h :] + r * moved[2 * h :])
            state = z * state + (1 - z) * new
            classes = state @ w["classes"] + w["class_bias"]
            if i < own:
                c, place = divmod(i, recurrent.CLASS_WORDS)
                total += share(classes, c) + share(state @ w["inner"][c] + w["inner_bias"][c], place)
                before = i
            else:
                ending = recurrent.ending_class(word)
                n = counts[i] if i < len(words) else 0  # counts of words outside the model are added later
                mass = model.ending_tokens[ending] + model.ending_types[ending] + 1
                total += share(classes, recurrent.CLASSES + ending) + np.log((n + 1) / mass)
                before = own + ending
        assert np.isclose(score, total / np.log(10), rtol=1e-4)


def test_long_texts_take_no_more_room_than_their_words():
    texts = [np.zeros(200_000, np.int32), *(np.ones(10, np.int32) for _ in range(600))]
    laid = recurrent.Lanes(texts, 5)
    assert len(laid.symbols) == 200_001 + 600 * 11
    seen = np.zeros(len(texts), int)
    for before, target, goes_on, owner in laid.windows():
        assert target.shape[0] <= recurrent.WINDOW and before.shape == goes_on.shape == owner.shape
        np.add.at(seen, owner[target >= 0], 1)
    assert seen.tolist() == [len(t) + 1 for t in texts]


def test_quality_reads_whole_words_and_all_pairs():
    buckets = quality.WordBuckets()
    alike = [b"contention", b"conversion", b"contortion", b"convection"]
    assert len({buckets[w] for w in alike}) == len(alike)
    rng = np.random.default_rng(3)
    size = quality.WORD_BUCKETS + quality.STATISTICS + 1
    model = quality.QualityModel(0.3, rng.normal(size=size), rng.normal(size=(size, quality.RANK)), ("n",))
    texts = [b"one two two three " * 20, b"", None, b"contention " * 3000]
    x = quality.inputs(texts, np.array([[5.0], [np.nan], [0.0], [1e9]]), buckets)
    got, _ = quality.margins(model, x)
    ends = np.append(x.starts, len(x.column))
    for row, margin in enumerate(got):
        at = list(zip(x.column[ends[row] : ends[row + 1]], x.value[ends[row] : ends[row + 1]]))
        plain = model.bias + sum(model.weights[i] * v for i, v in at)
        plain += sum(model.factors[i] @ model.factors[j] * u * v for k, (i, u) in enumerate(at) for j, v in at[:k])
        assert np.isclose(margin, plain)


def test_texts_of_an_unseen_language_are_rejected():
    """Made-up languages over the same letters with different favourite syllables."""
    rng = random.Random(2)
    syllables = {"a": ["ka", "to", "mi", "re"], "b": ["sch", "un", "ger", "eit"], "c": ["oux", "aim", "ent", "lle"]}
    lexicon = {k: ["".join(rng.choices(s, k=rng.choice([1, 2, 3]))) for _ in range(60)] for k, s in syllables.items()}
    say = lambda k: " ".join(rng.choices(lexicon[k], k=rng.choice([8, 30, 90])))
    model = language.fit([(k, say(k)) for k in ("a", "b") for _ in range(150)])
    scores = language.WordScores(model)

    def rejected(k):
        found = [scores.cross_entropy(say(k)) for _ in range(100)]
        return sum(e.min() > model.limits[e.argmin()] for e in found)

    assert rejected("c") > 90 and rejected("a") + rejected("b") <= 2
