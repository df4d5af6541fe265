"""Sharding, packing, pieces, language, quality and likelihood over small
made-up texts, against brute force, round trips or held-out rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm import language, packing, pieces, quality, recurrent, sharding

SCHEMA = "doc_id long, text string, shard string, length int, row int"
ODD = [(90, None), (91, ""), (92, "  \n "), (93, "12 345!"), (None, "a text without id"), (94, "twice"), (94, "twice"), (95, "x" * 30_000)]


def table(spark, rows):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in rows], SCHEMA)


def prose(rng, words, number):
    return " ".join(rng.choice(words) for _ in range(number)) + "."


def made_up(seed=1):
    rng = random.Random(seed)
    words = {
        "north": ["skov", "hav", "fjeld", "bjørn", "ulv", "sne", "vinter", "sø"],
        "south": ["terra", "sole", "vento", "mare", "gatto", "fiume", "estate", "pane"],
    }
    return [(i, prose(rng, words[lang], rng.randint(5, 60)), lang) for i, lang in enumerate(["north", "south"] * 150)]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, "a" * (i % 97 * 10)) for i in range(600)] + ODD
    got = sharding.shard_by_size(table(spark, rows), 4).collect()
    assert len(got) == len(rows)
    loads, shards, slots = Counter(), {}, {}
    for r in got:
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert shards.setdefault((r.size, r.text_crc32), r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sizes == Counter((r.size, r.text_crc32) for r in got)
    large = 30_001
    assert max(loads.values()) <= max(large, sum(loads.values()) / 4 * 1.05)
    assert sharding.shard_by_size(table(spark, []), 4).count() == 0


def test_packing_is_a_partition_of_all_tokens(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rng = random.Random(2)
    rows = [(i, "  ".join(["sea"] * rng.randint(0, 90)) + " é\n x") for i in range(200)] + ODD + [(96, "a <|endoftext|> b")]
    got = packing.pack_documents(table(spark, rows), path, limit=100).collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = len(ids) % 100 or 100
        edges = [0, *range(first, len(ids) + 1, 100)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            wanted[i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert wanted == Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) <= -(-sum(r.length for r in got) // 100) + 1
    assert packing.pack_documents(table(spark, []), path).count() == 0


def test_bin_completion_finds_the_fewest_sequences():
    # Best fit, largest first, needs four sequences here: 6+3, 5+4, 4+3+3 is better.
    assert sum(n for n, _ in packing.pack_lengths({6: 1, 5: 1, 4: 2, 3: 3, 2: 1}, 10)) == 3
    assert packing.pack_lengths({}, 10) == []


def test_thousands_of_empty_texts_are_packed(spark, tokenizer_dir):
    rows = [(i, "" if i % 3 else None) for i in range(5000)]
    got = packing.pack_documents(table(spark, rows), f"{tokenizer_dir}/byte_bpe_50k.json").collect()
    assert sorted(r.doc_id for r in got) == list(range(5000))
    assert len({(r.sequence_id, r.offset) for r in got}) == 5000
    assert len({r.sequence_id for r in got}) == 3 and max(r.offset for r in got) < 2048


def test_pieces_equal_the_library_and_decode(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    rows = [(i, t) for i, t, _ in made_up()[:40]] + ODD + [(97, " a  b\t\n\nc 監梦 ﬁé  ")]
    encoded = pieces.encode_pieces(table(spark, rows), path)
    library = SentencePieceProcessor(model_file=path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((i, tuple(library.encode(t or ""))) for i, t in rows)
    assert encoded.where("not round_trip").count() == 0
    decoded = pieces.decode_pieces(encoded.select("doc_id", "ids"), path)
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((i, t or "") for i, t in rows)


def test_scores_choose_between_the_paths_of_a_unigram_model(tokenizer_dir):
    """Made-up log probabilities for the pieces, against all ways to cut a word."""
    encoder = pieces.PieceEncoder(f"{tokenizer_dir}/piece_bpe_32k.model")
    assert encoder.merges
    rng = random.Random(6)
    encoder.merges, encoder.by_id = False, [-rng.uniform(4, 12) for _ in encoder.by_id]

    def best(word):
        found = [(0.0, [])]
        for end in range(1, len(word) + 1):
            ways = [(found[i][0] + encoder.by_id[encoder.ids[word[i:end]]], [*found[i][1], encoder.ids[word[i:end]]])
                    for i in range(end) if word[i:end] in encoder.ids]
            found.append(max(ways))
        return found[-1][1]

    words = ["internationally", "interned", "intern", "there", "therein", "unhappiness"]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, "<i4").tolist() == best(f"▁{word}")


def test_character_models_are_distributions():
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("ab", weights, k=rng.randint(1, 5))) for _ in range(400)) for weights in ((3, 1), (1, 2))]
    models = language.fit([("a", texts[0]), ("b", texts[1])])
    scores = language.WordScores(models)
    words = ["".join(w) for n in range(1, 11) for w in product("ab", repeat=n)]
    total = np.exp(scores._score(words)).sum(axis=0)
    assert (total > 0.9).all() and (total <= 1 + 1e-4).all()


def test_languages_of_held_out_texts(spark):
    rows = made_up()
    learned = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    models = language.train(learned)
    tested = [(i, t) for i, t, _ in rows[200:]] + ODD
    got = language.predict_language(table(spark, tested), models).collect()
    assert len(got) == len(tested)
    found = {r.doc_id: r for r in got}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows[200:])
    assert {found[i].lang_pred for i in (90, 91, 92, 93)} == {"und"}
    kept = language.keep_known_languages(table(spark, tested), models)
    assert kept.columns == table(spark, []).columns
    assert {i for i, _, _ in rows[200:]} <= {r.doc_id for r in kept.collect()}
    nothing = language.train(learned.limit(0))
    assert language.predict_language(table(spark, tested), nothing).where("lang_pred <> 'und'").count() == 0


def test_quality_of_held_out_texts(spark):
    good = made_up()
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t, _ in good]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:200]] + [(None, 1), (1, None)], "doc_id long, quality int")
    tested = [(i, t) for i, t, _ in rows] + ODD
    model = quality.train(table(spark, tested), labels, metadata=("length",))
    got = quality.score_quality(table(spark, tested), model).collect()
    assert len(got) == len(tested) and all(0 <= r.score <= 1 for r in got)
    wanted = {i: y for i, _, y in rows[200:]}
    right = [r.predicted == wanted[r.doc_id] for r in got if r.doc_id in wanted]
    assert np.mean(right) > 0.97
    kept = {r.doc_id for r in quality.keep_good_texts(table(spark, tested), model).collect()}
    assert kept == {r.doc_id for r in got if r.score >= 0.5}


def test_likelihood_counts_and_gain(spark):
    rows = [(i, t) for i, t, _ in made_up()]
    learned = table(spark, rows[:250])
    counts = recurrent.stored(recurrent.count_words(learned), "counts")
    model = recurrent.train(learned, counts)
    tested = rows[250:] + ODD
    got = recurrent.score_texts(table(spark, tested).select("doc_id", "text"), model, counts).collect()
    assert len(got) == len(tested)
    c = Counter(w for _, t in rows[:250] for w in [*t.encode().lower().split(), b""])
    total = sum(c.values()) + len(c) + 1
    wanted = Counter()
    for i, text in tested:
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(np.log10((c[w] + 1) / total) for w in words)
        wanted[i, len(words), sum(c[w] > 0 for w in words), round(float(base), 6)] += 1
    assert wanted == Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id >= 250]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert recurrent.score_texts(table(spark, []).select("doc_id", "text"), model, counts).count() == 0


def test_likelihood_trains_on_every_text(spark, monkeypatch):
    learned = table(spark, [(i, t) for i, t, _ in made_up()] + ODD)
    rounds = []
    monkeypatch.setattr(recurrent, "train_round", lambda df, model, text, rate: rounds.append(df))
    recurrent.train(learned, recurrent.count_words(learned))
    trained = Counter(r.text for df in rounds[1:] for r in df.select("text").collect())
    assert trained == Counter(r.text for r in learned.select("text").collect())
    # Only the chosen texts reach the one task that trains first.
    assert rounds[0].rdd.getNumPartitions() == 1
    assert "Exchange" in rounds[0]._jdf.queryExecution().executedPlan().toString()


def test_likelihood_gradients():
    """The way back against finite differences of one window's loss."""
    model = recurrent.LanguageModel(10, 3, [b"", b"a", b"b"], np.array([4, 3, 3]), np.zeros(recurrent.ENDINGS), np.zeros(recurrent.ENDINGS))
    model.start()
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    states = np.random.default_rng(0).normal(size=(5, recurrent.HIDDEN))
    target = np.array([0, 1, 2, 1, recurrent.CLASSES * recurrent.CLASS_WORDS + 3])
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    recurrent.predict(w, states, target, grads)
    for name, at in (("classes", (3, 0)), ("inner", (0, 2, 1)), ("class_bias", (0,)), ("inner_bias", (0, 1))):
        losses = []
        for step in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += step
            losses.append(-recurrent.predict(moved, states, target)[0].sum())
        assert np.isclose((losses[0] - losses[1]) / 2e-5, grads[name][at], atol=1e-5)
