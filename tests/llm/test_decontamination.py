"""Benchmark passages in documents against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re

from hirelake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, item_id string, words int"


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lowered)


def plain(documents, items, length=10):
    cut = []
    for item, text in items:
        words = words_of(text)
        n = min(len(words), length)
        cut += [(item, words[i : i + n]) for i in range(len(words) - n + 1) if n]
    rows = []
    for doc, text in documents:
        words, hit, found = words_of(text), set(), set()
        for item, window in cut:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((str(doc), len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(rows)


def check(spark, documents, items):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, doc_id int")
    got = decontamination.contaminated_words(df, benchmark).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain(documents, items)


def test_equals_brute_force(spark):
    """Made-up words from a small vocabulary, so that parts of windows are common."""
    rng = random.Random(1)
    vocabulary = ["the", "of", "Été", "a1", "żółw", "日本", "x", "Stone", "river", "and"]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([3, 9, 10, 11, 40])))) for i in range(30)]
    documents = []
    for i in range(60):
        words = say(rng.choice([0, 5, 30, 200]))
        for _ in range(i % 4):
            passage = items[rng.randrange(30)][1].upper().replace("É", "É").split()
            words[len(words) // 2 : len(words) // 2] = passage[: rng.choice([8, 10, 40])]
        documents.append((i, rng.choice([" ", ", ", "\n- "]).join(words)))
    check(spark, documents, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (10, passage), (9, passage.title()), (None, "lonely words without id"), (3, None), (4, ""),
             (5, "?!"), (6, "single"), (7, "two words"), (1, "another text of the same item")]
    documents = [
        (1, None), (2, ""), (3, " .,"), (4, passage), (4, passage), (None, passage), (5, "Single"), (6, "singles"),
        (7, "two, words two words"), (8, "lonely words without id"), (9, passage.replace(" ", "\t- ")),
        (10, "ten eleven twelve"), (11, ("filler " * 50_000 + passage + " ") * 2), (12, "single " * 3000),
        (13, "text of the same item another text of the same item"), (14, "w" * 300_000),
    ]
    check(spark, documents, items)


def test_empty_tables(spark):
    check(spark, [(1, "some words")], [])
    check(spark, [], [(1, "some words")])
