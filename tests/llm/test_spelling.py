"""Spelling variants against a brute-force version over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from hirelake.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def plain_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows):
    counts = Counter()
    for _, text in rows:
        for run in RUN.findall(text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in words.items():
        near = [(-m, other) for other, m in words.items() if plain_near(word, other)]
        form = min(near)[1] if near and -min(near)[0] >= 2 * n else None
        found[word] = (form, n, len(near), words.get(form))
    rows = []
    for word, (form, n, near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.append((word, form, root, n, near, form_n))
    return sorted(rows)


def test_equals_brute_force(spark):
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.choice([4, 5, 6, 7, 9, 12]))) for _ in range(60)] + ["Größe", "aaaaaa"]
    rows = []
    for doc in range(150):
        words = rng.choices(stems, weights=[1 / (i + 1) for i in range(len(stems))], k=60)
        rows.append((doc, rng.choice([" ", "1", "Ł", ", "]).join(words).swapcase() if doc % 3 else " ".join(words)))
    rows += [(None, "aaaaa aaaaab Überzug überzug " * 4), (7, None), (8, ""), (9, "aaaaa " * 5), (9, "aaaaa " * 5)]
    rows += [(12, "q" * 150 + w + "q" * 99 + " " + "q" * 250 + " ") for w in ("x", "x", "x", "", "y", "y", "y")]
    rows += [(10, "z" * 60_000 + " ") for _ in range(3)] + [(11, "z" * 59_999 + " naïve naïf× " * 3) for _ in range(3)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    got = spelling.spelling_variants(df).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[0]) == plain(rows)


def test_chain_of_forms_ends_at_the_commonest(spark):
    chain = [("abcdefgh"[:5] + "x" * i, 3 * 2 ** (9 - i)) for i in range(10)]
    df = spark.createDataFrame([(1, " ".join([w] * n)) for w, n in chain], "doc_id long, text string")
    got = spelling.spelling_variants(df).collect()
    assert {r.root for r in got} == {"abcde"} and len(got) == 10


def test_keys_of_words_are_never_broadcast(spark, tmp_path):
    """Each word gives many keys, which a stored table's size doesn't show."""
    spark.createDataFrame([("abcde", 9), ("abcdf", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert near.count() == 2
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(df).count() == 0
