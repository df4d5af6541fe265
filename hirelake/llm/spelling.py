"""Groups of spelling variants by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  The shorter word gives two disjoint chunks, its halves; one edit
leaves one of them whole, moved by one place at most.  The other word gives the
grams of that length at those places, so near words meet in an equality join.

In a large vocabulary far too many words share a half.  The edit then lies in
the rest of both words, so the rest is treated the same way again: cut into two
chunks, of which one stays whole.  Near words thus agree on three quarters of
their letters before they are compared."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import map_batches, slices, stored

MIN_LETTERS = 5
MIN_COUNT = 3
HELD_WORDS = 200_000
LONG_WORD = 100

# Latin-1 has every letter of a word in one byte: A-Z become a-z, all else but À to ÿ a space.
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 192 else 32 for b in range(256))
OTHER = re.compile("[^\x00-\xff]")


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters in a text, in order, lower-cased and in Latin-1."""
    return OTHER.sub(" ", text).encode("latin-1").translate(LETTERS).split()


def count_words(
    df: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word, n`` for all words of all texts that occur often enough.

    A task adds up what it reads and passes its counts on whenever it holds
    ``HELD_WORDS`` different words, so frequent words give few rows."""

    def run(batches):
        held: Counter = Counter()
        for batch in slices(batches, 1000):
            for body in batch.column(0):
                held.update([word for word in letter_runs(body.as_py() or "") if len(word) >= min_letters])
                if len(held) >= HELD_WORDS:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    def counted(held):
        words = pa.array([w.decode("latin-1") for w in held], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

    counts = map_batches(df.select(F.col(text).alias("text")), run, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(word: Column, begin: Column, end: Column) -> Column:
    return F.substring(word, begin + 1, end - begin)


def _keys(word: Column, size: Column, shift: int) -> Column:
    """Hashes under which ``word`` meets words of ``size`` letters, ``shift``
    letters fewer than its own.

    The four quarters of the shorter word end at ``cuts``.  Each key leaves out
    the quarter that holds the edit; later quarters are moved by ``shift``."""
    half = F.floor(size / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((size - half) / 2).cast("int"), size]
    keys = []
    for edited in range(4):
        before = _part(word, cuts[0], cuts[edited])
        after = _part(word, cuts[edited + 1] + shift, cuts[4] + shift)
        keys.append(F.xxhash64(size, F.lit(edited), before, after))
    return F.array(*keys)


def _one_edit(word: Column, longer: Column) -> Column:
    """Whether one replaced letter, or one more in ``longer``, tells them apart.

    Spark's edit distance takes quadratic time, so long words are compared
    behind their first difference instead."""
    differs = F.zip_with(F.split(word, ""), F.split(longer, ""), lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True).cast("int")
    replaced = (F.char_length(word) == F.char_length(longer)).cast("int")
    rest = F.char_length(longer)
    same_rest = F.substring(word, first + replaced, rest) == F.substring(longer, first + 1, rest)
    return F.when(F.char_length(longer) <= LONG_WORD, F.levenshtein(word, longer, 1) == 1).otherwise(
        (first > 0) & same_rest
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for each ordered pair of near words in
    ``words(word, n)``, whose words are distinct, not null and have at least
    four letters."""
    letters = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_keys(F.col("word"), letters, 0)).alias("key"))
    grams = words.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"),
        F.explode(F.concat(_keys(F.col("word"), letters, 0), _keys(F.col("word"), letters - 1, 1))).alias("key"),
    )
    # Exploded rows aren't in the planner's size estimates, which would let it broadcast them.
    met = chunks.join(grams.hint("merge"), "key").where(_one_edit(F.col("word"), F.col("other"))).drop("key")
    same_length = F.char_length("word") == F.char_length("other")
    # A replaced letter leaves just one key; an inserted one can leave several.
    longer = met.where(~same_length).distinct()
    back = longer.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                         F.col("word").alias("other"), F.col("n").alias("other_n"))
    return met.where(same_length).unionByName(longer).unionByName(back)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word of ``forms(word, form)``, whose forms lead
    nowhere in circles.  Each round doubles the number of steps followed."""
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(
    df: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = 2
) -> DataFrame:
    """The words of all texts with the commoner spelling each may stand for.

    Words are runs of A-Z, a-z and the characters from À to ÿ; only A-Z are
    lower-cased.  Those of at least ``min_letters`` letters that occur
    ``min_count`` times count.  Returns ``word``, ``form`` (the near word with the
    largest count, ties to the smallest, if it occurs at least ``ratio`` times as
    often; else null), ``root`` (the last word reached by following forms), ``n``,
    ``n_near`` and ``form_n``.

    Null and empty texts have no words and an empty table gives an empty result.
    Repeated rows count each time.  Other columns are not read.  ``min_letters`` must be at least 4."""
    words = stored(count_words(df, text, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    return formed.join(follow_forms(formed).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
