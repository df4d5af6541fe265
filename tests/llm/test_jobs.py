"""The whole pipeline and the held-out folds, over stored tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import jobs, language


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_pipeline_keeps_good_texts_once_and_packs_them(spark, sf01):
    root = sf01  # the smallest tables have a dozen poor texts, too few to learn from
    packed = corpus_pipeline.run(spark, root).collect()
    documents = {r.doc_id: r for r in jobs.table(spark, root, "documents").collect()}
    kept = {r.doc_id for r in packed}
    texts = [documents[i].text for i in kept]
    assert len(texts) == len(set(texts))

    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048

    marks = {r.doc_id: r.quality for r in jobs.table(spark, root, "labels").collect()}
    poor = [i for i, mark in marks.items() if mark == 0]
    assert poor and len(kept & set(poor)) <= 0.05 * len(poor)
    groups = {r.doc_id: r.component_id for r in jobs.group_near_duplicates(spark, root).collect()}
    good = {groups[i] for i, mark in marks.items() if mark == 1}
    assert len(good & {groups[i] for i in kept}) >= 0.95 * len(good)


def test_held_out_labels_are_never_learned(spark, root, scratch):
    """Languages and quality marks of the held-out rows are replaced by made-up ones."""
    documents, labels = jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels")
    hidden = F.when(jobs.in_fold(4, 2), F.lit("made up")).otherwise(F.col("lang"))
    documents.withColumn("lang", hidden).write.parquet(f"{scratch}/documents.parquet")
    flipped = F.when(jobs.in_fold(3, 1), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped.cast(labels.schema["quality"].dataType)).write.parquet(f"{scratch}/labels.parquet")

    for job, column in ((jobs.identify_languages, "lang_pred"), (jobs.score_document_quality, "predicted")):
        before, after = ({r.doc_id: r for r in job(spark, folder).collect()} for folder in (root, scratch))
        assert any(r.held_out for r in before.values()) and before.keys() == after.keys()
        assert all(r[column] == after[i][column] and r.score == pytest.approx(after[i].score, abs=1e-6) for i, r in before.items())


def test_language_sample_is_bounded_but_keeps_every_language(spark):
    """Made-up texts."""
    rows = [("a", f"{i} " + "word " * 1000) for i in range(200)] + [("b", "x" * 300_000), ("b", "y" * 200_000), ("c", ""), (None, "z")]
    sample = language.training_sample(spark.createDataFrame(rows, "lang string, text string"), "text", "lang", 400, 100_000)
    assert {name for name, _ in sample} == {"a", "b", "c"}
    assert sum(len(text) for name, text in sample if name == "a") < 300_000
    assert ("b", "y" * 200_000) in sample
