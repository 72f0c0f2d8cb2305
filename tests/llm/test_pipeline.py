"""The stages of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline

EXTRA = "n_removed int, n_lines int, __row int, `a.b` int, __lines string, kept int, others int"


def documents(spark, texts):
    rows = [(k, text, "en", "web", None if text is None else len(text), *[k] * 4, "x", k, k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(words))


def test_stages_decide_and_keep_columns_of_any_name(spark):
    passage = prose(60, 1)
    texts = [prose(80, 2), prose(80, 2), f"{prose(40, 3)}\n{passage}", f"{prose(40, 4)}\n{passage}", passage,
             prose(50, 5) + " write to someone@example.org", None, "", "spam " * 50]
    docs, kept = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        changed = stage(spark, docs, "")
        assert changed.columns == docs.columns
        rows = {row["doc_id"]: row for row in changed.collect()}
        for doc_id, row in rows.items():
            assert row[5:] == (*[doc_id] * 4, "x", doc_id, doc_id) and row["n_chars"] == len(row["text"])
        docs, kept = changed, [*kept, sorted(rows)]
    assert kept == [[0, 1, 2, 3, 4, 5], [0, 2, 3, 5], [0, 2, 3, 5], [0, 2, 3, 5]]
    assert passage in rows[2]["text"] and passage not in rows[3]["text"] and "[email]" in rows[5]["text"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(row["doc_id"] for row in packed.collect()) == [0, 2, 3, 5]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    assert stage(spark, documents(spark, []), "").count() == 0
