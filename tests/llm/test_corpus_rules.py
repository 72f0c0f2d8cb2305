"""Operators that compare documents with each other, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import class_lm, embedding_dedup, language_crf, line_dedup, near_dedup, personal_data
from tidemark.operators.components import components

ODD_TEXTS = [None, "", " \n ", "one word", "one word", "long " * 5000]


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(k, text, k % 3) for k, text in enumerate(texts)], "doc_id long, text string, size int")


def test_components_reach_the_smallest_node(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(3, 90), (90, 91), (5, 5), (None, 7)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, 3: 3, 90: 3, 91: 3}


def test_near_duplicates_equal_pairwise_similarity(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        words = prose(200, seed).split()
        for edits in (0, 0, 1, 3, 8, 25):
            changed = list(words)
            for at in rng.sample(range(200), edits):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    rows = near_dedup.near_duplicate_groups(documents(spark, texts)).collect()
    group = {row["doc_id"]: row["group_id"] for row in rows}
    sets = [set(zip(*[(text or "").lower().split()[k:] for k in range(5)])) for text in texts]
    parent = list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(6, len(texts)):
        for b in range(6, a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert [group[k] for k in range(6, len(texts))] == [root(k) for k in range(6, len(texts))]
    assert [group[k] for k in range(6)] == [0, 1, 2, 3, 3, 5]
    assert sum(row["kept"] for row in rows) == len(set(group.values()))


def test_no_link_within_a_bucket_is_lost(spark):
    """Overlapping excerpts match several compared texts each; every group must still come out whole."""
    rng = random.Random(5)
    words = prose(6000, 77).split()
    starts = sorted(rng.sample(range(5800), 250))
    base = near_dedup.with_bands(documents(spark, [" ".join(words[at:at + 200]) for at in starts])).selectExpr(
        "doc_id as __row", "text", "__content", "array(1L) as __bands")
    groups = {row["node"]: row["component"] for row in near_dedup.similar_contents(base).collect()}
    contents = [row["__content"] for row in base.orderBy("__row").collect()]
    found = [groups.get(content, content) for content in contents]
    for left, right, a, b in zip(starts, starts[1:], found, found[1:]):
        shared = 196 - (right - left)
        assert (a == b) == (shared >= 0.8 * (392 - shared))


def test_much_edited_copies_are_not_compared_with_each_other(spark, monkeypatch):
    """All copies share a bucket and most of their words, but only two are similar enough."""
    rng = random.Random(6)
    words = prose(200, 78).split()
    texts = []
    for copy in range(100):
        changed = list(words)
        for at in rng.sample(range(200), 10):
            changed[at] = f"edit{copy}at{at}"
        texts.append(" ".join(changed))
    texts.append(texts[40] + " end")
    base = near_dedup.with_bands(documents(spark, texts)).selectExpr("doc_id as __row", "text", "__content", "array(1L) as __bands")
    measured, sizes = near_dedup._measured, []

    def counted(pairs, bodies):
        sizes.append(pairs.count())
        return measured(pairs, bodies)

    monkeypatch.setattr(near_dedup, "_measured", counted)
    linked = {row["node"] for row in near_dedup.similar_contents(base).collect()}
    assert linked == {row["__content"] for row in base.where("__row in (40, 100)").collect()}
    assert sum(sizes) <= 2 * len(texts)


def test_repeated_passages_go_and_first_copies_stay(spark):
    passage = "\n".join(prose(n, n) for n in (20, 4, 15))
    texts = ODD_TEXTS + [prose(30, 1) + "\n" + passage, passage + "\n" + prose(30, 2), prose(30, 3) + "\nshort line", "short line",
                         prose(12, 4) + "\n\n" + prose(12, 4)]
    rows = {row["doc_id"]: row for row in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0]["text"] is None and rows[6]["text"] == texts[6]
    assert rows[7]["text"] == prose(30, 2) and rows[7]["n_removed"] == 3
    assert rows[8]["text"] == texts[8] and rows[9]["text"] == texts[9]
    assert rows[10]["text"] == prose(12, 4) + "\n"
    assert [rows[k]["text"] for k in range(6)] == texts[:6]
    assert line_dedup.without_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_personal_data_spans_and_masks(spark):
    # Addresses and numbers are made up; the card number is a published test number.
    texts = ODD_TEXTS + ["write to ann@example.org or +1 (607) 555-0195.", "card 4111 1111 1111 1111, host 10.0.0.1 and 10.0.0.999",
                         "a@b.c%d@e.f " * 3, "9" * 30_000, "é" * 50 + " x@y.zz"]
    docs = documents(spark, texts)
    rows = {row["doc_id"]: row for row in personal_data.personal_data_report(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[6]["spans"] == "email:9:24,phone:28:45" and rows[6]["n_phone"] == 1
    assert (rows[7]["n_card"], rows[7]["n_ip"]) == (1, 1)
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for k in (8, 10):
        assert rows[k]["n_email"] == len(list(re.finditer(email, texts[k])))
    hidden = {row["doc_id"]: row["text"] for row in personal_data.masked(docs).collect()}
    assert hidden[6] == "write to [email] or [phone]."
    assert hidden[10] == "é" * 50 + " [email]" and [hidden[k] for k in range(6)] == texts[:6]


def test_voter_reliabilities_follow_agreement():
    chances = personal_data.reliabilities([((1, 1, 0, 1), 80), ((-1, -1, 0, -1), 60), ((1, 1, 1, -1), 5), ((-1, 1, -1, -1), 5)])
    assert chances[0] > 0.9 and chances[1] < 0.1 and chances[3] < chances[2]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres + 0.08 * rng.normal(size=centres.shape) for _ in range(20)])
    rows = [(k, [float(x) for x in vector], k % 2) for k, vector in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, rows[0][1], None), (1004, [1.0], 0),
           (1005, [None] + [1.0] * 15, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {row["vec_id"]: row for row in embedding_dedup.linked_embeddings(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    expected = linked.sum(axis=1) - 1
    assert sum(found[k]["n_links"] for k in range(len(unit))) >= 0.99 * expected.sum() > 0
    assert all(found[k]["n_links"] <= expected[k] for k in range(len(unit)))
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k, _, _ in odd)
    assert all(row["kept"] == (row["component_id"] == row["vec_id"]) for row in found.values())


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [1.0, 2.0, float(k % 5)] + [0.5] * (k % 2), "a") for k in range(30)] + [(90, [3.0, 1.0], "a"), (91, [3.0, 1.0], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found = {row["vec_id"]: row for row in embedding_dedup.linked_embeddings(table).collect()}
    assert found[90]["n_links"] == found[91]["n_links"] == 1 and found[90]["kept"] and not found[91]["kept"]
    assert all(found[k]["n_links"] >= 2 for k in range(30))


def test_sign_codes_and_factors_are_stored(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0, 2.0, -3.0], "a")], "__row long, vec_id long, embedding array<double>, label string")
    row = embedding_dedup._with_codes(vectors).head()
    turned = np.array([1, 2, -3]) / np.sqrt(14) @ embedding_dedup.rotation(3, 0)
    assert np.unpackbits(np.frombuffer(row["signs"], dtype=np.uint8), count=3).tolist() == (turned > 0).tolist()
    assert row["factor"] == pytest.approx(turned @ np.sign(turned) / np.sqrt(3))


def test_exchange_finds_alternating_classes():
    counts = np.zeros((8, 8))
    counts[:4, 4:], counts[4:, :4] = np.random.default_rng(7).poisson(20, size=(2, 4, 4))
    member = class_lm.exchange_classes(counts, classes=2)
    assert len(set(member[:4])) == len(set(member[4:])) == 1 and member[0] != member[4]


def test_class_scores_are_probabilities_and_beat_single_words(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice(["ka", "ke", "ki"]) + " " + rng.choice(["mo", "mu"]) for _ in range(40)) for _ in range(60)]
    rows = class_lm.class_scores(documents(spark, texts), "doc_id % 5 = 0").collect()
    assert len(rows) == len(texts) and all(row["score"] < 0 and row["n_known"] <= row["n_tokens"] for row in rows)
    unseen = [row for row in rows if row["held_out"] and row["doc_id"] >= 6]
    assert sum(row["score"] for row in unseen) > sum(row["base_score"] for row in unseen)
    assert {row["n_tokens"] for row in rows if row["doc_id"] < 3} == {1}


def test_every_repeated_word_chooses_its_own_class(spark):
    rng = random.Random(11)
    one, two = ([f"{sign}{k}end" for k in range(1500)] for sign in "ab")
    texts = [" ".join(f"{rng.choice(one)} {rng.choice(two)}" for _ in range(400)) for _ in range(100)]
    rows = class_lm.class_scores(documents(spark, texts), "doc_id % 10 = 0").where("held_out").collect()
    # Words alternate between two groups of 1,500, so each is one of 1,500 and not of 3,000.
    assert sum(row["score"] for row in rows) / sum(row["n_tokens"] for row in rows) > -np.log10(1500) - 0.06


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    signs = {"aa": "abcde", "bb": "uvwxyz"}
    rows = [(k, " ".join("".join(rng.choices(signs[lang], k=5)) for _ in range(rng.randint(3, 200))), lang)
            for k, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 !!", None), (502, "", "bb")],
                                 "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(labelled):
    found = {row["doc_id"]: row for row in language_crf.predict_languages(labelled, "doc_id % 4 = 2").collect()}
    truth = {row["doc_id"]: row["lang"] for row in labelled.collect()}
    assert all(found[k]["lang_pred"] == truth[k] for k in range(120))
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (500, 501, 502))
    nothing = language_crf.predict_languages(labelled.where("lang is null"), "false").collect()
    assert {row["lang_pred"] for row in nothing} == {"und"}


def test_every_language_is_learned(spark):
    letters = "abcdefghi"
    rows = [(k, " ".join(f"{letters[k % 70 // 9]}{letters[k % 70 % 9]}" * 2 + x for x in "klmn"), f"l{k % 70}") for k in range(280)]
    found = language_crf.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "false").collect()
    assert {row["doc_id"]: row["lang_pred"] for row in found} == {k: lang for k, _, lang in rows}


def test_code_switched_words_get_their_own_language(labelled):
    field = language_crf.train(labelled)
    words = ["abcab"] * 70 + ["uvwxy"] * 70 + ["edcba"] * 70
    assert language_crf.label_words(field, " ".join(words)) == ["aa"] * 70 + ["bb"] * 70 + ["aa"] * 70
