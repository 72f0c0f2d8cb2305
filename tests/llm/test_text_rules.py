"""Word rules, tokenisation and packing against plain code, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidemark.llm import bpe, packing, repetition, token_totals
from tidemark.llm.pretokens import PATTERN

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e " * 40, "é日本 😀 it's we'll 'tis", "x" * 20_000, "\n\nword\n\nword\n",
             "| # | $ |", "the cat sat on the mat and the cat sat on the mat again today"]


def documents(spark, texts):
    rows = [(k, text, "en", "made-up", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, __row long")


def test_repetition_measures_equal_plain_counts(spark):
    random.seed(4)
    texts = ODD_TEXTS + [" ".join(random.choices("abcd", k=random.randint(0, 60))) for _ in range(50)]
    rows = repetition.repetition_report(documents(spark, texts), ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_repeat_words"] == len(repeated)
        assert row["n_dup_lines"] == sum(n - 1 for n in lines.values())
        assert not (row["kept"] and row["base_failed"])


def test_good_documents_keep_all_columns(spark):
    docs = documents(spark, [*ODD_TEXTS, " ".join(f"word{k}" for k in range(30))])
    kept = repetition.good_documents(docs).collect()
    assert [row["doc_id"] for row in kept if row["doc_id"] == len(ODD_TEXTS)]
    assert repetition.good_documents(docs).columns == docs.columns
    assert repetition.good_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_transducer_equals_reference_encoder(name):
    import tiktoken

    path = bpe.vocabulary(name)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    random.seed(6)
    signs = [*"abcdeshtr '\n\t.,-=1é²日😀", "  ", " the", "ing", "tion", "'ll"]
    texts = [text or "" for text in ODD_TEXTS] + ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)]
    codec = bpe.Codec(path)
    ids, bounds = codec.encode(pa.array(texts))
    for text, begin, end in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[begin:end].tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids[begin:end]) == text.encode()


def test_utf8_stream_joins_cut_characters():
    text = "é日😀a" * 5
    for size in range(1, 8):
        stream, data = bpe.Utf8Stream(), text.encode()
        assert "".join([*(stream.push(data[k:k + size]) for k in range(0, len(data), size)),
                        stream.push(b"", final=True)]) == text
    stream = bpe.Utf8Stream()
    assert stream.push(b"ok\xe6\x97") + stream.push(b"", final=True) == "ok�"


def test_encoded_texts_decode_to_themselves(spark):
    path = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = documents(spark, ODD_TEXTS).select("doc_id", "text")
    back = bpe.decode_texts(bpe.encode_texts(docs, path).drop("text"), path, chunk=3).collect()
    assert {row["doc_id"]: row["text"] for row in back} == {k: text or "" for k, text in enumerate(ODD_TEXTS)}
    for row in bpe.round_trip_digests(docs, path, chunk=3).collect():
        assert row["decoded_sha256"] == hashlib.sha256((ODD_TEXTS[row["doc_id"]] or "").encode()).hexdigest()


def test_best_fit_fills_bins_within_capacity():
    random.seed(8)
    sizes = [random.randint(1, 100) for _ in range(2000)]
    bins = packing.best_fit(sizes, 100)
    assert sorted(item for items in bins for item in items) == list(range(2000))
    assert max(sum(sizes[item] for item in items) for items in bins) <= 100
    assert len(bins) <= 1.02 * sum(sizes) / 100 + 1


def test_packed_documents_are_whole_and_gapless(spark):
    texts = ODD_TEXTS + [" ".join(f"word{k}" for k in range(n)) for n in range(0, 3000, 150)]
    docs = documents(spark, texts).repartition(4)
    rows = packing.pack_documents(docs, bpe.vocabulary("byte_bpe_50k.json"), length=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    assert len(by_doc) == len(texts)
    for pieces in by_doc.values():
        pieces.sort()
        assert [piece for piece, _, _ in pieces] == list(range(len(pieces)))
        assert all(a[1] + a[2] == b[1] for a, b in zip(pieces, pieces[1:])) and pieces[0][1] == 0
        assert all(length == 512 for _, _, length in pieces[1:])
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(places, places[1:]))
        assert sum(length for _, length in places) <= 512
    assert packing.pack_documents(docs.limit(0), bpe.vocabulary("byte_bpe_50k.json")).count() == 0


def test_token_ledger_adds_takes_back_and_commits_once(spark, tmp_path):
    tokenizer = bpe.vocabulary("byte_bpe_50k.json")
    ledger = token_totals.TokenLedger(spark, str(tmp_path / "ledger"))
    assert ledger.totals().count() == 0
    schema = "op string, source string, lang string, text string, old_source string, old_lang string, old_text string"
    first = [("insert", "a", "en", "one two", None, None, None), ("insert", "a", "en", "three", None, None, None),
             ("insert", None, None, None, None, None, None), ("insert", "b", "de", "eins", None, None, None)]
    second = [("delete", None, None, None, "b", "de", "eins"), ("revise", "a", "fr", "un deux trois", "a", "en", "one two")]
    for batch, rows in (("1", first), ("2", second), ("2", second), ("1", first)):
        changes = token_totals.signed_changes(spark.createDataFrame(rows, schema))
        committed = ledger.commit(batch, changes, tokenizer, "v1")
    assert not committed
    found = {(row["source"], row["lang"]): (row["n_docs"], row["n_tokens"]) for row in ledger.totals().collect()}
    sizes = {row["text"]: row["n"] for row in bpe.encode_texts(
        spark.createDataFrame([("three",), ("un deux trois",)], "text string"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).selectExpr("text", "size(ids) as n").collect()}
    assert found == {("a", "en"): (1, sizes["three"]), ("a", "fr"): (1, sizes["un deux trois"]), (None, None): (1, 0)}


def test_totals_after_all_changes_equal_a_recount(spark):
    texts = [*ODD_TEXTS, *(f"text number {k} of many" for k in range(400))]
    docs = documents(spark, texts)
    batches = dict(token_totals.change_batches(docs))
    assert {row["op"] for row in batches["corrections"].select("op").distinct().collect()} == {"revise", "delete", "insert"}
    versions = {"one": bpe.vocabulary("byte_bpe_50k.json"), "multi": bpe.vocabulary("byte_bpe_multi_50k.tiktoken")}
    sizes = bpe.encode_texts(docs, versions["multi"]).selectExpr("sum(size(ids))").head()[0]
    assert token_totals.count_tokens(docs, versions["multi"]).agg({"n_tokens": "sum"}).head()[0] == sizes
    found = {tuple(row) for row in token_totals.token_totals(docs, versions).select("lang", "tokenizer_version", "n_docs", "n_tokens").collect()}
    assert found == {("en", name, len(texts), token_totals.count_tokens(docs, path).agg({"n_tokens": "sum"}).head()[0])
                     for name, path in versions.items()}
