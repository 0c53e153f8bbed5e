"""Corpus operators against brute force, on small rows made up here, odd ones among them."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from clinilake.llm import (decontamination, language, packing, passages, quality_classifier, quality_rules, similar_documents,
                           store, token_files, tokens, warc)

SCHEMA = "doc_id long, text string, lang string, score string"  # score: a name that results use too
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list:
    """Invented words; copies, near copies, a shared passage, and texts that are empty, NULL, short or long."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéghiß", k=draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = prose(200).split(" "), prose(40)
    near = [*base[:100], "other", *base[101:]]
    return [" ".join(base), " ".join(base), " ".join(near), None, "", "  \n ", "one", "one two", "Don't  stop\n\n<|endoftext|> 12½ ",
            f"{prose(60)} {passage} {prose(50)}", f"{prose(30)}\n{passage}\n{prose(20)}", "ab " * 300, prose(9000), "日本語 ①", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "a text without an id", "xx", "clash")], SCHEMA).repartition(3).cache()


def texts_by_id(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_counts_and_packs_as_the_vocabulary_library(spark, docs, tmp_path_factory):
    own = Tokenizer.from_file(VOCABULARY)
    expected = {i: own.encode(t, add_special_tokens=False).ids for i, t in texts_by_id(docs).items()}
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, VOCABULARY).collect()} == {i: len(x) for i, x in expected.items()}

    pieces, sequences = {}, {}
    for r in packing.pack(docs, VOCABULARY).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, found in pieces.items():
        assert b"".join(ids for _, ids in sorted(found)) == b"".join(x.to_bytes(4, "little") for x in [*expected[i], 0])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024

    path = store.new_folder(spark, "test-tokens")
    token_files.write_tokens(docs, VOCABULARY, path)
    assert {r.doc_id: r.token_ids for r in token_files.read_tokens(spark, path).collect()} == {i: [*x, 0] for i, x in expected.items()}
    at = 0
    for r in sorted(token_files.token_positions(spark, path).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        assert r.start == at
        at += r.n_tokens


def test_groups_near_copies(docs):
    sets = {}
    for i, text in texts_by_id(docs).items():
        words = text.split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs).collect()}
    for i, own in sets.items():
        linked = [j for j, s in sets.items() if own and i is not None and j is not None and 100 * len(own & s) >= 90 * len(own | s)]
        assert found[i] == (len(own), min(linked, default=i))


def test_groups_long_chains_of_near_copies(spark, monkeypatch):
    """Each text of a chain is near the next ones only, and all share more tokens than are paired one by one."""
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", 32)
    draw = random.Random(8)
    texts = []
    for chain in range(2):
        words = [f"{chain}{draw.random()}" for _ in range(300)]
        for step in range(150):
            texts.append(" ".join(words))
            words[2 * step if step % 75 else 299] = f"new{draw.random()}"
    texts += [" ".join([*texts[0].split(" ")[:150], *(f"{draw.random()}" for _ in range(150))]) for _ in range(100)]  # half like the first
    order = draw.sample(range(len(texts)), len(texts))
    sets = [frozenset(zip(w, w[1:], w[2:])) for w in (t.split(" ") for t in texts)]
    root = list(range(len(texts)))
    for i in order:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [root[i] if r == root[j] else r for r in root]
    smallest = {}
    for i, r in enumerate(root):
        smallest[r] = min(smallest.get(r, order[i]), order[i])
    docs = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in similar_documents.similar_documents(docs).collect()}
    assert found == {order[i]: smallest[r] for i, r in enumerate(root)}


def test_cuts_what_starts_earlier(docs):
    seen, expected = set(), {}
    by_id = texts_by_id(docs)
    for i in sorted(k for k in by_id if k is not None):
        data = by_id[i].encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        expected[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = {r.doc_id: bytes(r.kept) for r in passages.cut_repeats(docs).collect()}
    assert found.pop(None) == by_id[None].encode()
    assert found == expected


def test_rows_that_share_an_id_lose_no_text(spark):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choices("abcdefg ", k=n))
    passage, other = prose(300), prose(200)
    rows = [(1, passage), (1, passage), (1, passage), (2, prose(50) + passage), (3, other), (3, other + prose(150)), (4, None), (4, "")]
    found = passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found if r.doc_id == 1) == [(300, 0), (300, 300), (300, 300)]
    assert [bytes(r.kept).decode() for r in found if r.doc_id == 2] == [rows[3][1][:50]]
    assert sum(r.n_removed for r in found if r.doc_id == 3) == 200
    assert len(found) == len(rows)


def test_finds_items_in_documents(spark, docs):
    inside = made_up_texts()[12].split(" ")
    items = spark.createDataFrame([(1, " ".join(inside[4000:4030])), (2, "never seen words in any of the texts"), (3, None), (4, "one two")],
                                  "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in decontamination.find_leaks(docs, items).collect()] == [(12, 1, 1.0)]


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 40, "<p>é</p>" * 40, "short", "short", None, "", "a\r\n\r\nb" * 30]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i}", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    path = store.new_folder(spark, "test-archives")
    warc.write_archives(pages.repartition(2), path)
    read = {r.page_id: r for r in warc.read_records(warc.index_archives(spark, path)).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (read[i].record_type, read[i].refers_to) == (("revisit", 0) if i == 1 else ("response", None))
        assert read[i].payload is None if i == 1 else bytes(read[i].payload) == data
        assert read[i].url == (None if i == 2 else f"http://example.org/{i}")


def test_models_on_held_out_rows(spark):
    """Texts of two invented languages; junk has symbols behind its words."""
    draw = random.Random(3)
    speak = lambda letters, end="": " ".join("".join(draw.choices(letters, k=5)) + end for _ in range(80))
    rows = [(i, speak("abcde" if i % 2 else "vwxyz", "###" if i % 5 == 0 else ""), "ab" if i % 2 else "vw", i % 5 > 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    labels = docs.selectExpr("doc_id", "int(good) quality").where("doc_id < 120")

    model = language.fit_languages(docs.where("doc_id < 120"))
    assert all(r.lang_pred == ("ab" if r.doc_id % 2 else "vw") for r in language.predict_languages(docs, model).collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_languages(odd, model).collect()} == {"und"}

    scored = quality_classifier.classify(docs, quality_classifier.fit_classifier(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id % 5 > 0) for r in scored if r.doc_id >= 120)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in quality_rules.quality_rules(docs, labels).collect())
    assert not any(r.kept for r in quality_rules.quality_rules(odd, labels).collect())


def test_empty_tables(spark, docs):
    none = docs.where("doc_id = -1")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (tokens.count_tokens(none, VOCABULARY), packing.pack(none, VOCABULARY), similar_documents.similar_documents(none),
                  passages.cut_repeats(none), decontamination.find_leaks(docs, items), quality_rules.quality_rules(none, labels),
                  language.predict_languages(none, language.fit_languages(none)),
                  quality_classifier.classify(none, quality_classifier.fit_classifier(none, labels))):
        assert found.count() == 0
