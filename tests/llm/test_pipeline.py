"""The corpus pipeline and the jobs on small folders of tables, with odd rows made up here."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clinilake.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables whose columns have names that the operators use too."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    item, passage = prose(30), prose(60)
    texts = [prose(120) for _ in range(60)]
    texts[1] = texts[0]
    texts[2] = texts[0] + " more"
    texts[3], texts[4] = f"{prose(80)} {passage} {prose(80)}", f"{prose(80)} {passage} {prose(80)}"
    texts[5] = f"{prose(100)} {item} {prose(100)}"
    texts[6:10] = [None, "", "### " * 100, "too short"]
    rows = [(i, t, "xx", "s", 1, 0.5, "k", i, 7) for i, t in enumerate(texts)]
    rows += [rows[20], (21, prose(120), "xx", "s", 1, 0.5, "k", 21, 7)]  # a repeated row, and another text for an id
    path = str(tmp_path_factory.mktemp("corpus"))
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, _id long, row int"
    spark.createDataFrame(rows, names).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_and_keep_columns(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    everything = sorted([*range(60), 20, 21])
    good = [i for i in everything if i not in (6, 7, 8, 9)]
    assert ids["quality rules"] == good
    assert [i for i in good if i not in ids["similar documents"]] == [1, 2]
    assert 20 in ids["similar documents"] and ids["similar documents"].count(20) == 1
    assert ids["repeated passages"] == ids["similar documents"]
    assert set(ids["repeated passages"]) - set(ids["benchmark decontamination"]) == {5}
    found = {r.doc_id: r for r in docs.collect()}
    assert found[4].n_chars == len(found[4].text) < len(found[3].text) and (found[4].kept, found[4]._id, found[4].row) == ("k", 4, 7)


def test_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} == set(range(60)) - {1, 2, 5, 6, 7, 8, 9}


def test_pipeline_of_an_empty_table(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        jobs.table(spark, folder, name).limit(0).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


def test_jobs_report_from_ids_and_bytes(spark, folder):
    own = Tokenizer.from_file(jobs.vocabulary())
    docs = jobs.table(spark, folder, "documents").dropDuplicates(["doc_id"]).where("doc_id < 20")
    path = os.path.join(folder, "first")
    docs.write.parquet(f"{path}/documents.parquet")
    jobs.table(spark, folder, "labels").write.parquet(f"{path}/labels.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {i: np.array([*own.encode(t, add_special_tokens=False).ids, 0], dtype="<u4").tobytes() for i, t in texts.items()}
    stored = {r.doc_id: r for r in jobs.stored_tokens(spark, path).collect()}
    assert {i: r.ids_crc32 for i, r in stored.items()} == {i: zlib.crc32(x) for i, x in ids.items()}
    for r in jobs.packed_sequences(spark, path).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]) and r.doc_tokens == len(ids[r.doc_id]) // 4
    whole = [r for r in jobs.unrepeated_passages(spark, path).collect() if not r.n_removed]
    assert len(whole) > 10 and all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in whole)


def test_models_never_learn_from_held_out_rows(spark, folder, tmp_path_factory):
    """Held-out rows with turned labels and languages change no score."""
    path = str(tmp_path_factory.mktemp("turned"))
    docs, labels = jobs.table(spark, folder, "documents").dropDuplicates(["doc_id"]), jobs.table(spark, folder, "labels")
    docs, labels = docs.withColumn("lang", docs.doc_id.cast("string").substr(-1, 1)), labels.selectExpr("doc_id", "int(doc_id % 2) quality", "toxic")
    for name, out in (("as-is", "false"), ("turned", "true")):
        turned = lambda n, k: f"{out} and crc32(binary(string(doc_id))) % {n} = {k}"
        docs.selectExpr("doc_id", "text", f"if({turned(4, 2)}, 'other', lang) lang").write.parquet(f"{path}/{name}/documents.parquet")
        labels.selectExpr("doc_id", f"if({turned(5, 0)}, 1 - quality, quality) quality").write.parquet(f"{path}/{name}/labels.parquet")
    for job, n, k in ((jobs.document_quality, 5, 0), (jobs.document_language, 4, 2)):
        first, second = (sorted(job(spark, f"{path}/{name}").collect()) for name in ("as-is", "turned"))
        assert first == second
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % n == k) for r in first)
