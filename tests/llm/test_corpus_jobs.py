"""The ready corpus jobs and the pipeline over a small folder of tables made up for the tests."""

import random
import zlib

import pytest

import corpus_pipeline
from reelsim.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, spans string"
GOOD, BAD = ([a + b + c for a in letters for b in "aeo" for c in letters] for letters in ("bcdf", "vwxz"))  # made-up words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    text = lambda vocabulary, n: " ".join(rng.choices(vocabulary, k=n))
    shared = "\n".join(text(GOOD, 9) for _ in range(4))
    texts = [text(GOOD if n % 3 else BAD, 120) for n in range(120)]
    texts += [f"{text(GOOD, 60)}\n{shared}\n{text(GOOD, 60)}" for _ in range(3)] + [texts[1]] * 4 + [None, "", " \n\t"]
    rows = [(n, t, None if n % 10 == 7 else "xx", "s", len(t or ""), 1, "mine") for n, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(120)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path), dict(enumerate(texts)), shared


def test_quality_scores_keep_the_held_out_fold_apart(spark, folder):
    path, texts, _ = folder
    got = {r.doc_id: r for r in queries.scored_documents(spark, path).collect()}
    assert set(got) == set(texts)
    for n, r in got.items():
        assert r.held_out == (zlib.crc32(str(n).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1
    assert all(got[n].predicted == int(n % 3 > 0) for n in range(120))


def test_packed_documents_fill_sequences_without_gaps(spark, folder):
    path, texts, _ = folder
    for packed in (queries.packed_documents(spark, path), queries.related_documents_packed(spark, path)):
        rows = packed.collect()
        assert {r.doc_id for r in rows} == set(texts)
        filled = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == filled.get(r.sequence_id, 0)
            filled[r.sequence_id] = r.offset + r.length
        assert max(filled.values()) <= 1024


def test_every_stage_keeps_clean_documents_and_columns(spark, folder):
    path, texts, shared = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.row == 1 and r.spans == "mine" for r in kept[name].values())
    clean = {n for n in range(120) if n % 3}
    assert clean <= set(kept["repeated_passages"]) and not {n for n in range(120) if n % 3 == 0} & set(kept["quality"])
    assert all(kept["repeated_passages"][n].text == texts[n] for n in clean)
    assert [shared in kept["repeated_lines"][n].text for n in (120, 121, 122)] == [True, False, False]
    assert not {123, 124, 125, 126} & set(kept["near_duplicates"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["repeated_passages"])
