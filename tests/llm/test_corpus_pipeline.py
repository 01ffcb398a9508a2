"""The corpus pipeline's stages on small tables with odd rows; all texts are made up for the tests."""

from collections import Counter

import corpus_pipeline
from shopstream.llm.mixing import mix_sources
from tests.llm.test_documents import text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, copies string, row int"


def stage_input(spark, folder, rows):
    spark.createDataFrame([(i, t, "en", s, 0, 7, "x", 1) for i, t, s in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_rows_go_by_themselves_and_not_by_id(spark, tmp_path):
    leak = text(9, 30)
    docs = stage_input(spark, tmp_path, [
        (1, text(1), "a"), (1, text(1), "a"), (None, text(1), "a"), (None, text(2), "a"), (2, text(3), "b"),
        (2, f"{text(4)} {leak}", "b"), (None, f"{text(5)} {leak}", "b"), (3, None, None)])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert unique.columns == docs.columns and unique.where(unique["text"] == text(1)).count() == 1 and unique.count() == 6
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == 6 and clean.where("doc_id = 2").count() == 1
    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_mix_joins_only_texts_that_it_repeats(spark, tmp_path, monkeypatch):
    docs = stage_input(spark, tmp_path, [(n or None, text(n, 5 + n % 9), "abc"[n % 3]) for n in range(300)])
    joined, split = [], corpus_pipeline.split_by_filter
    monkeypatch.setattr(corpus_pipeline, "split_by_filter", lambda *x: joined.append(split(*x)) or joined[-1])
    got = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).collect())
    want = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert got == Counter({k: n for k, n in want.items() if n})
    assert {r.doc_id for r in joined[0][1].collect()} == {k for k, n in want.items() if n > 1}


def test_empty_table_passes_all_stages(spark, tmp_path):
    stage_input(spark, tmp_path, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
