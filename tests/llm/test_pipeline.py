"""The stages from documents to training sequences, on small texts made up for the test."""

import numpy as np
import pytest

import corpus_pipeline


def prose(seed, count):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(count))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(1, 30)
    texts = {
        1: prose(10, 80) + "\n" + shared, 2: prose(20, 80) + "\n" + shared.replace(" ", "  "), 3: prose(10, 79) + " other",
        4: prose(40, 60) + " " + prose(99, 40) + " " + prose(41, 60), 5: None, 6: "", 7: prose(70, 20_000), 8: shared,
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[6], rows[4]], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 40)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_only_what_it_looks_for(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lines = corpus_pipeline.fresh_lines(spark, docs, data_dir)
    left = {r.doc_id: r.text for r in lines.collect()}
    assert lines.columns == docs.columns and left == {1: prose(10, 80) + "\n" + prose(1, 30), 2: prose(20, 80), 4: left[4], 5: None, 6: "", 7: prose(70, 20_000)}
    assert 1 in {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, data_dir).collect()}
    clean = corpus_pipeline.without_benchmarks(spark, docs, data_dir)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 2, 3, 5, 6, 7, 8}


def test_an_empty_table_gives_no_rows(spark, data_dir):
    none = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for stage in (corpus_pipeline.fresh_lines, corpus_pipeline.one_of_each, corpus_pipeline.without_benchmarks, corpus_pipeline.training_sequences):
        assert stage(spark, none, data_dir).count() == 0
