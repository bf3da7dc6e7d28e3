"""Tests for the corpus pipeline. All documents and the email address are synthetic."""

import pytest

import corpus_pipeline
from eralens.llm.corpus import DOCUMENT_COLUMNS
from eralens.storage.store import TableStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    replace_random_words,
    make_random_words,
    create_input_df,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(make_random_words("item", 25))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_input_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def create_documents_df(spark, rows):
    return create_input_df(
        spark,
        [(*row, "xx" if row[0] else None, None, None) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def test_pipeline_applies_all_stages(spark, folder):
    clean_text, short_text, long_text = (
        " ".join(make_random_words(count, count)) for count in (100, 30, 50_000)
    )
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, " ".join(replace_random_words(clean_text.split(), 0, 1))),
        (None, long_text),
    ]
    rows += [
        (3, "12 34"),
        (4, None),
        (5, f"{short_text} {BENCHMARK_ITEM}"),
        (6, f"{short_text} a@b.cd"),
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    conf_before = spark.conf.getAll
    result_df = corpus_pipeline.run(spark, folder)
    assert spark.conf.getAll == conf_before
    assert_rows(
        result_df.select("doc_id", "text"),
        [(1, clean_text), (None, long_text), (6, f"{short_text} [EMAIL]")],
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in result_df.collect())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise InterruptedError
            return docs_df.filter(docs_df.doc_id != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", make_drop_stage(1)), ("two", make_drop_stage(2))],
    )
    arguments = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(arguments)
    corpus_pipeline.main(arguments)
    assert calls == [1, 2, 2]
    assert capsys.readouterr().out == "one 2\ntwo 1\n"
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_pipeline_to_store(
            spark, f"{tmp_path}/other", TableStore(spark, f"{tmp_path}/out")
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    result_df = stage(spark, create_documents_df(spark, EDGE_CASE_ROWS), folder)
    assert len(result_df.collect()) == {"language_id": 6, "near_duplicates": 9}.get(
        name, 10
    )
    assert (
        name == "bpe"
        or result_df.dtypes
        == create_documents_df(spark, []).select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, create_documents_df(spark, []), folder).collect() == []
