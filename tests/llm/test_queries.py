"""Integration tests for the corpus queries and pipeline on the provided tables."""

import pytest

import corpus_pipeline
from fleetframe.llm import queries
from fleetframe.sources.scratch import materialise
from tests.compare import assert_rows_equal, run_sql_definition, rows
from tests.failures import stop_before_publishing
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.benchmark_overlap]
)
def test_query_matches_sql_definition(spark, fleet_dir, query):
    result_df = query(spark, fleet_dir)
    expected = run_sql_definition(query, fleet_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, rows(expected))


def test_predicts_languages_of_held_out_documents(spark, fleet_dir):
    predictions_df = queries.predicted_languages(spark, fleet_dir).join(
        queries.read_table(spark, fleet_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_text(20, 500)
    boilerplate = generate_text(8, 501)
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    texts = {doc_id: generate_text(80, doc_id) for doc_id in range(2, 60)}
    texts |= {doc_id: f"{texts[doc_id]}\n{boilerplate}" for doc_id in (2, 3, 4)}
    texts |= {
        60: "1234",
        61: f"{texts[5]} more",
        62: f"{generate_text(40, 502)} {benchmark_text}",
    }
    documents = [
        (doc_id, text, "aa", None, len(text)) for doc_id, text in texts.items()
    ]
    documents += [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ]

    docs_df = with_conflicting_columns(make_df(spark, documents, DOCUMENTS_SCHEMA))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialise(stage(spark, docs_df, str(tmp_path)), name)
        assert result_df.dtypes == docs_df.dtypes or name == "packing"
        docs_df, stage_outputs[name] = result_df, {
            row[0]: row[1] for row in rows(result_df)
        }

    assert texts.keys() - stage_outputs["language_id"].keys() == {60}
    assert stage_outputs["line_dedup"].keys() == stage_outputs["language_id"].keys()
    assert [
        doc_id
        for doc_id, text in stage_outputs["line_dedup"].items()
        if boilerplate in text
    ] == [4]
    assert stage_outputs["line_dedup"].keys() - stage_outputs["near_dedup"].keys() == {
        61
    }
    assert stage_outputs["near_dedup"].keys() - stage_outputs[
        "decontamination"
    ].keys() == {62}
    assert stage_outputs["packing"].keys() == stage_outputs["decontamination"].keys()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", "item_id long, text string"),
    ):
        make_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small_fleet_dir, fleet_dir, tmp_path
):
    with stop_before_publishing("/decontamination"):
        corpus_pipeline.main([small_fleet_dir, str(tmp_path)])
    completed_files = set(tmp_path.glob("[a-z]*/*"))
    assert {path.parent.name for path in completed_files} == {
        "language_id",
        "line_dedup",
        "near_dedup",
    }

    packed_df = corpus_pipeline.run(spark, small_fleet_dir, str(tmp_path))
    assert {
        path.parent.name for path in set(tmp_path.glob("[a-z]*/*")) - completed_files
    } == {"decontamination", "packing"}
    retained_ids_df = spark.read.parquet(f"{tmp_path}/decontamination").select("doc_id")
    assert retained_ids_df.count() > 0
    assert_rows_equal(packed_df.select("doc_id").distinct(), retained_ids_df)
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, fleet_dir, str(tmp_path))
