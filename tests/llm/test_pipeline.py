import corpus_pipeline
from footfall.llm.tables import SCHEMAS, read_table
from footfall.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_text, with_conflicting_columns
from tests.support import write_parquet


def data_dir(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def run_stages(spark, input_dir: str) -> list[list]:
    """Return each stage's output rows, asserting that all but the last stage preserve the schema."""
    docs_df = with_conflicting_columns(read_table(spark, input_dir, "documents"))
    results = []
    expected_dtypes = docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stage(transform(spark, docs_df, input_dir))
        results.append(docs_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = random_text(30, seed=500)
    texts = {n: random_text(100 + n, seed=n) for n in range(40)}
    texts |= {n: "BUY $$$ " * n for n in range(40, 80)}
    # The email address is synthetic.
    texts |= {
        80: f"{texts[0]} more",
        81: f"{random_text(90, 81)} {benchmark_item}",
        82: f"{random_text(120, 82)} a@b.cd",
    }
    input_dir = data_dir(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, int(n not in range(40, 80)), 0) for n in texts],
        benchmark=[(1, benchmark_item)],
    )
    *filter_outputs, masked, encoded = run_stages(spark, input_dir)

    clean_ids = set(range(40))
    ids_by_stage = [{row.doc_id for row in rows} for rows in filter_outputs]
    assert ids_by_stage == [
        clean_ids | {80, 81, 82},
        clean_ids | {81, 82},
        clean_ids | {82},
    ]
    expected = {n: texts[n] for n in clean_ids} | {
        82: f"{random_text(120, 82)} [EMAIL]"
    }
    assert {row.doc_id: row.text for row in masked} == expected
    assert all(row.n_chars == len(row.text) for row in masked)
    assert {
        row.doc_id for row in encoded if len(row.id_bytes) == 4 * row.n_tokens > 0
    } == ids_by_stage[-1]


def test_all_stages_handle_edge_cases(spark, tmp_path):
    input_dir = data_dir(
        tmp_path, documents=[(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    )
    assert [len(rows) for rows in run_stages(spark, input_dir)] == [13, 10, 10, 10, 10]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_dir(tmp_path)).collect() == []
