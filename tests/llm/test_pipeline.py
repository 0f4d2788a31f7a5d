"""Test the corpus pipeline on synthetic cases. The toxic term is a made-up word."""

from corpus_pipeline import STAGES, run
from fleetlake.llm.tables import BENCHMARK, DOCUMENT_COLUMNS, DOCUMENTS, LABELS
from fleetlake.plans.scratch import materialize
from tests.llm.corpus import prose, with_colliding_columns
from tests.records import store, collect_sorted


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = prose(20, seed=900)
    clean_rows = [(doc_id, prose(80, doc_id)) for doc_id in range(200)]
    clean_rows += [(None, prose(80, 901)), (200, prose(30_000, 902))]
    rejected_by_stage = {
        "quality_rules": [(300, None), (301, prose(49, 301)), (302, "buy now " * 99)],
        "toxicity": [
            (doc_id, f"{prose(80, doc_id)} Blarg!") for doc_id in range(400, 460)
        ],
        "near_duplicates": [
            clean_rows[0],
            (500, clean_rows[1][1]),
            (501, f"{clean_rows[1][1]} More."),
        ],
        "decontamination": [(600, f"{prose(80, 600)} {benchmark_text.upper()}")],
    }
    expected = clean_rows + [row for rows in rejected_by_stage.values() for row in rows]
    store(tmp_path, DOCUMENTS, expected)
    store(tmp_path, BENCHMARK, [(1, benchmark_text)])
    store(
        tmp_path,
        LABELS,
        [(doc_id, 1, int(doc_id >= 400)) for doc_id in (*range(200), *range(400, 460))],
    )

    docs = DOCUMENTS.load(spark, str(tmp_path))
    *filter_stages, (_, pack) = STAGES
    for name, stage in filter_stages:
        input_df = with_colliding_columns(docs, "score", "kept", "n_hit", "class_id")
        docs = materialize(stage(spark, input_df, str(tmp_path)))
        for row in rejected_by_stage[name]:
            expected.remove(row)
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert sorted(collect_sorted(docs, "doc_id", "text"), key=str) == sorted(
            expected, key=str
        ), name
    first_chunks_df = pack(spark, docs, str(tmp_path)).where("piece = 0")
    assert collect_sorted(first_chunks_df, "doc_id") == collect_sorted(docs, "doc_id")


def test_empty_tables_produce_empty_packing_plan(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        store(tmp_path, table, [])
    plan_df = run(spark, str(tmp_path))
    assert plan_df.count() == 0 and "sequence_id" in plan_df.columns
