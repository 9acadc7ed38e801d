"""Pipeline integration tests, and all jobs on empty tables. The documents, insults and credential are synthetic."""

import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rarelens.execution import materialize
from rarelens.llm import jobs
from rarelens.llm.chat_events import events_from_turns, replay_events
from rarelens.llm.chat_template import render_conversations
from rarelens.llm.corpus import read_table
from rarelens.sources.tables import table_path
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    make_edge_case_documents,
    prose,
    with_typos,
    write_corpus,
)

JOBS = [
    jobs.near_duplicates,
    jobs.quality_scores,
    jobs.pseudo_likelihoods,
    jobs.balanced_shards,
    jobs.secret_findings,
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.packed_pieces,
    jobs.benchmark_leaks,
]

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(100, 160)}
TOXIC_DOCS = {doc_id: f"wyrch {prose(doc_id)} quolch" for doc_id in range(200, 230)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: with_typos(CLEAN_DOCS[101], 0, 1),
    302: f"{prose(302)} {BENCHMARK_ITEM}",
    303: f'{prose(303)} token = "9f8c1b7e4a2d6053c7e19b3f5a8d2c64"',
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rows = [
        (doc_id, text, "xx", "made up", len(text))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    return write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_chained_stages_drop_expected_documents_with_edge_case_rows(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            collect_by_doc_id(docs).keys() - collect_by_doc_id(output_df).keys(),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": set(TOXIC_DOCS),
        "near_duplicates": {None, 1, 300, 301},
        "decontamination": {302},
        "secrets": set(),
    }
    final_rows = collect_by_doc_id(docs)
    assert final_rows[303].text == f'{prose(303)} token = "[SECRET]"' and final_rows[
        303
    ].n_chars == len(final_rows[303].text)
    assert {final_rows[50][name] for name in CONFLICTING_COLUMNS} == {
        "extra"
    } and docs.count() == len(final_rows)
    assert (
        collect_by_doc_id(corpus_pipeline.pack(spark, docs, corpus_dir)).keys()
        == final_rows.keys()
    )


def test_run_packs_documents_that_pass_all_filters(spark, corpus_dir):
    packed = collect_by_doc_id(corpus_pipeline.run(spark, corpus_dir))
    assert packed.keys() == {*CLEAN_DOCS, 303}
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in packed.values())


def test_training_labels_exclude_held_out_documents(spark, corpus_dir):
    train_labels = collect_by_doc_id(jobs.training_labels(spark, corpus_dir, "toxic"))
    assert train_labels.keys() == {
        doc_id
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_nulls_and_invalid_utf8(spark, tmp_path, job):
    labels = [(1, 1, 0), (3, 0, 1), (2, None, None), (None, 1, 1), (1, 1, 0)]
    input_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(None, BENCHMARK_ITEM), (1, None)]
    )
    # The first text is deliberately invalid UTF-8.
    texts = pa.array(
        [b"cut \xc3 off \xff" + BENCHMARK_ITEM.encode(), None, b"fine"]
    ).view(pa.string())
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}),
        table_path(input_dir, "documents"),
    )
    result_df = materialize(job(spark, input_dir))
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2, 3]


def test_secret_scan_has_no_shuffle_and_chat_rendering_has_one(spark, data_dir, capsys):
    def find_shuffle_and_python_operators(df):
        df.explain()
        return re.findall("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)

    assert (
        find_shuffle_and_python_operators(jobs.secret_findings(spark, data_dir)) == []
    )
    events_df = events_from_turns(read_table(spark, data_dir, "conversations"))
    assert find_shuffle_and_python_operators(
        render_conversations(replay_events(events_df))
    ) == ["Exchange"]
