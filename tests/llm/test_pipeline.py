import random

import pytest

import corpus_pipeline
from gleanery.cli import build_parser
from gleanery.llm import queries
from gleanery.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, read_table
from gleanery.parallel import run_concurrently
from gleanery.registry import get_module_queries
from gleanery.scratch import materialize
from gleanery.sources.storage import exists
from tests.llm.samples import ids_to_bytes, with_conflicting_columns
from tests.support import assert_rows_equal, collect_dicts


def generate_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghiklmno", k=4)) for _ in range(num_words))


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    question = generate_text(20, "question")
    # The password is a dummy value.
    texts = {
        1: generate_text(100, 1),
        2: None,
        3: "12 345 !!!",
        4: "совсем другой язык",
        5: generate_text(100, 1) + " hill",
        6: f"{generate_text(50, 6)} {question}",
        7: f"{generate_text(50, 7)} password=made-up-1",
        8: generate_text(20_000, 8),
        9: "",
        None: generate_text(50, "no id"),
    }
    rows = [
        (doc_id, text, None if doc_id in (4, 7) else "xx", None, -1)
        for doc_id, text in texts.items()
    ]
    tables_dir = write_tables(
        spark, tmp_path, documents=[*rows, rows[0]], benchmark=[(0, question)]
    )

    docs_df = read_table(spark, tables_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), tables_dir)
        )
        outputs.append(
            sorted(
                collect_dicts(docs_df),
                key=lambda row: (row["doc_id"] or 0, row.get("piece", 0)),
            )
        )
    assert all(tuple(output[0]) == DOCUMENT_COLUMNS for output in outputs[:-1])
    doc_ids_by_stage = [[row["doc_id"] for row in output] for output in outputs[:-1]]
    assert doc_ids_by_stage == [
        [None, 1, 1, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]

    redacted = f"{generate_text(50, 7)} password=[SECRET]"
    expected = [rows[0], (7, redacted, "xx", None, len(redacted)), rows[7]]
    assert [tuple(row.values()) for row in outputs[3]] == expected
    packed_bytes = b"".join(row["ids"] for row in outputs[4])
    assert packed_bytes == ids_to_bytes(
        [token_id for _, text, *_ in expected for token_id in [*plain_ids(text), 0]]
    )


@pytest.fixture(scope="module")
def odd_input(spark, tmp_path_factory):
    """Return edge-case documents and a directory whose benchmark has the longest text's suffix. The secret is fake."""
    question = generate_text(7, "question")
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(30, 3)),
        (3, generate_text(30, 3)),
        (None, generate_text(30, "no id")),
    ]
    texts.append((4, f"{generate_text(20_000, 4)} token=made-up-1 {question}"))
    rows = [
        (doc_id, text, "xx" if doc_id == 4 else None, None, None)
        for doc_id, text in texts
    ]
    benchmark_rows = [(0, question), (1, texts[2][1].split()[0]), (None, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )
    return (
        texts,
        docs_df,
        write_tables(spark, tmp_path_factory.mktemp("odd"), benchmark=benchmark_rows),
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [2, 3, 4, 5]),
        ("near_dedup", [0, 2, 5]),
        ("decontamination", [0, 1, 2, 3]),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, odd_input, stage, kept):
    texts, docs_df, tables_dir = odd_input
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, tables_dir)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert_rows_equal(
        result_df.select("doc_id", "text"), [texts[index] for index in kept]
    )


def test_redaction_and_packing_handle_edge_cases_in_isolation(
    spark, odd_input, plain_ids
):
    texts, docs_df, tables_dir = odd_input
    redacted = [
        (doc_id, text and text.replace("made-up-1", "[SECRET]"))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        corpus_pipeline.remove_secrets(spark, docs_df, tables_dir).select(
            "doc_id", "text"
        ),
        redacted,
    )
    tokenized = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in texts if doc_id]
    pieces = [
        (doc_id, ids_to_bytes(ids[start : start + 2048]))
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 2048)
    ]
    assert_rows_equal(
        corpus_pipeline.pack_sequences(spark, docs_df, tables_dir).select(
            "doc_id", "ids"
        ),
        pieces,
    )


def test_many_exact_duplicates_and_a_near_duplicate_are_packed_once(
    spark, tmp_path, plain_ids
):
    texts = {1: generate_text(30, 1), 2: generate_text(31, 1), 3: generate_text(30, 3)}
    rows = [
        (doc_id, texts[doc_id], "xx", None, None) for doc_id in [1] * 10_000 + [2, 3]
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert_rows_equal(
        packed_df.select("doc_id", "ids"),
        [(doc_id, ids_to_bytes([*plain_ids(texts[doc_id]), 0])) for doc_id in (1, 3)],
    )


def test_deletes_intermediate_outputs(spark, tmp_path, monkeypatch):
    input_paths = []

    def keep_all(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("keep_all", keep_all)] * 3)
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[(1, "text", "xx", None, 4)])
    )
    assert [exists(spark, path) for path in input_paths] == [True, False, False]
    assert result_df.count() == 1


def test_pipeline_and_queries_handle_empty_tables_in_shared_session(spark, tmp_path):
    tables_dir = write_tables(spark, tmp_path)
    jobs = [corpus_pipeline.run, *get_module_queries(queries).values()]
    original_conf = spark.conf.getAll
    assert run_concurrently(
        spark, *(lambda job=job: job(spark, tables_dir).collect() for job in jobs)
    ) == [[]] * len(jobs)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_each_query_has_cli_command(name):
    parser = build_parser(list(get_module_queries(queries).values()))
    assert parser.parse_args([name, "tables"]).job is getattr(queries, name)
