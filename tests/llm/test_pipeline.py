"""Tests for each corpus pipeline stage and for all reports on empty tables. Insults and credentials are synthetic."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from barloom.llm import queries
from tests.llm.support import (
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_dataframe, records, rows

REPORT_QUERIES = [
    queries.nearest_embeddings,
    queries.piece_round_trips,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.token_file_checksums,
    queries.secret_spans,
    queries.shard_assignments,
    queries.source_mix,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, report):
    assert rows(report(spark, write_corpus(tmp_path))) == []


def test_read_table_reduces_arrow_batch_size_unless_configured(spark, tmp_path):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    corpus_dir = write_corpus(tmp_path)
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "1000")
    for session in (default_session, configured_session):
        queries.read_table(session, corpus_dir, "documents")
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == (str(2**22), "1000")


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    texts = {
        n: generate_text(n, 120) + (" grumblish, zwack grumblish" if n < 30 else "")
        for n in range(200)
    }
    texts |= {
        200: texts[50],
        201: f"{texts[51]} more",
        202: f"{generate_text(202, 60)} password=madeup123 end",
    }
    texts |= {
        203: None,
        204: "",
        205: generate_text(205, 50_000).replace(" ", "-"),
        None: generate_text(206, 40),
    }
    input_rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], text and len(text) or None)
        for n, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, labels=[(n, int(n < 30)) for n in range(0, 200, 2)]
    )
    docs = with_conflicting_columns(
        make_dataframe(SCHEMAS["documents"], [*input_rows, input_rows[60]]),
        "score",
        "size",
        "copies",
        "ids",
    )

    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(records(docs))
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )

    assert set(filtered) == set(texts) - set(range(30))
    assert deduplicated == redacted == Counter(set(filtered) - {200, 201})
    redacted_text = f"{generate_text(202, 60)} [REDACTED] end"
    assert {row["doc_id"]: row["text"] for row in outputs[2]} == {
        n: texts[n] for n in deduplicated
    } | {202: redacted_text}
    assert all(row["n_chars"] == (len(row["text"] or "") or None) for row in outputs[2])
    assert set(mixed.values()) == {1, 2} and set(mixed) < set(redacted) - {203, 204}
    assert {(row["score"], row["size"], row["copies"]) for row in outputs[3]} == {
        ("mine",) * 3
    }
    assert encoded == mixed and all(
        row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in outputs[4]
    )


def test_token_stream_is_unchanged_when_tasks_fail_after_writing(
    spark, small_data_dir, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    expected = rows(queries.token_file_checksums(spark, small_data_dir))
    failing_writer = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    monkeypatch.setattr(type(spark.range(0)), "write", failing_writer)
    assert rows(queries.token_file_checksums(spark, small_data_dir)) == expected
