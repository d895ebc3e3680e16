"""Tests for the corpus-level reports and the end-to-end pipeline."""

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from funnelhouse.llm import queries
from funnelhouse.sources.readers import source_path
from funnelhouse.specifications import specification
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, sentences, tokenizer_file


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_classes]
)
def test_report_matches_sql_specification(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(source_path(medium_dir, name)).create_view(name)
        expected = connection.sql(specification(query.__name__))
        result = query(spark, medium_dir)
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())


def write_corpus(spark, output_dir, rows, benchmark_texts):
    tables = {
        "documents": documents(spark, rows),
        "benchmark": make_dataframe(
            spark, "item_id bigint, text string", enumerate(benchmark_texts)
        ),
        "labels": make_dataframe(
            spark, "doc_id bigint, quality int", [(n, 1) for n, _ in rows[:80]]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(source_path(str(output_dir), name))
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, sentences(n, 300)) for n in range(100)]
    benchmark_text = " ".join(reversed(sentences(500, 25).split()))
    unique_line = sentences(101, 300)
    dropped_rows = [
        (100, " ".join(f"{word.upper()}!!" for word in clean_rows[0][1].split())),
        (102, f"{clean_rows[2][1]} a"),
        (103, f"{sentences(103, 400)} {benchmark_text}"),
        *(clean_rows[99], (104, None), (105, "")),
    ]
    null_id_row = (None, sentences(106, 50_000))
    rows = [
        *clean_rows,
        (101, f"{clean_rows[1][1]}\n{unique_line}"),
        null_id_row,
        *dropped_rows,
    ]
    encoded = collect_tuples(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, [benchmark_text])
        )
    )

    decode = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL)
    ).decode
    decoded = [(doc_id, decode(ids)) for doc_id, ids, *_ in encoded]
    assert_same_rows(decoded, [*clean_rows, (101, unique_line), null_id_row])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
