from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, table
from tests.llm.test_odd_tables import edge_case_documents

QUESTION = generate_text(99, 15)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    texts = [
        f"{generate_text(0, 80)}\nAll rights reserved.",
        f"{generate_text(1, 80)}\nALL RIGHTS RESERVED",
        "buy now " * 40,
        generate_text(3, 300, 10),
        generate_text(3, 300, 17),
        f"{generate_text(5, 40)} {QUESTION}",
        None,
    ]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")

    tokens_df = corpus_pipeline.run(spark, folder)

    expected_docs = documents(
        spark, [texts[0], generate_text(1, 80), texts[3]], ids=[0, 1, 3]
    )
    assert sorted(tokens_df.collect()) == sorted(
        corpus_pipeline.tokenize(spark, expected_docs, folder).collect()
    )


def test_line_dedup_updates_n_chars(spark, folder):
    docs = documents(spark, ["a\nbb", "a\nccc", None]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert deduped_df.dtypes == docs.dtypes
    assert [row.n_chars for row in deduped_df.orderBy("doc_id").collect()] == [
        4,
        3,
        None,
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [5]),
        ("line_dedup", []),
        ("near_dedup", [0]),
        ("decontamination", []),
    ],
)
def test_stages_preserve_all_columns_for_edge_case_rows(spark, folder, name, dropped):
    docs = edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert Counter(result_df.collect()) == Counter(
        row for i, row in enumerate(docs.collect()) if i not in dropped
    )


def test_empty_corpus_produces_no_tokens(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
