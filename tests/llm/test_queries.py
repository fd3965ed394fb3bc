"""Test the queries and pipeline on a sample corpus against reference SQL and held-out documents."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from reelreach.llm import queries
from reelreach.llm.__main__ import main
from reelreach.llm.frames import checkpoint_and_release
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    connect_corpus_db,
    make_documents_df,
    make_edge_case_rows,
    run_reference_sql,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(larger_shop):
    """Return the path to a sample corpus of 1,000 documents."""
    return larger_shop


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, "text_measures"),
        (queries.source_mix, "source_targets"),
        (queries.shingle_duplicates, "shingle_components"),
        (queries.vector_duplicates, "vector_components"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    expected = run_reference_sql(corpus, statement)
    actual = query(spark, corpus).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, label
):
    result = query(spark, corpus).toArrow()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result.to_pylist()
    )
    db = connect_corpus_db(corpus)
    db.register("result", result)
    accuracy_sql = f"SELECT avg((predicted = {label})::INT) FROM result JOIN labels USING (doc_id) WHERE held_out"
    assert db.sql(accuracy_sql).fetchall()[0][0] > 0.93
    assert min(db.sql(f"{accuracy_sql} GROUP BY {label}").fetchall())[0] > 0.6

    flipped_label = when(queries.held_out(), 1 - col(label)).otherwise(col(label))
    queries.read_table(spark, corpus, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = queries.read_table(spark, corpus, "documents").select(
        "doc_id", "text"
    )
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), result)


def test_detects_language_of_held_out_documents(spark, corpus):
    db = connect_corpus_db(corpus, result=queries.document_languages(spark, corpus))
    accuracy_sql = "SELECT count(*), avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert db.sql(accuracy_sql).fetchall() == [
        (pytest.approx(250, abs=30), pytest.approx(1, abs=0.02))
    ]


def test_page_texts_cli_extracts_article_text(spark, corpus, tmp_path):
    expected = []
    for page_id, url, page in (
        connect_corpus_db(corpus).sql("FROM pages ORDER BY page_id").fetchall()
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    main(["page_texts", "--source", corpus, "--output", f"{tmp_path}/texts"])
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/texts")) == expected


def test_shard_metadata_covers_every_document(spark, corpus):
    texts = dict(
        connect_corpus_db(corpus)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    rows = queries.document_shards(spark, corpus).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_each_stage_transforms_corpus_and_handles_edge_cases(spark, corpus):
    docs_df = (
        queries.read_table(spark, corpus, "documents")
        .drop("n_chars")
        .union(make_documents_df(spark, make_edge_case_rows()))
    )
    docs_df = add_conflicting_columns(docs_df, "score", "kept", "copies")
    snapshots = [Counter(sorted_rows(check_and_drop_conflicting_columns(docs_df)))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpoint_and_release(stage(spark, docs_df, corpus), name)
        assert result_df.dtypes == docs_df.dtypes
        snapshots.append(
            Counter(sorted_rows(check_and_drop_conflicting_columns(result_df)))
        )
        docs_df = result_df
    raw, score_filtered, rule_filtered, deduplicated, mixed = snapshots
    assert raw > score_filtered > rule_filtered > deduplicated
    assert len({row[1] for row in deduplicated}) == deduplicated.total()
    assert set(mixed) <= set(deduplicated)
    assert set(mixed.values()) == {1, 2}

    quality_labels = dict(
        connect_corpus_db(corpus).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    counts_before, counts_after = (
        Counter(quality_labels.get(row[0]) for row in rows)
        for rows in (raw, rule_filtered)
    )
    assert counts_after[1] > 0.95 * counts_before[1]
    assert counts_after[0] < 0.05 * counts_before[0]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    doc_start_counts = Counter(
        row.doc_id for row in packed_df.filter("token_start = 0").collect()
    )
    assert doc_start_counts == Counter(row[0] for row in mixed.elements())


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
