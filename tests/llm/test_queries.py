"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayline.llm import queries, statements
from assayline.llm.corpus import checkpoint_to_table
from assayline.llm.vocabulary import resolve_tokenizer_path
from tests.llm import test_jaccard, test_quality_rules, test_tokens
from tests.llm.corpora import count_row_occurrences
from tests.support import assert_same_rows, collect_single_row, get_sample_dir


@pytest.fixture
def sample():
    return get_sample_dir("sf0.01")


def collect_documents(spark, data_dir):
    return (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.exact_copies, statements.EXACT_DEDUP_SQL, id="copies"),
        pytest.param(
            queries.repeated_passages, statements.SUBSTRING_DEDUP_SQL, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert_same_rows(query(spark, sample), pa.table(connection.sql(sql)))


def test_near_duplicates_match_brute_force(spark):
    small_sample_dir = get_sample_dir("sf0.001")
    assert count_row_occurrences(
        queries.near_copies(spark, small_sample_dir)
    ) == test_jaccard.brute_force_jaccard_dedup(
        collect_documents(spark, small_sample_dir)
    )


def test_token_counts_and_checksums_match_reference_tokenizer(
    spark, sample, tokenizer_dir
):
    rows = collect_documents(spark, sample)
    encoded = test_tokens.get_reference_token_ids(
        resolve_tokenizer_path(queries.TOKENIZER), rows
    )
    token_ids_by_doc = {
        row.doc_id: np.array([*token_ids, 2], "<u4")
        for row, token_ids in zip(rows, encoded)
    }
    counts = count_row_occurrences(
        queries.token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        (doc_id, len(token_ids) - 1, len(token_ids) > 2049): 1
        for doc_id, token_ids in token_ids_by_doc.items()
    }

    chunks = queries.packing_layout(spark, sample).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) == -(-total_tokens // 4096)


def test_quality_predictions_agree_with_labels(spark, sample):
    quality_df = queries.quality_verdicts(spark, sample)
    expected = Counter(
        test_quality_rules.compute_expected_quality(*row)[:7]
        for row in collect_documents(spark, sample)
    )
    assert count_row_occurrences(quality_df.drop("kept", "score")) == expected
    labelled_df = quality_df.join(queries.read_table(spark, sample, "labels"), "doc_id")
    accuracy_df = labelled_df.filter("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1))) AS share"
    )
    assert collect_single_row(accuracy_df)["share"] > 0.97


def test_toxicity_recall_and_false_positives_on_held_out_set(spark):
    large_sample_dir = get_sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    confusion_matrix = count_row_occurrences(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_url_and_mixture_queries_return_one_row_per_input_row(spark, sample):
    pages_df = queries.read_table(spark, sample, "pages")
    assert count_row_occurrences(
        queries.url_verdicts(spark, sample), "page_id"
    ) == count_row_occurrences(pages_df, "page_id")
    mixture_df = queries.source_mixture(spark, sample)
    assert mixture_df.count() == len(collect_documents(spark, sample))
    source_totals = (
        mixture_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert [row.taken for row in source_totals] == pytest.approx(
        [r.target for r in source_totals], rel=0.1
    )


def test_each_stage_filters_previous_stage_output(spark, sample, tokenizer_dir):
    docs_df = queries.read_table(spark, sample, "documents")
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = [count_row_occurrences(docs_df, "doc_id")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_table(stage(spark, docs_df, sample))
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(count_row_occurrences(docs_df, "doc_id"))
        assert set(id_counts_by_stage[-1]) < set(id_counts_by_stage[-2])
    assert max(id_counts_by_stage[-1].values()) in (2, 3)
    assert (
        count_row_occurrences(
            corpus_pipeline.run(spark, sample).filter("start = 0"), "doc_id"
        )
        == id_counts_by_stage[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, tokenizer_dir, name, stage
):
    docs_df = odd_docs.withColumn("source", F.lit(None))
    small_sample_dir = get_sample_dir("sf0.001")
    result_df = stage(spark, docs_df, small_sample_dir)
    assert result_df.count() > 0
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), small_sample_dir).count() == 0
