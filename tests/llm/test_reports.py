"""Test the built-in reports and the pipeline on sample tables against brute-force results and held-out labels."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokeflow.llm import queries
from spokeflow.llm.tables import is_held_out, read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def documents(small_data):
    return read_table_rows(small_data, "documents", "doc_id", "text")


def test_fingerprints(spark, small_data, documents):
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}") for doc_id, text in documents
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, small_data).drop("component_id"), expected
    )


def test_repeated_passages(spark, small_data, documents):
    expected = [
        (*row[:3], sha256(row[4]))
        for row in brute_force.remove_duplicate_windows(documents, 20)
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_data), expected)


def test_repeated_byte_strings(spark, small_data, documents):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]))
        for row in brute_force.remove_repeated_substrings(documents, 400)
    ]
    assert_rows_equal(queries.repeated_byte_strings(spark, small_data), expected)


def test_benchmark_overlap(spark, small_data, documents):
    contamination = brute_force.compute_contamination(
        documents, read_table_rows(small_data, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (*row, len(items), sha256(",".join(items)), bool(items))
        for *row, items in contamination
    ]
    assert_rows_equal(
        queries.benchmark_overlap(spark, small_data).drop("longest_match"), expected
    )


def test_secret_spans(spark, small_data, documents):
    expected = []
    for doc_id, text in documents:
        spans = brute_force.find_base_secrets(text, whole_matches=True)
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                sha256(serialized_spans),
            )
        )
    assert_rows_equal(
        queries.secret_spans(spark, small_data).drop("spans", "n_live", "n_example"),
        expected,
    )


def test_assignment_spans_include_key_name_and_sort_by_its_offset(spark, tmp_path):
    # These credentials are synthetic test data.
    spans_by_text = {
        f'😀 Token = "{"0123456789abcdef" * 2}"': "assign:2:43,hex:11:43",
        "api_key:AKIA0123456789AB secret=short": "assign:0:24,access:8:24",
        f"token=ghp_{'Zq81m' * 4}": "assign:0:30,vendor:6:30",
        "db://token:Zq81mmVx@host": "assign:5:19,url:11:19",
        None: "",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in enumerate(spans_by_text)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    base_spans = [
        "assign:2:43,hex:11:43",
        "assign:0:24,access:8:24",
        "assign:0:30",
        "assign:5:19",
        "",
    ]
    actual_df = queries.secret_spans(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    assert_rows_equal(
        actual_df,
        zip(range(len(rows)), map(sha256, base_spans), spans_by_text.values()),
    )


def test_source_mix(spark, medium_data):
    source_by_doc_id = dict(
        read_table_rows(medium_data, "documents", "doc_id", "source")
    )
    mix_df = queries.source_mix(spark, medium_data)
    by_source = (
        mix_df.toPandas()
        .assign(source=lambda pdf: pdf.doc_id.map(source_by_doc_id))
        .groupby("source")
    )
    targets = by_source["target"].first()
    assert list(targets[:4] / targets.iloc[0]) == pytest.approx([1, 2, 3, 1])
    assert targets.sum() == pytest.approx(by_source["size"].sum().sum())
    abs_errors = abs(by_source["taken"].sum() - targets)
    assert (abs_errors <= by_source["size"].max() / 2 + 1).all() and (
        abs_errors / targets
    ).max() < 0.02


@pytest.mark.parametrize(
    "report, is_right",
    [
        (queries.toxicity_scores, "predicted = toxic"),
        (queries.quality_sample, "kept = (quality = 1)"),
    ],
)
def test_held_out_accuracy(spark, medium_data, report, is_right):
    held_out_df = read_corpus_table(spark, medium_data, "labels").where(is_held_out())
    assert (
        report(spark, medium_data)
        .join(held_out_df, "doc_id")
        .selectExpr(f"avg(int({is_right}))")
        .first()[0]
        >= 0.92
    )


def test_pipeline_applies_every_stage_and_handles_edge_case_rows(
    spark, medium_data, tmp_path
):
    sample = pq.read_table(f"{medium_data}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ] + [{"text": "no id"}]
    table = pa.concat_tables(
        [sample, sample[:20], pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_data}/{name}.parquet")

    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.columns == [*table.column_names, "copy_no"]
    output_rows = [
        tuple(row)
        for row in mix_df.where("copy_no = 1").select("doc_id", "text").collect()
    ]
    toxic_ids = {
        doc_id
        for doc_id, label in read_table_rows(medium_data, "labels", "doc_id", "toxic")
        if label
    }
    contamination = brute_force.compute_contamination(
        output_rows, read_table_rows(medium_data, "benchmark", "item_id", "text"), 10
    )
    assert len(output_rows) > 500 and len({text for _, text in output_rows}) == len(
        output_rows
    )
    assert len(toxic_ids & dict(output_rows).keys()) < len(toxic_ids) / 3
    assert not any(n_hit for _, _, n_hit, _ in contamination)
    assert any("<SECRET>" in (text or "") for _, text in output_rows)
    assert not any(brute_force.find_base_secrets(text) for _, text in output_rows)


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
