"""Test remote URI handling in the executor-side file functions, using a local directory as a fake bucket."""

import pyarrow as pa
import pytest
from pyarrow import fs

from spokeflow.sources import blobs
from tests.builders import read_files_recursively, write_files


@pytest.fixture
def bucket(tmp_path, monkeypatch):
    fake_filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(
        blobs._filesystem_cache, "s3://made-up/", (fake_filesystem, "made-up")
    )
    write_files(tmp_path / "made-up", {"in/a b.csv": "one\ntwo\nthree\n"})
    return "s3a://made-up"


def run_batch_function(function, rows: list[dict], **options) -> list[dict]:
    batches = function(iter([pa.RecordBatch.from_pylist(rows)]), **options)
    return [row for batch in batches for row in batch.to_pylist()]


def test_concatenates_parts_from_bytes_and_files(bucket, tmp_path):
    parts = [
        {"target": f"{bucket}/out.gz", "content": b"zero\n", "uri": None},
        {"target": f"{bucket}/out.gz", "content": None, "uri": f"{bucket}/in/a b.csv"},
    ]
    assert run_batch_function(blobs.write_pieces, parts) == [
        {"uri": f"{bucket}/out.gz"}
    ]
    assert (
        read_files_recursively(tmp_path / "made-up")["out.gz"]
        == b"zero\none\ntwo\nthree\n"
    )


def test_failed_upload_preserves_existing_file_and_retry_succeeds(bucket, tmp_path):
    write_files(tmp_path / "made-up", {"raw/may.csv": "earlier"})
    files_before = read_files_recursively(tmp_path)
    parts = [
        {"target": f"{bucket}/raw/may.csv", "uri": f"{bucket}/in/{name}"}
        for name in ("a b.csv", "late.csv")
    ]
    with pytest.raises(FileNotFoundError):
        run_batch_function(blobs.write_pieces, parts, one_header=True)
    assert read_files_recursively(tmp_path) == files_before

    write_files(tmp_path / "made-up", {"in/late.csv": "one\nfour\n"})
    run_batch_function(blobs.write_pieces, parts, one_header=True)
    assert read_files_recursively(tmp_path / "made-up" / "raw") == {
        "may.csv": b"one\ntwo\nthree\nfour\n"
    }
