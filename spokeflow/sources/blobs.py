"""Write files with exact names from executors, which Spark's built-in writers don't support.

These ``mapInArrow`` functions only copy bytes that Spark has already formatted, in large chunks.
"""

import io
import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import batched, groupby

import pyarrow as pa
from pyarrow import fs

from spokeflow.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

IN_PROGRESS_SUFFIX = ".unfinished"
_TARGETS_PER_BATCH = 10_000
_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def write_pieces(batches: Batches, one_header: bool = False) -> Batches:
    """Concatenate consecutive rows with the same ``target`` into one file and yield the target URIs.

    Each row supplies one piece: its ``content`` if set, otherwise the whole file at its ``uri``. With
    ``one_header``, those files are treated as CSV and only the first keeps its header.
    """
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    targets = (
        _write_file(*group, one_header)
        for group in groupby(pieces, key=lambda piece: piece["target"])
    )
    for written_uris in batched(targets, _TARGETS_PER_BATCH):
        yield pa.record_batch({"uri": pa.array(written_uris, pa.string())})


def write_files(batches: Batches) -> Batches:
    """Write each row to its own file and yield the target URIs."""
    for batch in batches:
        written_uris = [_write_file(row["target"], [row]) for row in batch.to_pylist()]
        yield pa.record_batch({"uri": pa.array(written_uris, pa.string())})


def read_bytes(uri: str) -> bytes:
    """Read a small file by URI, so that a task can load the output of an earlier stage."""
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_stream(path, compression=None) as source:
        return source.readall()


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, f"{base_path.rstrip('/')}/{path}"


def _write_file(target: str, pieces: Iterable[dict], one_header: bool = False) -> str:
    with _open_atomic_output(target) as output:
        for index, piece in enumerate(pieces):
            if piece.get("content") is not None:
                output.write(piece["content"])
                continue
            file_system, path = _resolve_uri(piece["uri"])
            with io.BufferedReader(
                file_system.open_input_stream(path, compression=None)
            ) as source:
                if one_header and index:
                    source.readline()
                shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
    return target


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that replaces the target only after the write succeeds."""
    file_system, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as output:
            yield output
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
