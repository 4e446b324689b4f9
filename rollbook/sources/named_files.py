"""A text file sink with explicit file names and checksum reporting.

Spark's built-in writers generate their own file names and do not report checksums. Manifests need
both, so each task streams its files directly to storage and hashes them as it writes. The same
rows always produce the same bytes, so retried and speculative tasks are idempotent.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from rollbook.session import pickle_module_by_value
from rollbook.sources.filesystem import Folder

CHECKSUM_PLACEHOLDER = "{sha256}"

_REPORT_SCHEMA = "path string, file_uri string, checksum string, is_stored boolean"
_BUFFER_BYTES = 1 << 20
_FILES_PER_REPORT_BATCH = 1_000


def write_files(
    chunks: DataFrame, folder: str, header: str = "", overwrite: bool = True
) -> DataFrame:
    """Lazily write ``header`` and the chunks' ``text`` to each ``path`` under ``folder``.

    A file's chunks must be contiguous and ordered within a single partition. Any
    ``CHECKSUM_PLACEHOLDER`` in a path is replaced by the file's SHA-256. Each file is written
    atomically. If ``overwrite`` is false, existing files are left unchanged.

    The files are written when the result is evaluated. It has one row per file: the original
    ``path``, ``file_uri``, the ``checksum`` of the input text and whether the file now contains
    that text (``is_stored``).
    """
    folder_uri = Folder(chunks.sparkSession, folder).uri
    write_partition = partial(
        _write_partition, folder_uri=folder_uri, header=header, overwrite=overwrite
    )
    encoded = chunks.selectExpr("path", "CAST(text AS binary) AS content")
    return encoded.mapInArrow(write_partition, _REPORT_SCHEMA)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder_uri: str, header: str, overwrite: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder_uri)
    chunks = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True)
        for batch in batches
    )

    def write_and_report(path: str, file_chunks: Iterable[tuple[str, bytes]]) -> dict:
        if ".." in path.split("/"):
            raise ValueError(f"{path} leaves the folder {folder_uri}")
        content = chain([header.encode()], map(itemgetter(1), file_chunks))
        checksum, is_stored = _write_file(
            filesystem, f"{root}/{path}", content, overwrite
        )
        file_uri = f"{folder_uri}/{path.replace(CHECKSUM_PLACEHOLDER, checksum)}"
        return {
            "path": path,
            "file_uri": file_uri,
            "checksum": checksum,
            "is_stored": is_stored,
        }

    reports = (
        write_and_report(*file_group)
        for file_group in groupby(chunks, key=itemgetter(0))
    )
    while report_batch := list(islice(reports, _FILES_PER_REPORT_BATCH)):
        yield pa.RecordBatch.from_pylist(report_batch)


def _write_file(
    filesystem: fs.FileSystem, path: str, content: Iterable[bytes], overwrite: bool
) -> tuple[str, bool]:
    """Write a hidden temporary file, move it into place and return ``(checksum, is_stored)``."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for chunk in content:
            digest.update(chunk)
            stream.write(chunk)
    checksum = digest.hexdigest()
    target_path = path.replace(CHECKSUM_PLACEHOLDER, checksum)
    if overwrite or filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, target_path)
        return checksum, True
    filesystem.delete_file(temp_path)
    with filesystem.open_input_stream(target_path, compression=None) as stream:
        return checksum, hashlib.file_digest(stream, "sha256").hexdigest() == checksum


def _resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", hadoop_uri
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


pickle_module_by_value(__name__)
