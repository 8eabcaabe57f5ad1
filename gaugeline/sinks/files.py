"""Write files with custom names, which Spark's part-file writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeline import filesystem
from gaugeline.operators.packing import chunks, group_into_lists
from gaugeline.session import materialize, spread
from gaugeline.sinks.store import Store

_CODEC = "zstd"
_MIN_COMPRESSION_BYTES = 1024


def _bundle_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate content by ``keys`` within each chunk. Compress large bundles and record their ``full_size``."""
    codec = pa.Codec(_CODEC)
    for bundles in chain.from_iterable(
        group_into_lists(chunk, keys).to_batches() for chunk in chunks(batches)
    ):
        contents = pc.binary_join(
            bundles["content"], pa.scalar(b"", bundles["content"].type.value_type)
        )
        sizes = pc.binary_length(contents).cast(pa.int64())
        is_large = pc.greater_equal(sizes, _MIN_COMPRESSION_BYTES)
        compressed = [
            codec.compress(content.as_buffer(), asbytes=True)
            for content in contents.filter(is_large)
        ]
        contents = pc.replace_with_mask(
            contents, is_large, pa.array(compressed, contents.type)
        )
        columns = [
            *bundles.select(keys).columns,
            contents,
            pc.if_else(is_large, sizes, 0),
        ]
        yield pa.record_batch(columns, [*keys, "content", "full_size"])


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """Yield file metadata and decompressed content from a sorted batch of bundles, in chunks of bounded size."""
    compressed_indices = np.flatnonzero(batch["full_size"].to_numpy())
    file_ends = pc.run_end_encode(batch["path"]).run_ends.to_numpy()
    offsets = np.unique(
        np.concatenate([[0], file_ends, compressed_indices, compressed_indices + 1])
    ).tolist()
    fragments = pa.ListArray.from_arrays(offsets, batch["content"])
    contents = pc.binary_join(fragments, pa.scalar(b"", fragments.type.value_type))
    for metadata, content in zip(
        batch.drop_columns("content").take(offsets[:-1]).to_pylist(),
        contents.to_pylist(),
    ):
        full_size = metadata.pop("full_size")
        yield metadata, (
            pa.decompress(content, full_size, _CODEC, asbytes=True)
            if full_size
            else content
        )


@contextmanager
def drafted(system: pyarrow.fs.FileSystem, base: str, path: str) -> Iterator[str]:
    """Yield a temporary path and rename it on success, so that a failed task leaves no partial file at ``path``."""
    if not filesystem.is_safe_relative_path(path):
        raise ValueError(f"The path {path!r} leads out of the output folder.")
    parent_dir, file_name = posixpath.split(f"{base}/{posixpath.normpath(path)}")
    system.create_dir(parent_dir)
    yield (temp_path := f"{parent_dir}/.{uuid.uuid4().hex}.draft")
    system.move(temp_path, f"{parent_dir}/{file_name}")


def write_files(
    fragments: DataFrame,
    root: str,
    order: Sequence[str] = (),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Write one file per ``path`` under ``root`` by concatenating its rows' ``content``, sorted by ``order``.

    Fragments are streamed, so no file has to fit in memory. Paths that escape ``root`` are rejected. Returns one row
    per file with its ``labels`` (columns that must be constant within a file), ``path`` and ``size_bytes``.
    """
    fs, base = filesystem.get_task_filesystem(fragments.sparkSession, root)
    manifest_schema = fragments.select(
        *labels, "path", lit(0).cast("bigint").alias("size_bytes")
    ).schema
    arrow_schema = to_arrow_schema(manifest_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_rows = []
        for metadata, file_chunks in groupby(
            chain.from_iterable(map(_iter_file_chunks, batches)), key=itemgetter(0)
        ):
            with drafted(
                fs, base, metadata["path"]
            ) as temp_path, fs.open_output_stream(temp_path, None) as stream:
                manifest_rows.append(
                    metadata
                    | {
                        "size_bytes": sum(
                            stream.write(content) for _, content in file_chunks
                        )
                    }
                )
        yield pa.RecordBatch.from_pylist(manifest_rows, arrow_schema)

    keys = list(dict.fromkeys([*labels, "path", *order]))
    encoded = fragments.select(*keys, col("content").cast("binary"))
    bundle_schema = encoded.withColumn("full_size", lit(0).cast("bigint")).schema
    bundles = encoded.mapInArrow(partial(_bundle_chunks, keys=keys), bundle_schema)
    sorted_bundles = spread(bundles, "path").sortWithinPartitions("path", *order)
    manifest = sorted_bundles.select(
        *labels, "path", "content", "full_size"
    ).mapInArrow(write_partition, manifest_schema)
    return materialize(manifest, "written-files")


class FileSet:
    """Report files of one kind, whose names and count may change between validations.

    A manifest tracks the files written to each directory. Files that a later validation does not rewrite are
    overwritten with ``blank``, which clears stale results without ever deleting a file.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, blank: bytes):
        self._root = root
        self._blank = blank
        self._record = Store(spark, f"{root}/_written/{kind}", ["folder"])

    def replace(self, folders: DataFrame, files: DataFrame) -> DataFrame:
        """Write ``files`` (``run_id``, ``file_name``, ``content`` and any labels) into their runs' ``folders``."""
        labels = files.drop("file_name", "content").columns
        files_with_paths = files.join(folders, "run_id").withColumn(
            "path", concat_ws("/", "folder", "file_name")
        )
        manifest = write_files(files_with_paths, self._root, labels=[*labels, "folder"])
        self._keep_only(folders, manifest.select("folder", "path"))
        return manifest.drop("folder")

    def retire(self, folders: DataFrame) -> None:
        """Overwrite all tracked files in ``folders`` with the blank placeholder."""
        if not self._record.is_empty:
            self._keep_only(folders, self._record.read("files").where("false"))

    def _keep_only(self, folders: DataFrame, current_files: DataFrame) -> None:
        if not self._record.is_empty:
            previous_files = self._record.read("files").join(
                folders, "folder", "left_semi"
            )
            stale_files = previous_files.join(current_files, "path", "left_anti")
            write_files(stale_files.withColumn("content", lit(self._blank)), self._root)
        self._record.replace(folders.select("folder"), files=current_files)
