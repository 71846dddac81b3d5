"""Files in the cluster's shared storage, opened from any task."""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def exists(path: str) -> bool:
    store, name = _located(path)
    return store.get_file_info(name).type != fs.FileType.NotFound


def create(path: str) -> pa.NativeFile:
    store, name = _located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def open_file(path: str) -> pa.NativeFile:
    store, name = _located(path)
    return store.open_input_file(name)


def read_table(path: str) -> pa.Table:
    """The Parquet files in a folder as one table."""
    import pyarrow.dataset as ds

    store, name = _located(path)
    return ds.dataset(name, filesystem=store, format="parquet").to_table()


def open_stream(path: str):
    """For reading on, with lines and skips, through a buffer; files that end in
    .gz are unpacked."""
    file = open_file(path)
    return io.BufferedReader(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 18)


def list_files(folder: str) -> list[tuple[str, int]]:
    """Paths and sizes of the data files in a folder, as Spark names them."""
    store, name = _located(folder)
    scheme = folder.partition(":/")[0] + "://" if ":/" in folder else ""
    found = store.get_file_info(fs.FileSelector(name))
    return sorted((scheme + f.path if scheme else f.path, f.size) for f in found
                  if f.is_file and f.size and not f.base_name.startswith(("_", ".")))
