"""Sorted hash arrays in the cluster's shared folder: written by tasks, memory-mapped by workers.

An array is split by the top bits of its keys into files of sorted 64-bit hashes, each with columns of values beside it.
A part is written under another name first and then renamed, so a task that runs twice leaves the same file.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def create(folder: str) -> str:
    system, at = place(folder)
    system.create_dir(at, recursive=True)
    return folder


def write(path: str, values: np.ndarray) -> None:
    system, at = place(path)
    draft = f"{at}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    system.move(draft, at)


def mapped(path: str, kind: str) -> np.ndarray:
    """The array in a file, read page by page as it is used. A file that only a remote store has is first copied to an
    unnamed local file, which goes away with the array."""
    system, at = place(path)
    if system.get_file_info(at).size == 0:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(at, kind, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(at) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, kind, "r")


def remove(folder: str) -> None:
    """Remove a folder of arrays that the caller has made in this run."""
    system, at = place(folder)
    system.delete_dir(at)


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed for a shuffle, byte by byte of equal weight; sorted numbers shrink most."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)
