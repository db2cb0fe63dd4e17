"""Numpy arrays in files on shared storage, mapped into the memory of workers.

Workers on one machine that map the same local file share its pages, and only pages that are
read take memory.  Files in other stores are copied to an unnamed temporary file first.
"""

from __future__ import annotations

import mmap
import shutil
import sys
import tempfile
import uuid
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
from pyarrow import fs

_HEADER = 8  # numbers of 8 bytes: length and item size of up to four arrays


def write_arrays(folder: str, name: str, arrays: Sequence[np.ndarray]) -> None:
    """Write up to four arrays as one file; a second attempt at a task replaces it as a whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    header = np.zeros(_HEADER, dtype=np.int64)
    for k, array in enumerate(arrays):
        header[2 * k:2 * k + 2] = len(array), array.itemsize
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        for array in (header, *arrays):
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
            out.write(bytes(-array.nbytes % 8))
    store.move(part, f"{path}/{name}")


#: Lets a map outlive its file's descriptor, so that a process may map more files than it may open.
_WITHOUT_DESCRIPTOR = {"trackfd": False} if sys.version_info >= (3, 13) else {}


def _mapped(file: BinaryIO) -> np.ndarray:
    return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **_WITHOUT_DESCRIPTOR), dtype=np.uint8)


def map_arrays(folder: str, name: str) -> list[np.ndarray]:
    """The unsigned arrays of a file, without reading them."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{path}/{name}", "rb") as file:
            data = _mapped(file)
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = _mapped(copy)
    header, at, out = data[:8 * _HEADER].view(np.int64), 8 * _HEADER, []
    for length, size in header.reshape(-1, 2):
        if size:
            out.append(data[at:at + length * size].view(f"u{size}"))
            at += length * size + -length * size % 8
    return out
