"""Files that tasks write and read themselves, on whatever store a folder's URI names."""

from __future__ import annotations


def open_store(location: str):
    """``(filesystem, path)`` for a plain path or a URI; an unknown scheme raises.

    A plain path must be a folder that all machines mount.
    """
    from pyarrow import fs

    if "://" in location:
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), location.removeprefix("file:")
