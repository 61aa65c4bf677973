"""Plain files in a folder of any file system that Arrow can open."""

from __future__ import annotations


def open_folder(folder: str):
    """The folder's file system and its path there."""
    from pyarrow import fs

    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)
