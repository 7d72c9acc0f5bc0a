"""Binary files in the cluster's shared folder, written and read by Spark tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def shared(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder given as a URI (file, s3, gs, hdfs) or plain path."""
    if "://" in folder or folder.startswith("file:"):
        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = "file://" + folder[5:]
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def new_file(folder: str, stem: str, suffix: str) -> tuple[fs.FileSystem, str]:
    """A name no other attempt uses, so that a task run twice never writes over its own earlier file.

    Readers follow the table of names that the successful attempts returned;
    a file left by a lost attempt is never read.
    """
    system, path = shared(folder)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{stem}-{uuid.uuid4().hex}{suffix}"
