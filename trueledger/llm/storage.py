"""Binary files in the shared storage, written and read by tasks.

Paths are URIs of any file system that Arrow knows (``file``, ``s3``, ``gs``, ``hdfs``) or
absolute paths. A task that is repeated writes a new file; the table of files, which Spark
commits, names only the files of the attempts that counted.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's names for S3 are understood."""
    for name in ("s3a:", "s3n:"):
        uri = uri.replace(name, "s3:", 1) if uri.startswith(name) else uri
    return fs.FileSystem.from_uri(uri)


def created(folder: str, part: int, kind: str) -> tuple[str, NativeFile]:
    """A new file in ``folder`` for a task's output: its URI and an open stream."""
    uri = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.{kind}"
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def opened(uri: str) -> NativeFile:
    """An existing file, open for reads at any place."""
    system, path = located(uri)
    return system.open_input_file(path)
