"""Files of formats Spark has no writer for, written and read by tasks.

Tasks write to the shared folder under names unique to the attempt.  The
caller stores the rows that a writing task returns (names, counts); Spark
commits those rows once per partition, so a file left by a lost or repeated
attempt is never listed and never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A file name under ``folder`` that no other attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_bytes(path: str, chunks) -> int:
    """Write the byte chunks to ``path`` and return the file's length."""
    system, name = _locate(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    size = 0
    with system.open_output_stream(name, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    return size


def open_file(path: str):
    """A readable, seekable file object."""
    system, name = _locate(path)
    return system.open_input_file(name)
