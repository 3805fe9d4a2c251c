"""Open shared storage from inside a task."""

from __future__ import annotations

import re


def open_store(uri: str):
    """The ``pyarrow`` filesystem of ``uri`` and the path in it.

    Takes any URI that ``pyarrow.fs`` knows (``hdfs``, ``s3``, ``gs``, ``file``), the short
    form ``file:/folder`` that Hadoop prints, or an absolute path.
    """
    from pyarrow import fs

    local = re.sub(r"^file:/+", "/", uri)
    if local.startswith("/"):
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(uri)
