"""Locate and read tokenizer files. Their contents are serialised with the tasks, so executors need no local copy."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cohort_courier.errors import SettingsError
from cohort_courier.sources.storage import Storage


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. A path without a URI scheme is local to the machine that submits the job."""
    content = Storage(spark).read_bytes(
        path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    if content is None:
        raise SettingsError(f"there is no tokenizer file {path}")
    return content
