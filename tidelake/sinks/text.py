"""Append-only text datasets: one line per row, one folder per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_text(df: DataFrame, root: str, line: str = "line", dataset: str | None = "dataset") -> None:
    """Append each row's ``line`` to its dataset under ``root``, creating it on first use.

    With ``dataset`` set, every dataset value gets its own folder (``dataset=<name>``)
    and all of them are written by one job. Earlier parts are never rewritten; each
    line is its own line, so updates never run together.
    """
    cols = [line] + ([dataset] if dataset else [])
    writer = df.select(*cols).write.mode("append")
    if dataset:
        writer = writer.partitionBy(dataset)
    writer.text(root)
