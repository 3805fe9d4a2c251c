"""Add a column that Python computes from whole texts, a few hundred documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Compute = Callable[[list], list]


def with_text_column(docs: DataFrame, keep: Sequence[str], name: str, kind: str, prepare: Callable[[], Compute], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``name``, of Spark type ``kind``, made from ``text``.

    ``prepare`` runs once in each task and returns the function from texts to values. A kept
    column called ``name`` gives way to the new one.
    """
    keep = [c for c in keep if c != name]
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])
    arrow = to_arrow_type(schema[-1].dataType)

    def run(batches):
        compute = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = pa.array(compute(part.column(len(keep)).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], made], [*keep, name])

    taken = {c.lower() for c in keep}
    source = next(c for c in map("_text{}".format, range(len(keep) + 1)) if c not in taken)
    return docs.select(*keep, docs[text].alias(source)).mapInArrow(run, schema)
