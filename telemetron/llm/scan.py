"""One pass over texts in Arrow batches, the shape of every operator that needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from telemetron.session import ensure_python_workers_import


def scan_texts(docs: DataFrame, text: str, keep: Sequence[str], columns: Mapping[str, pa.DataType],
               scan: Callable[[list[bytes | None]], Mapping[str, list]]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with what ``scan`` says of each batch of texts.

    ``scan`` gets the texts as UTF-8 bytes and returns a list for each of ``columns``.  No
    other column is read; a ``keep`` column named like one of ``columns`` gives way to it.
    """
    ensure_python_workers_import(docs.sparkSession)
    keep = [name for name in keep if name.lower() not in {c.lower() for c in columns}]
    narrow = docs.select(*keep, docs[text].alias("__text"))
    schema = StructType(narrow.schema.fields[:-1]
                        + [StructField(name, from_arrow_type(kind)) for name, kind in columns.items()])
    kinds = dict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan(batch.column(len(keep)).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(found[name], type=kind) for name, kind in kinds.items())],
                names=[*keep, *kinds])

    return narrow.mapInArrow(run, schema)
