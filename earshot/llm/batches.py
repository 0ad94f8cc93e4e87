"""Utilities for applying Python functions to Arrow batches with bounded memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024**2
SLICE_ROWS = 1024


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so that only a few megabytes are converted to Python objects at a time."""
    for batch in batches:
        rows_per_slice = min(
            max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes)), SLICE_ROWS
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        yield from batch.to_pylist()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer key so that no group spans two tables. Group sizes must be bounded."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., tuple],
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and replace them with the columns defined by ``output_ddl``."""
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.fieldNames()
    output_fields = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = zip(*map(func, *(batch[name].to_pylist() for name in input_cols)))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, output_fields)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_cols).columns, *arrays],
                [*passthrough_cols, *output_fields.names],
            )

    return df.mapInArrow(
        map_partition, StructType([*passthrough_schema, *output_schema])
    )
