"""Helpers for building Arrow batches from the same DDL schema string that is passed to Spark."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[Sequence]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, since it needs the Spark session."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch from lists or arrays in schema order. Empty ``columns`` gives an empty batch."""
    column_fields = zip(columns or [[]] * len(schema), schema, strict=True)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in column_fields], schema
    )


def rows_to_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows, strict=True))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_batch(c, output_schema) for c in func(batches)), schema
    )
