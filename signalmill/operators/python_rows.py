"""Arrow-based Python row processing for the few steps that Spark's built-in functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _scalar_to_python(cell: pa.Scalar):
    if cell.is_valid and isinstance(cell, pa.ListScalar):
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    rows_per_batch: int = 256,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, replacing them with zero or more output tuples, one per row.

    Intended for rows that represent a unit of work, such as a page, a file or a whole series. Data is transferred
    in Arrow batches, arrays are passed as NumPy views, and the other columns pass through without conversion to
    Python objects. ``output_ddl`` is the DDL schema of an output tuple.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    tuple_type = pa.struct(list(to_arrow_schema(output_schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (row_index, result)
                for row_index, cells in enumerate(
                    zip(*(batch[name] for name in input_cols))
                )
                for result in func(*map(_scalar_to_python, cells))
            )
            while chunk := list(islice(results, rows_per_batch)):
                row_indices, tuples = map(list, zip(*chunk))
                passthrough_arrays = [
                    batch[name].take(row_indices) for name in passthrough_cols
                ]
                yield pa.record_batch(
                    passthrough_arrays + pa.array(tuples, tuple_type).flatten(),
                    passthrough_cols + output_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )
