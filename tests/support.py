"""Helpers for building small input tables and comparing results."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.catalog import jobs
from signalmill.sources.tables import SCHEMAS


class TableFolder:
    """A directory of test input tables. Each ``add`` writes a new Parquet file to simulate streaming input."""

    def __init__(self, root: Path):
        self.root, self.path = root, str(root)
        for table_name in SCHEMAS:
            (root / f"{table_name}.parquet").mkdir(parents=True)

    def add(
        self, table_name: str, rows: Iterable[dict | tuple] | pa.Table
    ) -> "TableFolder":
        if not isinstance(rows, pa.Table):
            row_type = pa.struct(
                list(to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name])))
            )
            rows = pa.Table.from_struct_array(pa.array(list(rows), row_type))
        pq.write_table(
            rows, self.root / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
        return self


def at_hour(hour: float) -> datetime:
    """Return the timestamp ``hour`` hours after 2024-11-01 00:00 UTC."""
    return datetime(2024, 11, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_series_rows(
    respondent: str,
    metric: str,
    values: Iterable[float],
    hours: Iterable[int] = range(720),
) -> list[tuple]:
    """Build raw ``hourly_series`` rows for a single series."""
    return [
        (
            f"{at_hour(int(hour)):%Y-%m-%dT%H}",
            respondent,
            metric,
            f"{value:.9f}",
            at_hour(0),
        )
        for hour, value in zip(hours, values)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one, keyed by job name."""
    statements = {}
    for name, job in jobs().items():
        module_name = f"{job.__module__}_sql"
        if find_spec(module_name) and hasattr(import_module(module_name), name.upper()):
            statements[name] = getattr(import_module(module_name), name.upper())
    return statements


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point rounding error."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            differences = [
                pair
                for pair in zip(actual[name].to_pylist(), expected[name].to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{len(differences)} differences in {name}, such as {differences[0]}"
