"""Helpers to write small test datasets, query them with DuckDB and compare results."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
VECTOR = pa.list_(pa.float32())
NORM_COLUMNS = [
    f"{side}_{param}"
    for side in ("user", "movie", "age")
    for param in ("gain", "shift")
]

TABLES = {
    "movies": {"movie_id": ID, "title": TEXT, "genres": TEXT},
    "ratings": {
        "rating_id": ID,
        "user_id": ID,
        "movie_id": ID,
        "rating": pa.float64(),
        "epoch_s": ID,
    },
    "movie_tags": {"user_id": ID, "movie_id": ID, "tag": TEXT, "epoch_s": ID},
    "rating_requests": {"request_id": ID, "user_id": ID, "movie_id": ID, "epoch_s": ID},
    "dat_lines": {
        "line_id": ID,
        "delivery_id": ID,
        "file_name": TEXT,
        "line_text": TEXT,
    },
    "csv_lines": {"line_id": ID, "file_name": TEXT, "line_text": TEXT},
    "user_factors": {"user_id": ID, "factors": VECTOR, "bias": pa.float32()},
    "movie_factors": {"movie_id": ID, "factors": VECTOR, "bias": pa.float32()},
    "age_factors": {"age_bucket": ID, "factors": VECTOR},
    "model_meta": {"model_name": TEXT, "global_bias": pa.float32()}
    | dict.fromkeys(NORM_COLUMNS, VECTOR),
}


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append rows to each named table as a new Parquet file and return the data directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(TABLES[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(TABLES[name]))
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory and any extra Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_keys]
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(differences)} rows, first in {differences[:3]}"
            )


def weighted_loss(ratings, predictions, low_boost: float = 5) -> float:
    """Return the mean weighted absolute error, rescaling star ratings and predictions to the unit scale."""
    boost = np.select([ratings < 1.5, ratings > 4.5], [low_boost, 2], 1)
    return float(
        np.mean(
            (1 + 5 * np.abs(ratings / 5 - 0.5) ** 3)
            * boost
            * np.abs(predictions - ratings)
            / 5
        )
    )


def loss_ratio_to_baseline(ratings, predictions, low_boost: float = 5) -> float:
    """Return the prediction loss divided by the loss of the best constant baseline."""
    baseline_loss = min(
        weighted_loss(ratings, rating, low_boost) for rating in np.unique(ratings)
    )
    return weighted_loss(ratings, predictions, low_boost) / baseline_loss
