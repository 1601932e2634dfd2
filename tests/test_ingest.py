"""Tests for the ingest and update jobs: output files, idempotency and recovery from interrupted runs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from reelscore.operators import catalog, upserts
from reelscore.operators.validation import InvalidInputError
from reelscore.plans import ingest, quality, updates
from reelscore.sources import store, text_files
from reelscore.sources.csv_files import read_csv
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory, create_small_df
from reelscore.sources.text_files import Source
from reelscore.sources.versions import MergedTable
from tests.odd_rows import CSV_LINES, DAT_FILES
from tests.support import collect_sorted_rows


def get_parquet_mtimes(directory: Path) -> set[tuple[Path, int]]:
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("*.parquet")}


def read_csv_text_lines(directory: Path) -> list[str]:
    return [
        line
        for file in sorted(directory.glob("*.csv"))
        for line in file.read_text().splitlines()
    ]


def read_report(directory: Path) -> dict:
    return json.loads((directory / "report.json").read_text())


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("raw")
    for delivery_id, name, lines in DAT_FILES:
        (directory / f"day {delivery_id}").mkdir(exist_ok=True)
        (directory / f"day {delivery_id}" / name).write_text(
            "".join(f"{line}\n" for line in lines)
        )
    (directory / "export.csv").write_text("".join(f"{line}\r\n" for line in CSV_LINES))
    return directory


def test_raw_files_match_landed_lines_with_small_input_splits(
    spark, odd, raw_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    landed_df = odd.dat_lines.withColumn("line_id", col("line_id") + 1)
    assert collect_sorted_rows(
        Dataset(spark, str(raw_dir)).dat_lines.drop("line_key")
    ) == collect_sorted_rows(landed_df.drop("line_key"))


def test_csv_etl_loads_raw_files_idempotently(spark, raw_dir, tmp_path):
    first_run = collect_sorted_rows(
        ingest.etl_csv_to_store(spark, str(raw_dir), str(tmp_path))
    )
    assert (
        collect_sorted_rows(ingest.etl_csv_to_store(spark, str(raw_dir), str(tmp_path)))
        == first_run
    )
    assert len(first_run) == read_report(tmp_path)["n_rows"] == 8
    file = pq.ParquetFile(
        next((tmp_path / "movie_ratings" / "year=1984").glob("*.parquet"))
    )
    assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
    genre_columns = dict(
        store.read_table(spark, str(tmp_path / "genres"))
        .select("token", "column_name")
        .collect()
    )
    (row,) = file.read().to_pylist()
    assert {token for token, name in genre_columns.items() if row[name]} == {
        "comedy",
        " Drama",
    }


def test_dat_to_csv_quotes_all_fields_and_reports_rejected_lines(
    spark, odd, odd_dir, tmp_path
):
    for _ in range(2):
        n_records = ingest.convert_dat_to_csv(spark, odd_dir, str(tmp_path)).count()
    assert read_csv_text_lines(tmp_path / "ratings")[:2] == [
        '"line_id","user_id","movie_id","rating","epoch_s"',
        '"4","1","1","4.0","1262304000"',
    ]
    assert '"6","2","1","","5"' in read_csv_text_lines(tmp_path / "ratings")
    assert (
        n_records + read_report(tmp_path)["n_lines_left_out"] == odd.dat_lines.count()
    )


def test_merged_export_round_trips_through_both_csv_readers(spark, odd_dir, tmp_path):
    written_df = ingest.build_movie_ratings(spark, odd_dir, str(tmp_path)).drop(
        "rating_id"
    )
    assert (
        read_csv_text_lines(tmp_path / "movie_ratings")[0]
        == ",movieID,title,genres,userID,rating,timestamp"
    )
    assert collect_sorted_rows(
        ingest.read_merged_csv(spark, str(tmp_path)), *written_df.columns
    ) == collect_sorted_rows(written_df)
    inferred_df = read_csv(spark, str(tmp_path / "movie_ratings"))
    assert inferred_df.columns == written_df.columns and collect_sorted_rows(
        inferred_df
    ) == collect_sorted_rows(written_df)


def test_clean_tags_reports_null_counts(spark, odd_dir, tmp_path):
    ingest.clean_tags_to_csv(spark, odd_dir, str(tmp_path))
    assert set(read_report(tmp_path)["nulls_before"].values()) == {1}
    assert set(read_report(tmp_path)["nulls_after"].values()) == {0}
    assert read_csv_text_lines(tmp_path / "tags")[:2] == [
        '"user_id","movie_id","tag","epoch_s"',
        '"1","1","NA","5"',
    ]


@pytest.mark.parametrize(
    "job", [ingest.build_movie_ratings, ingest.etl_sources_to_store]
)
def test_rejects_empty_input(spark, idle_dir, job):
    with pytest.raises(InvalidInputError, match="is empty"):
        job(spark, idle_dir)


def test_swapped_tables_raise_missing_column_error(spark, odd, tmp_path):
    for name, df in {
        "movies": odd.movies,
        "ratings": odd.tags,
        "movie_tags": odd.ratings,
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(InvalidInputError, match="ratings lacks the columns rating"):
        quality.validate_tables(spark, str(tmp_path), strict=True)
    with pytest.raises(InvalidInputError, match="ratings lacks the columns rating"):
        ingest.build_movie_ratings(spark, str(tmp_path))


def test_rejects_unsupported_source_file_type(spark):
    with pytest.raises(ValueError, match="'tags' from a file of type '.json'"):
        text_files.extract(
            spark, {"movie_ratings": Source("missing.csv"), "tags": Source("tags.json")}
        )


def test_skips_tags_table_without_tags_source(spark, raw_dir, tmp_path):
    sources = {
        "movie_ratings": Source(f"{raw_dir}/export.csv"),
        "movies": Source(f"{raw_dir}/*/movies.dat"),
    }
    assert list(
        ingest.load_sources(spark, sources, OutputDirectory(spark, str(tmp_path)))
    ) == ["movie_ratings"]
    written_tables = {entry.name for entry in tmp_path.iterdir()}
    assert written_tables == {
        "movie_ratings",
        "quality",
        "rating_stats",
        "genres",
        "genre_indicators",
    }
    null_counts = collect_sorted_rows(
        store.read_table(spark, str(tmp_path / "quality")),
        "stage",
        "column_name",
        "n_null",
    )
    assert {("pre", "epoch_s", 2), ("post", "rated_at", 2), ("post", "year", 4)} <= set(
        null_counts
    )


def test_reuses_store_only_when_complete(spark, odd_dir, tmp_path):
    # Simulate partial output from an interrupted write.
    (tmp_path / "movie_ratings" / "year=1066").mkdir(parents=True)
    (tmp_path / "movie_ratings" / "year=1066" / "part-0.parquet").write_text(
        "cut short"
    )
    first_run = ingest.ensure_store(spark, odd_dir, str(tmp_path)).first()
    mtimes_before = get_parquet_mtimes(tmp_path)
    second_run = ingest.ensure_store(
        spark, str(tmp_path / "no source here"), str(tmp_path)
    ).first()
    assert (first_run.action, second_run.action) == ("ingested", "reused")
    assert first_run[1:] == second_run[1:] and first_run.n_rows == 68
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_refresh_overwrites_only_changed_partitions_and_is_idempotent(
    spark, odd, odd_dir, tmp_path
):
    table_dir = tmp_path / "movie_ratings"
    store.write_table(
        catalog.enrich(odd.ratings, odd.movies),
        str(table_dir),
        store.YEAR_PARTITION_COLUMNS,
    )
    mtimes_before = get_parquet_mtimes(table_dir)
    refreshed_rows = collect_sorted_rows(
        updates.refresh_store_years(spark, odd_dir, str(tmp_path))
    )
    changed_partitions = {
        file.parent.name for file, _ in mtimes_before ^ get_parquet_mtimes(table_dir)
    }
    assert changed_partitions == {
        "year=1901",
        "year=1950",
        "year=1968",
        "year=1995",
        f"year={store.NULL_PARTITION}",
    }
    assert spark.read.parquet(str(table_dir / "year=1901")).count() == 0

    assert (
        collect_sorted_rows(updates.refresh_store_years(spark, odd_dir, str(tmp_path)))
        == refreshed_rows
    )
    assert read_report(tmp_path)["rewritten_years"] == []

    # Simulate a refresh that was interrupted before clearing the stale partition.
    store.overwrite_year_partitions(
        catalog.enrich(odd.ratings, odd.movies).filter("year = 1901"), str(table_dir)
    )
    assert (
        collect_sorted_rows(updates.refresh_store_years(spark, odd_dir, str(tmp_path)))
        == refreshed_rows
    )


def test_upsert_ratings_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_rows(
        updates.upsert_ratings(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(updates.upsert_ratings(spark, odd_dir, str(tmp_path)))
        == first_run
    )
    assert (1, 1, 2.0, 1_262_304_000, "updated") in first_run


def test_apply_catalog_changes_is_idempotent(spark, odd):
    change_rows = [(1, 1, "A (2000)", "X"), (2, 1, None, ""), (3, 99, "B", None)]
    changes_df = create_small_df(
        spark, change_rows, "line_id int, movie_id bigint, title string, genres string"
    )
    first_run_df = upserts.apply_catalog_changes(odd.movies, changes_df)
    second_run_df = upserts.apply_catalog_changes(first_run_df, changes_df)
    assert collect_sorted_rows(second_run_df.drop("change")) == collect_sorted_rows(
        first_run_df.drop("change")
    )
    assert collect_sorted_rows(second_run_df.select("change").distinct()) == [("same",)]


def test_merged_table_handles_failed_and_replayed_batches_and_compacts(spark, tmp_path):
    schema = "key int, n bigint"
    total = F.sum("n").alias("n")
    table = MergedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        lambda df: df.groupBy("key").agg(total),
        2,
    )
    batch_df = create_small_df(spark, [(1, 1), (2, 10)], schema)
    assert collect_sorted_rows(table.read()) == []
    table.merge(batch_df, 0)
    with pytest.raises(Exception, match="stopped"):
        table.merge(batch_df.withColumn("n", raise_error("stopped").cast("bigint")), 1)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 10)]
    for batch_id in (1, 1, 0, 2, 3):
        table.merge(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 4), (2, 40)]
    assert [version[:2] for version in table.live_versions()] == [
        (3, "changes"),
        (2, "snapshot"),
    ]
