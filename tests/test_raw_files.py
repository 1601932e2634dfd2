"""Test raw file ingestion with varying header layouts and incremental deliveries. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from reelscore.plans import ingest
from reelscore.sources import text_files
from reelscore.sources.dataset import Dataset
from reelscore.sources.formats import InvalidInputError
from reelscore.sources.output import OutputDirectory
from reelscore.sources.text_files import Source
from tests.support import collect_sorted_rows
from tests.test_ingest import read_report

EXPORT_LINES = [
    ",movieID,title,genres,userID,rating,timestamp",
    "0,1,A (1999),Drama,7,4.5,100",
]


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (",movieID,title,genres,userID,timestamp", "lacks the column rating"),
        (",movieID,title,genres,userID,n_views,timestamp", "lacks the column rating"),
        ("0,1,No Header (1999),Drama,7,4.5,100", "lacks the column movie_id"),
        (
            "rating,movieID,title,genres,userID,rating,timestamp",
            "has the column rating more than once",
        ),
    ],
)
def test_invalid_header_fails_load_and_reports_file_name(
    spark, tmp_path, header, complaint
):
    raw_dir = write_files(
        tmp_path, {"good.csv": EXPORT_LINES, "other.csv": [header, EXPORT_LINES[1]]}
    )
    with pytest.raises(InvalidInputError, match=f"other.csv {complaint}"):
        ingest.load_sources(
            spark, {"movie_ratings": Source(f"{raw_dir}/*.csv")}, OutputDirectory(spark)
        )


def test_parses_each_export_file_with_its_own_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32"})
    swapped_id_lines = [
        ",userID,title,genres,movieID,rating,timestamp",
        "0,7,A (1999),Drama,1,4.5,100",
    ]
    extra_column_lines = [
        '\ufeffid,"timestamp",rating,userId,genres,title,movieId',
        "x,100,4.5,7,Drama,A (1999),1",
    ]
    raw_dir = write_files(
        tmp_path,
        {
            "a.csv": EXPORT_LINES,
            "b.csv": swapped_id_lines,
            "c.csv": extra_column_lines,
            "empty.csv": [],
        },
    )
    assert (
        collect_sorted_rows(ingest.read_merged_csv(spark, raw_dir).drop("line_id"))
        == [(1, "A (1999)", "Drama", 7, 4.5, 100)] * 3
    )


def test_extracts_source_with_index_column(spark, tmp_path):
    raw_dir = write_files(
        tmp_path, {"movies.csv": [",movieId,title,genres", "0,5,A (1999),Drama"]}
    )
    extracted = text_files.extract(spark, {"movies": Source(f"{raw_dir}/movies.csv")})
    assert collect_sorted_rows(extracted["movies"]) == [(2, 5, "A (1999)", "Drama")]


def test_load_separate_csvs_writes_dataset_and_overwrites_on_rerun(spark, tmp_path):
    files = {
        "movies/a.csv": [
            ",id,title,genres",
            "0,1,Old,",
            '1,2," B, ""the"" \\",NA',
            "2,1,New,Drama",
        ],
        "ratings/a.csv": [
            "userId,movieId,rating,timestamp",
            "-7,1,1.0E-4,5",
            "7,1,high,5",
            f"{2**63},1,4,5",
            "7,1",
        ],
        "ratings/b.csv": [
            "timestamp,rating,note,movieID,userID",
            f'"","4","x","2","{2**63 - 1}"',
        ],
    }
    raw_dir = write_files(tmp_path / "raw", files)
    output_dir = tmp_path / "data"
    for _ in range(2):
        ingest.load_separate_csvs(spark, raw_dir, str(output_dir), tags=None)
    dataset = Dataset(spark, str(output_dir))
    assert collect_sorted_rows(dataset.movies) == [
        (1, "New", "Drama"),
        (2, ' B, "the" \\', "NA"),
    ]
    assert collect_sorted_rows(dataset.ratings) == [
        (2, -7, 1, 0.0001, 5),
        (7, 2**63 - 1, 2, 4.0, None),
    ]
    assert read_report(output_dir) == {
        "n_rows": {"movies": 2, "ratings": 2},
        "n_lines_left_out": {"movies": 0, "ratings": 3},
    }
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine")), "line_no", "reason"
    )
    assert rejected_rows == [(3, "bad_number"), (4, "bad_number"), (5, "bad_shape")]


def test_load_separate_csvs_rejects_empty_source(spark, tmp_path):
    raw_dir = write_files(tmp_path, {"films.csv": ["movieId,title,genres"]})
    with pytest.raises(InvalidInputError, match="movies is empty"):
        ingest.load_separate_csvs(
            spark, "elsewhere", movies=f"{raw_dir}/films.csv", ratings=None, tags=None
        )


def test_converted_csv_load_matches_direct_dat_load(spark, odd_dir, tmp_path):
    converted_dir, csv_load_dir, dat_load_dir = (
        str(tmp_path / name) for name in ("converted", "indirect", "direct")
    )
    ingest.convert_dat_to_csv(spark, odd_dir, converted_dir)
    ingest.load_separate_csvs(spark, converted_dir, csv_load_dir)
    ingest.load_deliveries(spark, odd_dir, dat_load_dir)
    for name in ingest.TABLE_NAMES.values():
        csv_rows, dat_rows = (
            collect_sorted_rows(Dataset(spark, data_dir).table(name).drop("rating_id"))
            for data_dir in (csv_load_dir, dat_load_dir)
        )
        assert csv_rows == dat_rows


def test_new_delivery_preserves_rating_ids_and_keeps_latest_title(spark, tmp_path):
    def load(name: str, files: dict[str, list[str]]) -> Dataset:
        ingest.load_deliveries(
            spark, write_files(tmp_path / name, files), str(tmp_path / "data")
        )
        return Dataset(spark, str(tmp_path / "data"))

    files = {
        "day2/movies.dat": ["1::Older (1999)::Drama"],
        "day2/ratings.dat": ["7::1::4::100", "oops", "7::1::4::100"],
        "day10/movies.dat": ["1::Newer (1999)::Drama"],
        "day10/ratings.dat": ["8::1::x::100", "8::1::3::200"],
    }
    initial_ratings = collect_sorted_rows(load("raw", files).ratings)
    reloaded = load("moved here/raw", files | {"day1/ratings.dat": ["9::1::5::50"]})
    assert sorted(row[1:] for row in initial_ratings) == [
        (7, 1, 4, 100),
        (7, 1, 4, 100),
        (8, 1, 3, 200),
    ]
    assert (
        collect_sorted_rows(reloaded.ratings.filter("user_id != 9")) == initial_ratings
        and len({row[0] for row in initial_ratings}) == 3
    )
    assert reloaded.ratings.count() == 4 and collect_sorted_rows(reloaded.movies) == [
        (1, "Newer (1999)", "Drama")
    ]
    assert read_report(tmp_path / "data") == {
        "n_lines_left_out": {"bad_number": 1, "bad_shape": 1}
    }
    rejected_df = spark.read.parquet(str(tmp_path / "data" / "quarantine"))
    assert collect_sorted_rows(rejected_df, "delivery_id", "line_text") == [
        (2, "oops"),
        (3, "8::1::x::100"),
    ]


def test_prepare_store_requires_movies_and_reports_dropped_records(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"ratings.dat": ["7::1::4::100", "7::2::4::100", "oops"]}
    )
    with pytest.raises(InvalidInputError, match="movies is empty"):
        ingest.prepare_store_from_dat(spark, raw_dir)
    write_files(tmp_path / "raw", {"movies.dat": ["1::A (1999)::Drama"]})
    assert collect_sorted_rows(
        ingest.prepare_store_from_dat(spark, raw_dir, str(tmp_path)),
        "year",
        "genre_flags",
    ) == [(1999, [1])]
    assert (
        read_report(tmp_path)["n_lines_left_out"],
        read_report(tmp_path)["n_ratings_without_movie"],
    ) == (1, 1)
    assert ingest.read_merged_csv(spark, str(tmp_path / "merged")).count() == 1
