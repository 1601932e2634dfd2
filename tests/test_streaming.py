"""Test streaming jobs with out-of-order input, a restart between deliveries and a replayed micro-batch."""

import random
from pathlib import Path

import pytest
from reelscore.plans import explore_sql
from reelscore.streaming import jobs, jobs_sql, sinks
from tests.odd_rows import GUEST_USER_ID, NEW_YEAR_2010, make_edge_case_tables
from tests.support import add_rows, assert_same_rows, collect_sorted_rows, run_sql

STREAMS = {
    jobs.stream_ratings_to_store: ("ratings", jobs_sql.ENRICHED_RATINGS),
    jobs.stream_dat_ratings: ("dat_lines", jobs_sql.DISTINCT_DELIVERED_RATINGS),
    jobs.stream_title_stats: ("ratings", explore_sql.TITLE_STATS),
    jobs.stream_latest_ratings: ("ratings", jobs_sql.LATEST_RATINGS),
    jobs.stream_score_requests: ("rating_requests", jobs_sql.PREDICTION_RESPONSES),
    jobs.stream_monthly_error: ("ratings", jobs_sql.MONTHLY_ERRORS),
    jobs.stream_monthly_most_rated: ("ratings", jobs_sql.MONTHLY_TOP_TITLES),
}


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, tmp_path: Path, job, source: str, **options):
    tables = make_edge_case_tables()
    shuffled_rows = random.Random(2).sample(tables[source], len(tables[source]))
    data_dir = add_rows(tmp_path / "data", **tables | {source: shuffled_rows[::2]})
    output_dir = tmp_path / "output"
    job(spark, data_dir, str(output_dir), **options)
    delete_last_commits(output_dir)
    add_rows(tmp_path / "data", **{source: shuffled_rows[1::2]})
    return job(spark, data_dir, str(output_dir), **options)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_output_is_exactly_once_after_restart(spark, odd_dir, tmp_path, job):
    source, reference_sql = STREAMS[job]
    assert_same_rows(
        run_with_restart(spark, tmp_path, job, source).toArrow(),
        run_sql(odd_dir, reference_sql),
    )


def test_ingests_new_dat_files_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    deliveries = {
        "first": ["1::1::4::5", "1::2::::5", "oops"],
        "second": ["1::1::4.0::5", "1::1::3::5", "1::1::x::5"],
    }
    for name, lines in deliveries.items():
        (tmp_path / "data" / name).mkdir(parents=True)
        (tmp_path / "data" / name / "ratings.dat").write_text("\n".join(lines))
        ratings_df = jobs.stream_dat_ratings(
            spark, str(tmp_path / "data"), str(tmp_path / "output")
        )
    assert collect_sorted_rows(ratings_df, "rating") == [(3,), (4,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output" / "quarantine")),
        "reason",
        "line_text",
    ) == [
        ("bad_number", "1::1::x::5"),
        ("bad_shape", "oops"),
        ("incomplete", "1::2::::5"),
    ]


def test_scoring_is_stateless_and_uses_skew_join_for_guest_user(
    spark, tmp_path, configure, monkeypatch
):
    def run_and_capture_plan(writer) -> None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))

    data_dir = add_rows(tmp_path / "data", **make_edge_case_tables())
    plans = []
    for start_id in range(100, 900, 200):
        add_rows(
            tmp_path / "data",
            rating_requests=[
                (start_id + n, GUEST_USER_ID, n % 50, NEW_YEAR_2010) for n in range(200)
            ],
        )
    monkeypatch.setattr(sinks, "catch_up", run_and_capture_plan)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    assert (
        jobs.stream_score_requests(spark, data_dir, str(tmp_path / "output")).count()
        == 844
    )
    assert [
        state_dir.parent.name
        for state_dir in tmp_path.glob("output/checkpoints/*/state")
    ] == ["requests"]
    assert [
        line
        for line in plans[-1].splitlines()
        if "skew=true" in line and "user_id" in line
    ]
