"""Tests for the CLI, scratch storage and query plan scalability."""

from types import SimpleNamespace

import pytest

from reelscore import cli
from reelscore.plans import explore, scoring
from reelscore.sources import folders, scratch
from tests.support import collect_sorted_rows


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_cli_runs_job(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["most_rated", odd_dir, "n=1", "--save", str(tmp_path / "top")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")), "rank", "title"
    ) == [(1, "Paper Moonrise (1995)")]


@pytest.mark.parametrize(
    "argv",
    [
        ["no_such_job", "data"],
        ["most_rated", "data", "k=1"],
        ["recommend_for_user", "data"],
    ],
)
def test_cli_rejects_invalid_arguments_before_starting_spark(argv):
    with pytest.raises(SystemExit):
        cli.main(argv)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_materialize_writes_to_shared_dir(spark):
    (file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "example"
    ).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    (outer_file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "outer"
    ).inputFiles()
    with scratch.scratch_scope():
        (inner_file,) = scratch.materialize(
            spark.range(3, numPartitions=1), "inner"
        ).inputFiles()
    assert folders.exists(spark, outer_file) and not folders.exists(spark, inner_file)


def test_rating_stats_prunes_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in get_executed_plan(
        explore.rating_stats(spark, small_dir)
    )


@pytest.mark.parametrize("job", [scoring.predict_ratings, scoring.error_by_segment])
def test_scoring_avoids_forced_broadcasts_and_uses_skew_join_on_user_id(
    spark, odd, odd_dir, tmp_path, configure, job
):
    odd.ratings.repartition(8).write.parquet(str(tmp_path / "ratings.parquet"))
    for name in (
        "movies",
        "user_factors",
        "movie_factors",
        "age_factors",
        "model_meta",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    joins = [
        line
        for line in get_executed_plan(job(spark, str(tmp_path))).splitlines()
        if "Join" in line
    ]
    assert not [join for join in joins if "Broadcast" in join]
    assert [join for join in joins if "skew=true" in join and "user_id" in join]
