"""Streaming job entry points.

Each job processes the files available in the data directory and returns its output table. Rerunning with the same
`output_dir` resumes from the checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelscore.model.settings import TrainingSettings
from reelscore.model.storage import open_model
from reelscore.operators import catalog, examples, statistics
from reelscore.sources import records, store
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory
from reelscore.sources.versions import MergedTable, VersionedTable
from reelscore.streaming import flows, sinks
from reelscore.streaming.model_refresh import ModelRegistry

TITLE_STATS_SCHEMA = "title string, n_ratings bigint, mean_rating double, median_rating double, std_rating double"
LATEST_SCHEMA = "user_id bigint, movie_id bigint, rating_id bigint, rating double, epoch_s bigint, n_versions bigint"
MONTHLY_ERROR_SCHEMA = (
    "month_start date, n_scored bigint, mae double, rmse double, mean_error double"
)
MONTHLY_TOP_TITLES_SCHEMA = "month_start date, rank int, title string, n_ratings bigint"


def _get_table_and_checkpoint_paths(
    output: OutputDirectory, name: str
) -> tuple[str, str]:
    """Return a table's path and the checkpoint path of the query that writes to it."""
    return output.path(name), output.path(f"checkpoints/{name}")


def stream_ratings_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming ratings and append them to the store, partitioned by release year."""
    dataset = Dataset(spark, data_dir)
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "movie_ratings"
    )
    enriched_df = catalog.enrich(dataset.stream("ratings"), dataset.movies)
    sinks.catch_up(
        sinks.append_to(enriched_df, location, checkpoint, store.YEAR_PARTITION_COLUMNS)
    )
    return store.read_table(spark, location, enriched_df.schema)


def stream_dat_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate '.dat' ratings, quarantining malformed and incomplete lines."""
    output = OutputDirectory(spark, output_dir)
    lines = records.filter_lines_by_kind(
        Dataset(spark, data_dir).stream_dat_lines(), "ratings"
    )
    ratings, (location, checkpoint) = flows.parse_distinct_ratings(
        lines
    ), _get_table_and_checkpoint_paths(output, "ratings")
    sinks.catch_up(
        sinks.append_to(ratings, location, checkpoint),
        sinks.append_to(
            flows.get_rejected_lines(lines),
            *_get_table_and_checkpoint_paths(output, "quarantine"),
        ),
    )
    return store.read_table(spark, location, ratings.schema)


def stream_title_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the rating count, mean, exact median and standard deviation for each title.

    The streaming state holds one count per movie and rating value.
    """
    dataset = Dataset(spark, data_dir)
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "title_stats"
    )
    table = VersionedTable(spark, location, TITLE_STATS_SCHEMA)
    counts = statistics.count_by_rating(dataset.stream("ratings"), "movie_id")
    sinks.catch_up(
        sinks.publish_to(
            counts,
            partial(statistics.title_stats, movies=dataset.movies),
            table,
            checkpoint,
        )
    )
    return table.read()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, updated and late-arriving ratings, keeping the latest per user and movie."""
    ratings = Dataset(spark, data_dir).stream("ratings")
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "latest_ratings"
    )
    table = MergedTable(
        spark, location, LATEST_SCHEMA, ["user_id", "movie_id"], flows.latest_ratings
    )
    sinks.catch_up(sinks.merge_into(ratings, flows.rating_versions, table, checkpoint))
    return table.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming prediction request once, or report why it cannot be scored.

    One query deduplicates retried requests, and a second scores its output.
    """
    dataset = Dataset(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    model = open_model(spark, data_dir, model_dir)
    requests = dataset.stream("rating_requests").dropDuplicates(["request_id"])
    sinks.catch_up(
        sinks.append_to(requests, *_get_table_and_checkpoint_paths(output, "requests"))
    )
    unique_requests = spark.readStream.schema(requests.schema).parquet(
        output.path("requests")
    )
    responses = flows.predict_requests(unique_requests, model, dataset.movies)
    sinks.catch_up(
        sinks.append_to(responses, *_get_table_and_checkpoint_paths(output, "answers"))
    )
    return store.read_table(spark, output.path("answers"), responses.schema)


def stream_monthly_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain monthly error metrics to show when the model needs retraining."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "monthly_error"
    )
    table = MergedTable(
        spark,
        location,
        MONTHLY_ERROR_SCHEMA,
        ["month_start"],
        flows.pooled_errors,
        merges_per_snapshot=1,
    )
    compute_errors = partial(flows.monthly_errors, model=model, movies=dataset.movies)
    sinks.catch_up(
        sinks.merge_into(dataset.stream("ratings"), compute_errors, table, checkpoint)
    )
    return table.read()


def stream_monthly_most_rated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Maintain the `n` most rated titles for each month.

    The streaming state holds one count per month and movie.
    """
    dataset = Dataset(spark, data_dir)
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "monthly_most_rated"
    )
    table = VersionedTable(spark, location, MONTHLY_TOP_TITLES_SCHEMA)
    rank_titles = partial(flows.monthly_charts, movies=dataset.movies, n=n)
    sinks.catch_up(
        sinks.publish_to(
            flows.count_monthly_ratings(dataset.stream("ratings")),
            rank_titles,
            table,
            checkpoint,
        )
    )
    return table.read()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(n_epochs=2),
) -> DataFrame:
    """Incrementally train a saved model on incoming ratings and return the history of published versions."""
    dataset = Dataset(spark, data_dir)
    location, checkpoint = _get_table_and_checkpoint_paths(
        OutputDirectory(spark, output_dir), "models"
    )
    registry = ModelRegistry(open_model(spark, data_dir, model_dir), location, settings)
    usable_ratings = examples.get_usable_ratings(
        dataset.stream("ratings"), dataset.movies
    )
    sinks.catch_up(
        usable_ratings.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(registry.learn)
    )
    return registry.history()
