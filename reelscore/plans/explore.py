"""Exploratory data analysis jobs for ratings of movies in the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from reelscore.operators import (
    catalog,
    cleaning,
    correlation,
    numbering,
    profiling,
    statistics,
)
from reelscore.operators.distribution import RatingDistribution
from reelscore.operators.stacking import union_with_label
from reelscore.plans.quality import INPUT_TABLES
from reelscore.sources import records
from reelscore.sources.csv_files import write_csv
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory
from reelscore.sources.scratch import materialize

# The first five rows, plus five at a large offset.
PREVIEW_SLICES = (range(0, 5), range(876_549, 876_554))


def _distribution(dataset: Dataset) -> RatingDistribution:
    return RatingDistribution(
        catalog.filter_in_catalog(dataset.ratings, dataset.movies)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, user and movie counts, maximum IDs and the number of rows without a release year."""
    dataset = Dataset(spark, data_dir)
    return statistics.size_summary(
        catalog.merge(dataset.ratings, catalog.with_year(dataset.movies))
    )


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year, rating count and distinct user count, including unrated movies."""
    dataset = Dataset(spark, data_dir)
    return statistics.movie_counts(dataset.ratings, dataset.movies)


def preview_rows(
    spark: SparkSession, data_dir: str, slices: Sequence[range] = PREVIEW_SLICES
) -> DataFrame:
    """Return slices of the merged ratings, indexed in movie_id and rating_id order."""
    dataset = Dataset(spark, data_dir)
    preview_df = numbering.select_row_slices(
        catalog.filter_in_catalog(dataset.ratings, dataset.movies),
        "movie_id",
        "rating_id",
        slices,
    )
    enriched_df = catalog.with_timestamp(catalog.merge(preview_df, dataset.movies))
    return enriched_df.select(
        "row_pos", "rating_id", "movie_id", "title", "user_id", "rating", "rated_at"
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, median and standard deviation per title."""
    dataset = Dataset(spark, data_dir)
    return statistics.title_stats(
        statistics.count_by_rating(dataset.ratings, "movie_id"), dataset.movies
    )


def popularity_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating count and mean rating for a scatter plot."""
    dataset = Dataset(spark, data_dir)
    return statistics.title_popularity(dataset.ratings, dataset.movies)


def most_rated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` titles by rating count, with their mean ratings."""
    return statistics.top_by_count(popularity_vs_rating(spark, data_dir), "title", n)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and summary statistics per user."""
    dataset = Dataset(spark, data_dir)
    return statistics.user_stats(
        catalog.filter_in_catalog(dataset.ratings, dataset.movies)
    )


def rating_histogram(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Compute a histogram of the ratings with equal-width bins."""
    return _distribution(Dataset(spark, data_dir)).histogram(n_bins)


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the ratings to overlay on the histogram."""
    return _distribution(Dataset(spark, data_dir)).density()


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the ratings."""
    return _distribution(Dataset(spark, data_dir)).summary()


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the ratings: quartiles, whiskers and outlier counts."""
    return _distribution(Dataset(spark, data_dir)).box_plot()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between user ID, movie ID, rating, release year and each genre."""
    dataset = Dataset(spark, data_dir)
    return correlation.correlation_matrix(
        dataset.ratings.drop("rating_id", "epoch_s"), catalog.with_year(dataset.movies)
    )


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, movie and user counts and the mean rating per genre and release year."""
    dataset = Dataset(spark, data_dir)
    return statistics.genre_year_stats(dataset.ratings, dataset.movies)


def age_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics bucketed by the movie's age at the time of the rating."""
    dataset = Dataset(spark, data_dir)
    return statistics.age_profile(dataset.ratings, dataset.movies)


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies in the merged export, each with its number of (title, genres) variants."""
    return catalog.catalog_variants(
        records.parse_export_records(Dataset(spark, data_dir).csv_lines)
    )


def explore_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis and return a summary as (section, item, value).

    Also writes the cleaned tags, title statistics, density curve and full correlation matrix.
    """
    dataset = Dataset(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    tables = {name: dataset.table(name) for name in INPUT_TABLES}
    output.report(column_types={name: dict(df.dtypes) for name, df in tables.items()})
    tags = write_csv(
        cleaning.drop_incomplete_tags(dataset.tags), output.path("tags"), quote_all=True
    )
    rating_counts = materialize(
        catalog.filter_in_catalog(
            statistics.count_by_rating(dataset.ratings, "movie_id"), dataset.movies
        ),
        "tally",
    )
    per_title = output.write(
        "rating_stats", statistics.title_stats(rating_counts, dataset.movies)
    )
    distribution = RatingDistribution(rating_counts, count="n")
    output.write("rating_density", distribution.density())
    correlations = output.write(
        "correlation_matrix", correlation_matrix(spark, data_dir)
    )

    def build_section(
        df: DataFrame, item_col: Column | str, value_col: str
    ) -> DataFrame:
        section_df = df.select(item_col, value_col).toDF("item", "value")
        return section_df.select(
            col("item").cast("string"), col("value").cast("double")
        )

    null_counts = union_with_label(
        {name: profiling.null_counts(df) for name, df in tables.items()}, "table_name"
    )
    merged_count = rating_counts.agg(coalesce(F.sum("n"), lit(0)).alias("count"))
    row_counts = union_with_label(
        {"clean_tags": tags.groupBy().count(), "movie_ratings": merged_count}, "name"
    )
    sections = {
        "missing": build_section(
            null_counts, concat_ws(".", "table_name", "column_name"), "n_null"
        ),
        "rows": build_section(row_counts, "name", "count"),
        "most_rated": build_section(
            statistics.top_by_count(per_title, "title", 10), "title", "n_ratings"
        ),
        "histogram": build_section(distribution.histogram(), "bin_no", "n_ratings"),
        "rating_corr": build_section(
            correlations.filter("col_a = 'rating' AND col_b != 'rating'"),
            "col_b",
            "pearson",
        ),
    }
    return union_with_label(sections, "section")
