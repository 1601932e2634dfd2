"""Statistics for plotting the rating distribution: histogram, density curve, summary and box plot."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelscore.operators.numbering import with_exclusive_prefix_sum
from reelscore.operators.statistics import quantile

# Distance from the quartiles to the box plot's outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


class RatingDistribution:
    """Exact statistics derived from a frequency table of non-null ratings, built in a single pass.

    For pre-aggregated input, `count` names the column holding the number of ratings each row represents.
    """

    def __init__(self, ratings: DataFrame, count: str | None = None):
        value_counts = (
            ratings.dropna(subset="rating")
            .groupBy("rating")
            .agg(F.sum(count or lit(1)).alias("n"))
        )
        self.values = with_exclusive_prefix_sum(
            value_counts, ["rating"], "n", "n_before"
        )
        rating, n = col("rating"), col("n")
        total, self.low, self.high, self.mean = self.values.agg(
            F.sum(n), F.min(rating), F.max(rating), F.sum(rating * n) / F.sum(n)
        ).first()
        self.total = total or 0

    def summary(self) -> DataFrame:
        """Return one row with the count, mean, sample standard deviation, min, max and quartiles."""
        mean = lit(self.low if self.low == self.high else self.mean).cast("double")
        total = lit(self.total)
        sum_squares = F.sum(col("n") * F.pow(col("rating") - mean, 2))
        return self.values.agg(
            coalesce(F.sum("n"), lit(0)).alias("n_ratings"),
            mean.alias("mean_rating"),
            sqrt(try_divide(sum_squares, total - 1)).alias("std_rating"),
            F.min("rating").alias("min_rating"),
            quantile(0.25, total).alias("q1"),
            quantile(0.5, total).alias("median_rating"),
            quantile(0.75, total).alias("q3"),
            F.max("rating").alias("max_rating"),
        )

    @cached_property
    def _quartiles(self) -> Row:
        return self.summary().select("q1", "median_rating", "q3").first()

    def box_plot(self) -> DataFrame:
        """Return one row with the quartiles, whisker endpoints within the fences, and outlier counts."""
        q1, median, q3 = (lit(value).cast("double") for value in self._quartiles)
        rating = col("rating")
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        is_low_outlier = rating < q1 - fence_offset
        is_high_outlier = rating > q3 + fence_offset
        return self.values.agg(
            q1.alias("q1"),
            median.alias("median_rating"),
            q3.alias("q3"),
            least(F.min(when(~is_low_outlier, rating)), q1).alias("low_whisker"),
            greatest(F.max(when(~is_high_outlier, rating)), q3).alias("high_whisker"),
            coalesce(F.sum(when(is_low_outlier, col("n"))), lit(0)).alias(
                "n_low_outliers"
            ),
            coalesce(F.sum(when(is_high_outlier, col("n"))), lit(0)).alias(
                "n_high_outliers"
            ),
        )

    def histogram(self, n_bins: int = 10) -> DataFrame:
        """Count ratings in equal-width bins from min to max, including empty bins. Only the last is right-closed."""
        low, high = (self.low, self.high) if self.total else (0.0, 0.0)
        if low == high:
            low, high = low - 0.5, high + 0.5
        edges = [low + i * (high - low) / n_bins for i in range(n_bins)] + [high]
        rating, bins = col("rating"), []
        for bin_no, (start, end) in enumerate(zip(edges, edges[1:]), start=1):
            in_bin = (rating >= start) & (
                rating <= end if bin_no == n_bins else rating < end
            )
            bins.append(
                struct(
                    lit(bin_no).alias("bin_no"),
                    lit(start).alias("bin_low"),
                    lit(end).alias("bin_high"),
                    F.sum(when(in_bin, col("n")).otherwise(0)).alias("n_ratings"),
                )
            )
        bin_counts = self.values.agg(array(*bins).alias("bins")).select(inline("bins"))
        return bin_counts.filter(col("n_ratings").isNotNull())

    def density(self, n_points: int = 200, n_bins: int = 10) -> DataFrame:
        """Compute a Gaussian kernel density estimate using Scott's rule. `scaled_count` is on the histogram's scale.

        Returns an empty DataFrame if there are fewer than two distinct values.
        """
        if self.low == self.high:
            return self.values.sparkSession.createDataFrame(
                [], "point_no int, x double, density double, scaled_count double"
            )
        bandwidth = self.summary().select("std_rating").first()[0] * self.total**-0.2
        span = self.high - self.low
        x = self.low + col("point_no") * span / (n_points - 1)
        kernel = exp(-F.pow((x - col("rating")) / bandwidth, 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        kde_sum = F.sum(col("n") * kernel)
        return (
            self.values.withColumn(
                "point_no", explode(sequence(lit(0), lit(n_points - 1)))
            )
            .groupBy("point_no")
            .agg(
                x.alias("x"),
                (kde_sum / self.total).alias("density"),
                (kde_sum * span / n_bins).alias("scaled_count"),
            )
        )
