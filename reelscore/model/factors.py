"""Latent factor model and scoring logic.

With N the normalisation in `functions.vectors.normalize` and d the number of factors, the model predicts

    sum(N(user) * N(movie) * N(age)) / sqrt(d) + user bias + movie bias + global bias

on the unit scale, clipped to PREDICTION_LIMITS.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, when

from reelscore.functions.stars import RATING_SCALE, to_unit_scale
from reelscore.functions.vectors import array_literal, normalize, sum_of_products
from reelscore.operators import examples
from reelscore.operators.stacking import union_with_label

PREDICTION_LIMITS = (-0.1, 1.1)

SIDES = ("user", "movie", "age")
SIDE_KEYS = {"user": "user_id", "movie": "movie_id", "age": "age_bucket"}
OTHER_SIDE = {"user": "movie", "movie": "user"}
NORM_NAMES = (
    "user_gain",
    "user_shift",
    "movie_gain",
    "movie_shift",
    "age_gain",
    "age_shift",
)

# Upper bound on five-year buckets between four-digit years. The age vectors are small enough to inline in the plan.
MAX_AGE_BUCKETS = 2_000


@dataclass(frozen=True)
class FactorModel:
    """A latent factor model, stored as factor tables keyed by raw id plus a few shared parameters.

    `users` and `movies` hold (id, factors, bias). `ages` holds (age_bucket, factors), with buckets contiguous from 0.
    `norms` maps each name in NORM_NAMES to its normalisation parameters.
    """

    users: DataFrame
    movies: DataFrame
    ages: DataFrame
    norms: Mapping[str, Sequence[float]]
    global_bias: float

    @property
    def n_factors(self) -> int:
        """The number of latent factors per vector."""
        return len(self.norms["user_gain"])

    def table(self, side: str) -> DataFrame:
        """Return the raw factor table for one of SIDES."""
        return {"user": self.users, "movie": self.movies, "age": self.ages}[side]

    def normalized(self, side: str) -> DataFrame:
        """Return (id, <side>_vector, <side>_bias) for scoring, normalised once per entity rather than per rating."""
        vector = normalize(
            "factors", self.norms[f"{side}_gain"], self.norms[f"{side}_shift"]
        )
        rename_map = {"factors": f"{side}_vector", "bias": f"{side}_bias"}
        columns = (
            {"factors": vector}
            if side == "age"
            else {"factors": vector, "bias": col("bias").cast("double")}
        )
        return self.table(side).withColumns(columns).withColumnsRenamed(rename_map)

    @cached_property
    def _age_vectors(self) -> list[list[float]]:
        rows = (
            self.normalized("age")
            .orderBy("age_bucket")
            .limit(MAX_AGE_BUCKETS + 1)
            .collect()
        )
        if [row.age_bucket for row in rows] != list(
            range(min(len(rows), MAX_AGE_BUCKETS))
        ):
            raise ValueError(
                f"Age buckets must run from 0 without gaps and stay below {MAX_AGE_BUCKETS}."
            )
        return [row.age_vector for row in rows]

    def cap(self, bucket: Column) -> Column:
        """Cap an age bucket at the model's maximum bucket."""
        max_bucket = len(self._age_vectors) - 1
        return when(bucket > max_bucket, max_bucket).otherwise(bucket)

    def age_vector(self, bucket: Column) -> Column:
        """Look up the normalised vector for an age bucket."""
        return get(
            array_literal(self._age_vectors, "array<array<double>>"), self.cap(bucket)
        )

    def with_terms(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `interaction`, `user_bias` and `movie_bias` to a DataFrame with (user_id, movie_id, age_bucket).

        Rows with an unknown user or movie are dropped, or get nulls with `how="left"`. The output `age_bucket` is
        capped. Supports streaming DataFrames.
        """
        joined = (
            # Join users first: this join may need a shuffle, so run it while the rows are still narrow.
            df.join(self.normalized("user"), "user_id", how)
            .join(self.normalized("movie"), "movie_id", how)
            .withColumn("age_vector", self.age_vector(col("age_bucket")))
            .withColumn("age_bucket", self.cap(col("age_bucket")))
        )
        interaction = sum_of_products(
            [f"{side}_vector" for side in SIDES], self.n_factors
        ) / math.sqrt(self.n_factors)
        return joined.select(
            *df.columns, interaction.alias("interaction"), "user_bias", "movie_bias"
        )

    def predict(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the model terms, the clipped `prediction` on the unit scale and `predicted_rating` in stars."""
        raw_score = (
            col("interaction") + col("user_bias") + col("movie_bias") + self.global_bias
        )
        lower, upper = PREDICTION_LIMITS
        prediction = (
            when(raw_score < lower, lower)
            .when(raw_score > upper, upper)
            .otherwise(raw_score)
        )
        predictions = self.with_terms(df, how).withColumn("prediction", prediction)
        return predictions.withColumn(
            "predicted_rating", col("prediction") * RATING_SCALE
        )

    def with_residual(self, ratings: DataFrame) -> DataFrame:
        """Score rated rows and add `residual`, the rating minus the prediction on the unit scale."""
        return self.predict(ratings).withColumn(
            "residual", to_unit_scale(col("rating")) - col("prediction")
        )

    def score_ratings(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Add predictions and residuals to ratings, dropping those that cannot be scored."""
        return self.with_residual(examples.get_usable_ratings(ratings, movies))

    def score_requests(self, requests: DataFrame, movies: DataFrame) -> DataFrame:
        """Score requests using the movie's age at request time, dropping those that cannot be scored."""
        joined = requests.filter(col("epoch_s").isNotNull()).join(
            examples.release_years(movies), "movie_id"
        )
        return self.predict(examples.with_age(joined))

    def normalized_elements(self) -> DataFrame:
        """Explode all normalised vectors into (kind, entity_id, pos, value) rows."""
        elements = {
            side: self.normalized(side).select(
                col(key).alias("entity_id"),
                posexplode(f"{side}_vector").alias("pos", "value"),
            )
            for side, key in SIDE_KEYS.items()
        }
        return union_with_label(elements, "kind")

    def parameters(self) -> DataFrame:
        """Return all parameters as (kind, entity_id, factors, bias). Shared parameters use entity_id 0."""

        def project(entity_id: Column, factors: Column, bias: Column) -> list[Column]:
            types = {
                "entity_id": "bigint",
                "factors": "array<double>",
                "bias": "double",
            }
            return [
                value.cast(types[name]).alias(name)
                for name, value in zip(types, (entity_id, factors, bias))
            ]

        null = lit(None)
        one_row = self.users.sparkSession.range(1, numPartitions=1)
        dfs = {
            side: self.table(side).select(
                project(
                    col(key), col("factors"), null if side == "age" else col("bias")
                )
            )
            for side, key in SIDE_KEYS.items()
        }
        dfs |= {
            name: one_row.select(project(lit(0), array_literal(self.norms[name]), null))
            for name in NORM_NAMES
        }
        dfs["global"] = one_row.select(project(lit(0), null, lit(self.global_bias)))
        return union_with_label(dfs, "kind")
