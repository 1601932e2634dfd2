"""Approximate top-k recommendations from candidate lists shared by users with similar vectors.

The full catalog is ranked only for a small set of pivot users. Every user is then scored against the nearest pivot's
top candidates. The candidate count is calibrated on a validation sample of other users. Pivots and candidate count
are fitted once per model, so recommendations do not depend on how the users are partitioned.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from reelscore.arrays import from_matrix, to_matrix
from reelscore.functions.hashing import DEFAULT_SEED, uniform
from reelscore.search.pivots import closest_pivots, distinct_rows
from reelscore.search.top_movies import TopMovies
from reelscore.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# User bias does not affect the ranking. This value keeps the top scores from tying at the upper clipping bound.
RANKING_BIAS = -0.5


@dataclass(frozen=True)
class CandidateSearchSettings:
    """Candidate generation settings. `recall` is the target fraction of recommendations in the user's exact top k.

    The pivot count is the square root of the user count, capped at `max_pivots`. Fewer pivots need more candidates.
    """

    recall: float = 0.97
    audited_users: int = 256
    max_pivots: int = 1024
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ShortLists:
    """Pivot vectors and their candidate lists: `length` rows of `aged_movies` per `pivot`."""

    k: int
    pivots: np.ndarray
    movies: DataFrame
    length: int

    @classmethod
    def fit(
        cls,
        users: DataFrame,
        movies: DataFrame,
        k: int,
        settings: CandidateSearchSettings,
    ) -> "ShortLists":
        """Fit the pivots and candidate lists. Both inputs must be non-empty and have the schemas `TopMovies` expects."""
        spark = users.sparkSession
        n_pivots = min(math.isqrt(users.count()), settings.max_pivots)
        shuffled_users = users.orderBy(
            uniform(lit(settings.seed), col("user_id")), "user_id"
        ).select("user_vector")
        sample_vectors = to_matrix(
            shuffled_users.limit(n_pivots + settings.audited_users).toArrow()[
                "user_vector"
            ]
        )
        pivots = distinct_rows(sample_vectors[:n_pivots])
        validation_vectors = sample_vectors[-settings.audited_users :]

        def rank_movies(vectors: np.ndarray, n_movies: int) -> DataFrame:
            key_columns = {
                "number": np.arange(len(vectors)),
                "pivot": closest_pivots(vectors, pivots)[:, 0],
            }
            queries = spark.createDataFrame(
                pa.table(key_columns | {"user_vector": from_matrix(vectors)})
            )
            search = TopMovies(pivots.shape[1], n_movies, key=list(key_columns))
            return search.ranked(
                queries.withColumn("user_bias", lit(RANKING_BIAS)), movies
            )

        with scratch_scope() as scope:
            n_movies = movies.count()
            rankings = materialize(
                rank_movies(pivots, n_movies).select("pivot", "movie_id", "rank"),
                "pivot-rankings",
            )
            top_k_ranks = (
                rank_movies(validation_vectors, k)
                .select("pivot", "movie_id")
                .join(rankings, ["pivot", "movie_id"])
            )
            n_candidates = max(
                int(
                    np.quantile(
                        top_k_ranks.toArrow()["rank"], settings.recall, method="higher"
                    )
                ),
                k,
            )
            candidates = (
                rankings.filter(col("rank") <= n_candidates)
                .drop("rank")
                .join(movies, "movie_id")
            )
            log.info(
                "%d pivots; each user is scored against %d of %d movies",
                len(pivots),
                n_candidates,
                n_movies,
            )
            return cls(
                k,
                pivots,
                scope.keep(materialize(candidates, "short-lists")),
                n_candidates,
            )

    def ranked(self, users: DataFrame) -> DataFrame:
        """Return each user's top k candidates with exact scores, as (user_id, rank, movie_id, predicted_rating)."""
        search = TopMovies(self.pivots.shape[1], self.k, match_on=["pivot"])
        return search.ranked(
            users.withColumn("pivot", _nearest_pivot(self.pivots)), self.movies
        )


def _nearest_pivot(pivots: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        return pa.array(
            closest_pivots(
                vectors.flatten().to_numpy().reshape(len(vectors), -1), pivots
            )[:, 0]
        )

    return find_nearest_pivot("user_vector")
