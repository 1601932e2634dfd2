"""Test exact and approximate search against known or brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from reelscore.arrays import to_matrix
from reelscore.plans import neighbors_sql, recommendations, recommendations_sql
from reelscore.search.lookalikes import ShortLists
from reelscore.sources.saves import IncompleteSnapshotError
from tests.support import assert_same_rows, run_sql


def test_recommends_top_k_for_known_user_and_nothing_for_unknown_user(spark, odd_dir):
    tied_scores_df = recommendations.recommend_for_user(spark, odd_dir, user_id=4, k=3)
    assert tied_scores_df.select("movie_id", "predicted_rating").collect() == [
        (1, 5.5),
        (2, 5.5),
        (3, 5.5),
    ]
    assert (
        recommendations.recommend_for_user(spark, odd_dir, user_id=-1).collect() == []
    )


class GroundTruth:
    """Exact nearest-neighbour distances and residual corrections for a dataset's test ratings."""

    def __init__(self, data_dir: str):
        table = run_sql(
            data_dir,
            f"SELECT * FROM ({neighbors_sql.STANDARDIZED_FEATURES}) ORDER BY rating_id",
        )
        self.ids = table["rating_id"].to_numpy()
        self.features = to_matrix(table["features"])
        self.is_test = table["is_test"].to_numpy()
        train_features = self.features[~self.is_test]
        residuals = table["residual"].to_numpy()[~self.is_test]
        squared_norms = (train_features**2).sum(axis=1)
        self.last_distance = []
        self.correction = []
        for query in self.features[self.is_test]:
            candidates = np.sort(
                np.argpartition(squared_norms - train_features @ (2 * query), 100)[:100]
            )
            distances = np.linalg.norm(train_features[candidates] - query, axis=1)
            top_k = np.argsort(distances.round(9), kind="stable")[:15]
            self.last_distance.append(distances[top_k[-1]])
            weights = (
                distances[top_k] == 0 if distances.min() == 0 else 1 / distances[top_k]
            )
            self.correction.append(
                np.average(residuals[candidates[top_k]], weights=weights)
            )

    def recall_of(self, neighbors_df) -> float:
        """Return recall, asserting each test rating has 15 distinct training neighbours ranked by true distance."""
        neighbors_df = neighbors_df.toPandas().sort_values(["rating_id", "rank"])
        assert (
            neighbors_df.rating_id.tolist()
            == np.repeat(self.ids[self.is_test], 15).tolist()
        )
        assert not neighbors_df.duplicated(["rating_id", "neighbor_id"]).any()
        query_indices = np.searchsorted(self.ids, neighbors_df.rating_id)
        neighbor_indices = np.searchsorted(self.ids, neighbors_df.neighbor_id)
        assert not self.is_test[neighbor_indices].any()
        true_distances = np.linalg.norm(
            self.features[query_indices] - self.features[neighbor_indices], axis=1
        )
        np.testing.assert_allclose(neighbors_df.distance, true_distances, atol=1e-9)
        distances = neighbors_df.distance.to_numpy().reshape(-1, 15)
        assert (np.diff(distances) >= -1e-9).all()
        return (distances <= np.array(self.last_distance)[:, None] + 1e-9).mean()


def test_recommend_approx_has_high_recall_and_is_independent_of_partitioning(
    spark, medium_dir, monkeypatch, configure
):
    def fit_spy(*args) -> ShortLists:
        fitted.append(original_fit(*args))
        return fitted[-1]

    original_fit = ShortLists.fit
    fitted = []
    results = []
    monkeypatch.setattr(ShortLists, "fit", fit_spy)
    for n_partitions in (1, 8, 200):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        results.append(recommendations.recommend_approx(spark, medium_dir).toArrow())
        assert_same_rows(results[-1], results[0], tolerance=1e-12)
    assert (
        fitted[0].length
        < len(run_sql(medium_dir, "SELECT movie_id FROM movie_factors")) / 4
    )
    approx_df = results[0].to_pandas().sort_values(["user_id", "rank"])
    exact_df = run_sql(
        medium_dir, recommendations_sql.TOP_TEN_RECOMMENDATIONS
    ).to_pandas()
    assert approx_df.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        exact_df.user_id, 10
    )
    assert (approx_df.groupby("user_id").predicted_rating.diff().dropna() <= 1e-9).all()
    matched_df = approx_df.merge(exact_df, on=["user_id", "movie_id"])
    np.testing.assert_allclose(
        matched_df.predicted_rating_x, matched_df.predicted_rating_y
    )
    score_thresholds = approx_df.user_id.map(
        exact_df.groupby("user_id").predicted_rating.min()
    )
    assert 0.93 < (approx_df.predicted_rating >= score_thresholds - 1e-9).mean() < 1
