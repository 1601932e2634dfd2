"""Tests for refitting model biases."""

import numpy as np
import pandas as pd

from reelscore.model import refit
from reelscore.operators import examples, medians
from reelscore.sources import folders
from tests.support import assert_same_rows


def test_hot_key_bias_refit_matches_sort_based_refit(odd, odd_model, monkeypatch):
    ratings_df = examples.get_usable_ratings(odd.ratings, odd.movies)
    expected = refit.refit_biases(odd_model, ratings_df, sweeps=1).toArrow()
    monkeypatch.setattr(medians, "SORTABLE_ROWS", (20, 20))
    assert_same_rows(
        refit.refit_biases(odd_model, ratings_df, sweeps=1).toArrow(),
        expected,
        tolerance=0,
    )
