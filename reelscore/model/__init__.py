"""Tables, scoring, training, evaluation and baselines for the user, movie and movie-age factor model."""
