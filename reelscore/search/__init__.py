"""Top-k search for recommendations, similar movies and nearest-neighbor correction of predictions."""
