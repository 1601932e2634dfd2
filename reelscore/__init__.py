"""Loading, analysis, rating prediction and recommendation for movie ratings on Apache Spark."""
