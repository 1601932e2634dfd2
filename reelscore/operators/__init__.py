"""DataFrame transformations for cleaning, validating, profiling and preparing ratings."""
