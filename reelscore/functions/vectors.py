"""Double-precision arithmetic on array columns."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

# Added to a vector's variance before taking the square root, to avoid division by zero.
NORM_EPSILON = 1e-5

# Longer sums are split into partial sums to keep the expression tree shallow.
TERMS_PER_SUM = 32


def array_literal(values: Iterable, data_type: str = "array<double>") -> Column:
    """Build an array literal of any nesting depth, passed to Spark in one call rather than element by element."""
    return from_json(lit(json.dumps(list(values))), data_type)


def normalize(col: str, gain: Sequence[float], bias: Sequence[float]) -> Column:
    """Apply ReLU to a vector column, followed by layer normalisation with the given gain and bias."""
    gains, biases = (
        ", ".join(f"{float(value)!r}D" for value in values) for values in (gain, bias)
    )
    relu = "greatest(double(x), 0D)"
    centered = f"({relu} - total / {len(gain)})"
    stddev = f"sqrt(squares / {len(gain)} + {NORM_EPSILON}D)"
    # Each aggregate's finish function binds its result, so that both sums are computed only once per vector.
    return expr(
        f"""aggregate(`{col}`, 0D, (total, x) -> total + {relu}, total ->
                aggregate(`{col}`, 0D, (squares, x) -> squares + pow({centered}, 2), squares ->
                    transform(`{col}`, (x, i) -> array({gains})[i] * {centered} / {stddev} + array({biases})[i])))"""
    )


def sum_of_products(columns: Sequence[str], length: int) -> Column:
    """Multiply the given vector columns element-wise and sum the products.

    The sum is unrolled because Spark generates code for plain arithmetic but interprets higher-order array functions.
    """
    terms = [
        " * ".join(f"get(`{name}`, {index})" for name in columns)
        for index in range(length)
    ]
    partial_sums = (
        " + ".join(terms[start : start + TERMS_PER_SUM])
        for start in range(0, length, TERMS_PER_SUM)
    )
    return expr(" + ".join(f"({partial_sum})" for partial_sum in partial_sums))
