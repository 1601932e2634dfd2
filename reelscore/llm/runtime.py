"""Spark helpers shared by the operators: Arrow UDF wrappers, checkpointing and size-checked broadcasts."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from reelscore.llm.text.blocks import BLOCK_CHARS, TextBlock, iter_blocks
from reelscore.session import RUNTIME_DEFAULTS, apply_defaults
from reelscore.shipping import ship_package
from reelscore.sources.scratch import materialize

# Document lengths vary widely, so limit the Arrow batches sent to Python by bytes rather than by row count.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 1_000_000


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime and Arrow defaults, and ship the package to the Python workers."""
    apply_defaults(spark, RUNTIME_DEFAULTS | ARROW_DEFAULTS)
    ship_package(spark)


def apply_arrow_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply `kernel` to a column as an Arrow UDF."""

    @arrow_udf(return_type)
    def process_batch(values: pa.Array) -> pa.Array:
        return kernel(values)

    prepare_session(SparkSession.active())
    # Kernels are deterministic, but marking the UDF nondeterministic stops filter pushdown from evaluating it twice.
    return process_batch.asNondeterministic()(column)


def per_text(
    kernel: Callable[[TextBlock], pa.Array],
    return_type: str,
    text: Column | str,
    block_chars: int = BLOCK_CHARS,
) -> Column:
    """Apply `kernel` to a text column in blocks. The kernel must return one value per text in the block."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(block) for block in iter_blocks(to_strings(texts), block_chars)]
        )

    return apply_arrow_udf(process_texts, return_type, text)


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert an Arrow array to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table in the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, numeric DataFrame if it has at most MAX_BROADCAST_ROWS rows.

    A broadcast join avoids shuffling the document text. Larger tables fall back to a shuffle join with the same result.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
