"""Output directory for a job's tables and metrics report."""

import logging
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscore.functions.vectors import array_literal
from reelscore.sources import folders, store
from reelscore.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals so that evaluating it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.tvf.inline(
        array_literal(records, f"array<{struct_type.simpleString()}>")
    )


class OutputDirectory:
    """A job's output directory. Defaults to a new directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            location
            or f"{get_shared_folder(spark)}/reelscore-output/{uuid.uuid4().hex}"
        )
        self._figures: dict[str, object] = {}

    def path(self, name: str) -> str:
        """Return the path of `name` within the output directory."""
        return f"{self.location}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named Parquet table and read it back."""
        return store.write_table(df, self.path(name))

    def report(self, **metrics: object) -> None:
        """Log metrics and add them to the job's report file."""
        log.info("%s: %s", self.location, metrics)
        self._figures |= metrics
        folders.write_json(self.spark, self.path(REPORT_FILE), self._figures)
