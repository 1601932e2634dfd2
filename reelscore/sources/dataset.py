"""Input tables of the rating service, each stored as `<name>.parquet` in a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelscore.session import apply_defaults
from reelscore.sources import folders, text_files

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, epoch_s bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, epoch_s bigint",
    "rating_requests": "request_id bigint, user_id bigint, movie_id bigint, epoch_s bigint",
    "dat_lines": "line_id bigint, delivery_id bigint, file_name string, line_text string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
}


class Dataset:
    """Lazy access to the tables in a data directory. A table may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files, for checks that cannot assume the declared schema."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A glob pattern can match a single file, whereas a plain path must be a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def stream_dat_lines(self) -> DataFrame:
        """Stream raw lines from the landing table, falling back to '.dat' files under the data directory."""
        if self.has("dat_lines"):
            return self.stream("dat_lines")
        return text_files.stream_lines(self.spark, self.data_dir, "*.dat")

    @property
    def movies(self) -> DataFrame:
        """The movie catalog, one row per movie_id."""
        return self.table("movies")

    @property
    def ratings(self) -> DataFrame:
        """The rating log, one row per rating_id."""
        return self.table("ratings")

    @property
    def tags(self) -> DataFrame:
        """Free-text tags, which may include duplicate rows."""
        return self.table("movie_tags")

    @property
    def requests(self) -> DataFrame:
        """Deduplicated prediction requests. Retries appear in the source as exact duplicate rows."""
        return self.table("rating_requests").distinct()

    @cached_property
    def dat_lines(self) -> DataFrame:
        """Raw '::'-delimited lines from the landing table, falling back to the data directory's '.dat' files.

        Each line has a `line_key` that remains stable as new files arrive.
        """
        if self.has("dat_lines"):
            return self.table("dat_lines").withColumn("line_key", col("line_id"))
        return text_files.read_deliveries(self.spark, self.data_dir)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Raw lines of the merged export from the landing table, falling back to the data directory's '.csv' files."""
        if self.has("csv_lines"):
            return self.table("csv_lines")
        return text_files.read_csv_lines(self.spark, self.data_dir)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return folders.exists(self.spark, f"{self.data_dir}/{name}.parquet")
