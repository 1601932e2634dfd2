"""Save and load models. A snapshot contains the same four tables as the model in a data directory."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from reelscore.functions.stars import RATING_SCALE
from reelscore.functions.vectors import array_literal
from reelscore.model.factors import NORM_NAMES, SIDES, FactorModel
from reelscore.sources import saves, store

FACTOR_SCHEMAS = {
    "user": "user_id bigint, factors array<float>, bias float",
    "movie": "movie_id bigint, factors array<float>, bias float",
    "age": "age_bucket bigint, factors array<float>",
}
META_SCHEMA = ", ".join(
    ["global_bias float", *(f"{name} array<float>" for name in NORM_NAMES)]
)


def read_model_tables(spark: SparkSession, path: str) -> FactorModel:
    """Read a model from the user_factors, movie_factors, age_factors and model_meta tables under `path`."""
    tables = [
        spark.read.schema(FACTOR_SCHEMAS[side]).parquet(
            f"{path}/{side}_factors.parquet"
        )
        for side in SIDES
    ]
    meta = spark.read.schema(META_SCHEMA).parquet(f"{path}/model_meta.parquet").first()
    if meta is None:
        raise saves.IncompleteSnapshotError(
            f"The model at {path} has no row in model_meta."
        )
    return FactorModel(
        *tables,
        norms={name: meta[name] for name in NORM_NAMES},
        global_bias=meta.global_bias,
    )


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest snapshot committed by `save_model`, raising an error if a table is missing."""
    snapshot_dir, manifest = saves.get_latest_snapshot(spark, path)
    if manifest["rating_scale"] != RATING_SCALE:
        raise ValueError(
            f"The model at {path} is for ratings up to {manifest['rating_scale']} stars."
        )
    return read_model_tables(spark, snapshot_dir)


def open_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FactorModel:
    """Load the model from `model_dir` if given, otherwise from the tables in `data_dir`."""
    return (
        load_model(spark, model_dir)
        if model_dir
        else read_model_tables(spark, data_dir)
    )


def save_model(
    model: FactorModel, path: str, name: str = "factor_model"
) -> FactorModel:
    """Commit a new model snapshot and return the saved copy. On failure, the previous snapshot remains current."""
    spark = model.users.sparkSession
    tables = {f"{side}_factors.parquet": model.table(side) for side in SIDES}
    tables["model_meta.parquet"] = spark.range(1, numPartitions=1).select(
        lit(name).alias("model_name"),
        lit(model.global_bias).cast("float").alias("global_bias"),
        *(
            array_literal(model.norms[norm], "array<float>").alias(norm)
            for norm in NORM_NAMES
        ),
        lit(RATING_SCALE).alias("rating_scale"),
    )
    snapshot_dir = saves.begin_snapshot(spark, path)
    for table_name, df in tables.items():
        store.write_table(df, f"{snapshot_dir}/{table_name}")
    saves.commit_snapshot(
        spark,
        snapshot_dir,
        list(tables),
        n_factors=model.n_factors,
        rating_scale=RATING_SCALE,
    )
    return read_model_tables(spark, snapshot_dir)
