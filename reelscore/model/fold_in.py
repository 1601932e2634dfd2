"""Fold new users into a trained model while keeping its existing parameters frozen."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, avg, col, count, least, lit, when

from reelscore.model.factors import FactorModel
from reelscore.model.settings import TrainingSettings
from reelscore.model.training import EXAMPLE_COLUMNS, train
from reelscore.sources.scratch import materialize

# Users are independent when the movie parameters are frozen, so blocks can run many passes between merges.
FOLD_IN_SETTINGS = TrainingSettings(
    n_epochs=3, passes_per_epoch=12, step_size=0.01, users_only=True
)


def fold_in_users(
    model: FactorModel,
    examples: DataFrame,
    settings: TrainingSettings = FOLD_IN_SETTINGS,
) -> DataFrame:
    """Fit factors and a bias for each new user from their ratings of movies already in the model.

    Returns (user_id, n_ratings, factors, bias, loss_before, loss_after). `loss_before` is the baseline loss with
    zero factors and zero bias. Users whose loss does not improve fall back to that baseline.
    """
    new_user_ratings = examples.join(model.movies, "movie_id", "left_semi").join(
        model.users, "user_id", "left_anti"
    )
    df = materialize(new_user_ratings.select(*EXAMPLE_COLUMNS), "new-user-ratings")
    initial_model = replace(model, users=model.users.limit(0))
    fitted = train(
        df, replace(settings, users_only=True), start=initial_model
    ).model.users

    zeros = {"factors": array_repeat(lit(0.0), model.n_factors), "bias": lit(0.0)}
    loss = settings.weights.loss(col("prediction"), col("rating"))
    baseline = (
        replace(model, users=fitted.withColumns(zeros))
        .predict(df)
        .select(*df.columns, loss.alias("before"))
    )
    losses = (
        replace(model, users=fitted)
        .predict(baseline)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            avg("before").alias("loss_before"),
            avg(loss).alias("loss_fitted"),
        )
    )

    def select_best(name: str) -> Column:
        return (
            when(col("loss_fitted") < col("loss_before"), col(name))
            .otherwise(zeros[name])
            .alias(name)
        )

    loss_after = least("loss_fitted", "loss_before").alias("loss_after")
    return losses.join(fitted, "user_id").select(
        "user_id",
        "n_ratings",
        select_best("factors"),
        select_best("bias"),
        "loss_before",
        loss_after,
    )
