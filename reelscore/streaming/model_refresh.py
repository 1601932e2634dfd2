"""Incremental training on incoming ratings, publishing a new model version after each micro-batch.

A fraction of each batch is held out. A version uses the newly trained parameters only if they reduce the holdout
loss. Otherwise it keeps the previous parameters and only adds neutral entries for new users and movies.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from reelscore.model.factors import FactorModel
from reelscore.model.initialization import with_newcomers
from reelscore.model.settings import TrainingSettings
from reelscore.model.storage import load_model, save_model
from reelscore.model.training import EXAMPLE_COLUMNS, train
from reelscore.operators import sampling
from reelscore.sources import folders
from reelscore.sources.output import create_small_df
from reelscore.sources.scratch import materialize, scratch_scope

RELEASE_SCHEMA = (
    "version bigint, n_examples bigint, n_users bigint, n_movies bigint, n_new_users bigint, n_new_movies bigint, "
    "n_held_out bigint, loss_before double, loss_trained double, is_accepted boolean, loss_after double"
)

HOLDOUT_FRACTION = 0.1


class ModelRegistry:
    """A directory of published model versions. A version is committed by writing its release metadata."""

    def __init__(
        self, base_model: FactorModel, location: str, settings: TrainingSettings
    ):
        self._spark = base_model.users.sparkSession
        self._base = base_model
        self._location = location
        self._settings = settings

    def _folder(self, version: int) -> str:
        return f"{self._location}/{version:010d}"

    def _releases(self) -> Iterator[dict]:
        """Yield each version's release metadata, newest first."""
        for name in reversed(folders.list_names(self._spark, self._location)):
            if release := folders.read_json(
                self._spark, f"{self._location}/{name}/release.json"
            ):
                yield release

    def current(self) -> tuple[int, FactorModel]:
        """Return the latest version and its model, or -1 and the base model if none has been published."""
        latest_release = next(self._releases(), None)
        if latest_release is None:
            return -1, self._base
        return latest_release["version"], load_model(
            self._spark, self._folder(latest_release["version"])
        )

    def learn(self, examples: DataFrame, version: int) -> None:
        """Train the current model on a batch and publish it as `version`, skipping batches already processed."""
        latest_version, model = self.current()
        if version <= latest_version:
            return
        with scratch_scope():
            examples = materialize(examples.select(*EXAMPLE_COLUMNS), "arrived")
            split = sampling.split(
                examples, test_share=HOLDOUT_FRACTION, purpose="refresh"
            )
            if split.n_test == 0:
                return
            trained_model = train(split.train, self._settings, start=model).model
            baseline = with_newcomers(model, examples)
            candidate = with_newcomers(trained_model, examples)
            baseline_loss = self._loss(baseline, split.test)
            candidate_loss = self._loss(candidate, split.test)
            is_accepted = candidate_loss < baseline_loss
            saved_model = save_model(
                candidate if is_accepted else baseline, self._folder(version)
            )
        n_users = saved_model.users.count()
        n_movies = saved_model.movies.count()
        release = {
            "version": version,
            "n_examples": split.n_train + split.n_test,
            "n_users": n_users,
            "n_movies": n_movies,
            "n_new_users": n_users - model.users.count(),
            "n_new_movies": n_movies - model.movies.count(),
            "n_held_out": split.n_test,
            "loss_before": baseline_loss,
            "loss_trained": candidate_loss,
            "is_accepted": is_accepted,
            "loss_after": candidate_loss if is_accepted else baseline_loss,
        }
        folders.write_json(
            self._spark, f"{self._folder(version)}/release.json", release
        )

    def _loss(self, model: FactorModel, examples: DataFrame) -> float:
        loss = self._settings.weights.loss(col("prediction"), col("rating"))
        return model.predict(examples).agg(avg(loss)).first()[0]

    def history(self) -> DataFrame:
        """Return one row per version, with the holdout loss of the baseline, candidate and published models."""
        return create_small_df(
            self._spark,
            [release.values() for release in self._releases()],
            RELEASE_SCHEMA,
        )
