"""Refit a model's biases under the weighted absolute loss while keeping its factors frozen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelscore.functions.stars import LossWeights, to_unit_scale
from reelscore.model.factors import OTHER_SIDE, FactorModel
from reelscore.operators.medians import (
    weighted_medians_by_histogram,
    max_sortable_rows,
    weighted_medians_by_sort,
)
from reelscore.operators.stacking import union_with_label
from reelscore.sources.scratch import discard, materialize, scratch_scope

# Store weights as integer thousandths so that sums are exact and floating-point error cannot change a median.
WEIGHT_UNITS = 1000


def refit_biases(
    model: FactorModel,
    examples: DataFrame,
    sweeps: int = 5,
    weights: LossWeights = LossWeights(),
) -> DataFrame:
    """Refit user and movie biases on the examples the model can score. Returns (kind, entity_id, n_ratings, bias).

    With all other parameters fixed, the optimal bias is the weighted median of the residuals. Starting from the
    model's current biases, each coordinate descent sweep updates all user biases, then all movie biases.
    """
    residuals = _Residuals(model, examples, weights)
    biases = {
        side: model.table(side).select(f"{side}_id", col("bias").cast("double"))
        for side in OTHER_SIDE
    }
    for sweep in range(sweeps):
        for side, other_side in OTHER_SIDE.items():
            if sweep > 0:
                discard(biases[side])
            with scratch_scope() as scope:
                biases[side] = scope.keep(
                    residuals.best_biases(side, biases[other_side])
                )
    biases_with_counts = {
        side: df.join(residuals.sizes, f"{side}_id").select(
            col(f"{side}_id").alias("entity_id"), "n_ratings", "bias"
        )
        for side, df in biases.items()
    }
    return union_with_label(biases_with_counts, "kind")


class _Residuals:
    """Per-rating residuals before user and movie biases, with flags for hot keys that have too many rows to sort."""

    def __init__(self, model: FactorModel, examples: DataFrame, weights: LossWeights):
        residual = to_unit_scale(col("rating")) - (
            col("interaction") + model.global_bias
        )
        weight = F.round(weights.of(col("rating")) * WEIGHT_UNITS).cast("bigint")
        df = model.with_terms(examples).select(
            "user_id", "movie_id", residual.alias("gap"), weight.alias("weight")
        )
        df = materialize(df, "gaps")
        per_entity = df.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
        self.sizes = materialize(
            per_entity.agg(count("*").alias("n_ratings")), "rating-counts"
        )

        self._sortable = max_sortable_rows(df)
        hot_keys = self.sizes.filter(col("n_ratings") > self._sortable)
        n_hot_keys = hot_keys.agg(
            *(count(f"{side}_id").alias(side) for side in OTHER_SIDE)
        ).first()
        for side in OTHER_SIDE:
            if n_hot_keys[side]:
                hot_key_flags = hot_keys.select(
                    f"{side}_id", lit(True).alias(f"is_hot_{side}")
                ).dropna()
                df = df.join(
                    materialize(hot_key_flags, "hot-keys"), f"{side}_id", "left"
                )
        self._rows = materialize(df, "marked-gaps") if any(n_hot_keys) else df

    def best_biases(self, side: str, other_biases: DataFrame) -> DataFrame:
        """Compute the optimal biases for one side, holding the other side's biases fixed."""
        key_col, flag_col = f"{side}_id", f"is_hot_{side}"
        df = self._rows.join(other_biases, f"{OTHER_SIDE[side]}_id")
        df = df.withColumn("value", col("gap") - col("bias"))
        if flag_col in df.columns:
            hot_key_medians = weighted_medians_by_histogram(
                df.filter(flag_col), key_col, self._sortable
            )
            medians = weighted_medians_by_sort(
                df.filter(col(flag_col).isNull()), key_col
            ).unionByName(hot_key_medians)
        else:
            medians = weighted_medians_by_sort(df, key_col)
        return materialize(medians.withColumnRenamed("value", "bias"), f"{side}-biases")
