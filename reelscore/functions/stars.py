"""Star rating helpers: scaling to the model's unit range, half-star rounding and loss weights for extreme ratings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

RATING_SCALE = 5.0
HALF_STARS = tuple(step / 2 for step in range(1, 11))
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)

# A rating is extreme if it is strictly below LOW_RATING or strictly above HIGH_RATING.
LOW_RATING, HIGH_RATING = 1.5, 4.5


def to_unit_scale(rating: Column) -> Column:
    """Scale a star rating to a fraction of the maximum rating, which is the model's target."""
    return rating / RATING_SCALE


def nearest_half_star(rating: Column) -> Column:
    """Round to the nearest half star. Ties round to the whole star, so 3.25 becomes 3 and 3.75 becomes 4."""
    half_stars = rint(rating * 2)
    return when(half_stars == 0, 0.0).otherwise(half_stars / 2)


@dataclass(frozen=True)
class LossWeights:
    """Loss weights based on the true rating. Extreme ratings are rare, so the model would otherwise ignore them.

    `alpha` and `beta` are the coefficient and exponent of a curve that grows with distance from the scale's midpoint;
    `low_boost` and `high_boost` are additional multipliers for extreme ratings.
    """

    alpha: float = 5
    beta: float = 3
    low_boost: float = 5
    high_boost: float = 2

    def of(self, rating: Column) -> Column:
        """Return the loss weight for a star rating."""
        boost = (
            when(rating < LOW_RATING, self.low_boost)
            .when(rating > HIGH_RATING, self.high_boost)
            .otherwise(1)
        )
        return (
            1 + self.alpha * F.pow(F.abs(to_unit_scale(rating) - 0.5), float(self.beta))
        ) * boost

    def loss(self, prediction: Column, rating: Column) -> Column:
        """Return the weighted absolute error of a unit-scale prediction. Its unweighted mean is the model's loss."""
        return self.of(rating) * F.abs(prediction - to_unit_scale(rating))
