"""Rating fields, the rating scale, and expressions for validating and hashing ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
HALF_STARS = (0.5, 1.5, 2.5, 3.5, 4.5)
RATING_STEPS = tuple(sorted(WHOLE_STARS + HALF_STARS))


def is_complete_rating() -> Column:
    """Return true if none of the four rating fields is null."""
    return F.expr(" AND ".join(f"{field} IS NOT NULL" for field in RATING_FIELDS))


def is_rating_in_range() -> Column:
    """Return true if ``rating`` is in range, even between half-star steps; null if it is null."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Return true if the rating is complete and in range; never null."""
    return is_complete_rating() & is_rating_in_range()


def classify_star_rating() -> Column:
    """Classify ``rating`` as a 'whole' or 'half' star value, or 'other' for anything else."""
    rating = F.col("rating")
    return (
        F.when(rating.isin(*WHOLE_STARS), "whole")
        .when(rating.isin(*HALF_STARS), "half")
        .otherwise("other")
    )


def user_movie_hash_sql(seed: int) -> str:
    """Return SQL for a deterministic pseudo-random key: the MD5 of 'seed:user_id:movie_id'."""
    return f"md5(concat_ws(':', '{seed}', user_id, movie_id))"


def assign_fold(seed: int, folds: int) -> Column:
    """Assign a zero-based cross-validation fold, shared by all ratings of a user-movie pair."""
    return F.expr(
        f"int(bigint(conv(left({user_movie_hash_sql(seed)}, 8), 16, 10)) % {folds})"
    )
