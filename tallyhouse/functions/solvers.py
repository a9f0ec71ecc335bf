"""Row-wise numerical root finding."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, when


def bisect_root(
    func: Callable[[Column], Column],
    is_increasing: Column,
    low: float,
    high: float,
    tolerance: float,
) -> Column:
    """Find a root of `func` to within `tolerance` by bisection. `func` must change sign between the bounds.

    `is_increasing` indicates, per row, whether `func` goes from negative to positive. Every row runs the
    same number of iterations, which guarantees convergence.
    """
    num_iterations = math.ceil(math.log2((high - low) / tolerance))
    step_sizes = lit([(high - low) / 2 ** (i + 2) for i in range(num_iterations)])

    def update_midpoint(midpoint: Column, step: Column) -> Column:
        return when((func(midpoint) < 0) == is_increasing, midpoint + step).otherwise(
            midpoint - step
        )

    return aggregate(step_sizes, lit((low + high) / 2), update_midpoint)
