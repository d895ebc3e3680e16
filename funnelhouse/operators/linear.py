"""Solving a sparse linear system to a tolerance, inside a task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks carry this code with them, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SEARCH_DIRECTIONS = 40


def solve_fixed_point(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    constants: np.ndarray,
    tolerance: float = 1e-13,
) -> np.ndarray:
    """The `x` with `x = constants + W x`, for a matrix `W` given by its non-zero entries.

    This is the restarted conjugate residual method (Eisenstat, Elman and Schultz 1983). It needs no
    limit on its steps, since it converges whenever the symmetric part of `I - W` is positive
    definite. Unlike plain substitution, it isn't slowed by a few states that are hard to leave.
    """
    solution = np.zeros(len(constants))
    residual = constants.astype(float)
    goal = tolerance * np.linalg.norm(residual)
    directions, images = np.empty((2, _MAX_SEARCH_DIRECTIONS, len(constants)))
    kept = 0
    while np.linalg.norm(residual) > goal:
        image = residual - np.bincount(rows, weights * residual[columns], len(residual))
        overlaps = images[:kept] @ image
        image -= overlaps @ images[:kept]
        length = np.linalg.norm(image)
        images[kept] = image / length
        directions[kept] = (residual - overlaps @ directions[:kept]) / length
        step = images[kept] @ residual
        solution += step * directions[kept]
        residual -= step * images[kept]
        kept = (kept + 1) % _MAX_SEARCH_DIRECTIONS
    return solution
