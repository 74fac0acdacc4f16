"""Damped Newton solver for weighted logistic regression, converging in about ten passes over the data.

The model table has nearly collinear type flags and heavy-tailed ratios, which suits neither of MLlib's
solvers: L-BFGS needs about 300 passes, and iteratively reweighted least squares, which has no step
damping, diverges. With a few dozen features the Hessian is tiny, so damped Newton steps are the better
trade-off. Each pass sums the loss, gradient and Hessian on the executors, for several penalties at once.

The functions that run on executors are closures that depend only on NumPy and Arrow, so this package
does not need to be installed there.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.sources.storage import checkpoint_df
from ledgersieve.tuning import task_rows

MAX_ITERATIONS = 300
# Relative tolerance: the solver stops when a full step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-11


@dataclass
class SolverState:
    """Solver state for one penalty. ``weights`` holds the intercept, then one coefficient per feature."""

    penalty: float
    weights: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Given the sums at ``weights + step``, accept the step and compute the next, or halve it if it overshot."""
        trial_weights = self.weights + self.step
        ridge = self.penalty * (np.arange(len(trial_weights)) > 0)
        objective = loss + ridge @ trial_weights**2 / 2
        if not objective <= self.objective * (1 + _TOLERANCE):
            self.step = self.step / 2
            return
        gradient = gradient + ridge * trial_weights
        self.weights, self.objective = trial_weights, float(objective)
        self.step = -np.linalg.solve(hessian + np.diag(ridge), gradient)
        if -gradient @ self.step / 2 <= _TOLERANCE * objective:
            self.weights, self.converged = trial_weights + self.step, True


def minimise_log_loss(
    examples: DataFrame,
    penalties: Sequence[float] = (0.0,),
    max_iterations: int = MAX_ITERATIONS,
    first_intercept: float = 0.0,
    rough: DataFrame | None = None,
) -> list[SolverState]:
    """Minimise the summed weighted log loss plus ``penalty / 2`` times the squared coefficients.

    The columns of ``examples`` are all doubles: a target in [0, 1], a weight, and then the features.
    ``rough`` is an optional sample with the same schema. The solver warm-starts from the sample's
    optimum, so it needs fewer passes over ``examples`` to converge.
    """
    num_params = len(examples.columns) - 1
    initial_weights = first_intercept * (np.arange(num_params) == 0)
    solutions, warm_start_passes = [
        SolverState(penalty, initial_weights, np.zeros(num_params))
        for penalty in penalties
    ], 0
    if rough is not None:
        warm_start_passes = _search(rough, solutions, max_iterations // 2)
        solutions = [
            SolverState(solution.penalty, solution.weights, np.zeros(num_params))
            for solution in solutions
        ]
    _search(examples, solutions, max_iterations - warm_start_passes)
    if not all(solution.converged for solution in solutions):
        warnings.warn(
            f"the fit has not converged after {max_iterations} iterations", stacklevel=2
        )
    return solutions


def _search(
    examples: DataFrame, solutions: Sequence[SolverState], max_passes: int
) -> int:
    """Iterate until all solutions converge or ``max_passes`` is reached, and return the number of passes."""
    num_params = len(examples.columns) - 1
    packed_df = _pack_batches(examples)
    reduce_on_driver = packed_df.rdd.getNumPartitions() * len(
        solutions
    ) * num_params**2 <= task_rows(examples.sparkSession)
    for num_passes in range(max_passes):
        active = [solution for solution in solutions if not solution.converged]
        if not active:
            return num_passes
        trial_weights = np.array(
            [solution.weights + solution.step for solution in active]
        )
        for solution, sums in zip(
            active,
            _sum_derivatives(packed_df, trial_weights, reduce_on_driver),
            strict=True,
        ):
            solution.advance(
                sums[0],
                sums[1 : num_params + 1],
                sums[num_params + 1 :].reshape(num_params, num_params),
            )
    return max_passes


def _pack_batches(examples: DataFrame) -> DataFrame:
    """Checkpoint each Arrow batch as one serialised matrix to avoid per-row conversion in later passes."""

    def pack(batches):
        for batch in batches:
            matrix = np.stack([column.to_numpy() for column in batch.columns])
            yield pa.record_batch({"matrix": [matrix.tobytes()]})

    return checkpoint_df(examples.mapInArrow(pack, "matrix binary"))


def _sum_derivatives(
    packed_df: DataFrame, trial_weights: np.ndarray, reduce_on_driver: bool
) -> np.ndarray:
    """Compute the loss, gradient and flattened Hessian at each row of ``trial_weights``.

    With ``reduce_on_driver``, the per-partition sums are collected directly, avoiding a shuffle on each pass.
    """
    num_params = trial_weights.shape[1]

    def sum_partition_derivatives(batches):
        sums = np.zeros((len(trial_weights), 1 + num_params + num_params * num_params))
        for batch in batches:
            for packed in batch.column(0):
                matrix = np.frombuffer(packed.as_buffer()).reshape(num_params + 1, -1)
                target, weight = matrix[:2]
                inputs = np.vstack([np.ones_like(weight), matrix[2:]])
                for total, log_odds in zip(sums, trial_weights @ inputs, strict=True):
                    softplus = np.logaddexp(0, log_odds)
                    probability = np.exp(log_odds - softplus)
                    weighted_inputs = inputs * np.sqrt(
                        weight * probability * np.exp(-softplus)
                    )
                    total[0] += weight @ (softplus - target * log_odds)
                    total[1 : num_params + 1] += inputs @ (
                        weight * (probability - target)
                    )
                    total[num_params + 1 :] += (
                        weighted_inputs @ weighted_inputs.T
                    ).ravel()
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = packed_df.mapInArrow(
        sum_partition_derivatives, "cell bigint, part double"
    )
    indices, values = (
        (
            partial_sums_df
            if reduce_on_driver
            else partial_sums_df.groupBy("cell").agg(F.sum("part"))
        )
        .toArrow()
        .columns
    )
    return np.bincount(indices.to_numpy(), values.to_numpy()).reshape(
        len(trial_weights), -1
    )
