"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities.

A cell is a combination of values, one per margin. Every value has a factor, and a cell's
probability is the product of its factors, capped at 1. Each margin is scaled to its targets in
turn until convergence.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, posexplode, try_divide, when

from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

# Cap the factors, since conflicting targets would otherwise cause floating-point overflow.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class RakingSettings:
    """Raking settings. Fitting stops once no share error exceeds `tolerance`, or after `max_sweeps`.

    Up to `held_cells` cells are fitted in memory. Larger inputs use Spark, with the same results.
    """

    max_sweeps: int = 500
    tolerance: float = 1e-9
    held_cells: int = 200_000


def sum_tokens_by_value(cells: DataFrame) -> DataFrame:
    """Sum the cells' `tokens` by `margin` (a zero-based index) and `value`."""
    exploded = cells.select(posexplode("cell").alias("margin", "value"), "tokens")
    return exploded.groupBy("margin", "value").agg(F.sum("tokens").alias("tokens"))


def rake(
    codes: Sequence[np.ndarray],
    cell_tokens: np.ndarray,
    targets: Sequence[np.ndarray],
    settings: RakingSettings = RakingSettings(),
) -> tuple[list[np.ndarray], float]:
    """Return each margin's fitted factors and the maximum error as a fraction of the sample size.

    Cell i has `cell_tokens[i]` tokens and the value `codes[m][i]` for margin m.
    """
    factors = [np.ones(len(target)) for target in targets]

    def compute_marginal_totals(margin: int) -> np.ndarray:
        return np.bincount(
            codes[margin],
            cell_tokens * _compute_probabilities(factors, codes),
            len(targets[margin]),
        )

    for _ in range(settings.max_sweeps):
        for margin, target in enumerate(targets):
            totals = compute_marginal_totals(margin)
            adjustment = np.divide(
                target, totals, out=np.ones(len(target)), where=totals > 0
            )
            factors[margin] = np.minimum(factors[margin] * adjustment, _MAX_FACTOR)
        residuals = np.concatenate(
            [
                compute_marginal_totals(margin) - target
                for margin, target in enumerate(targets)
            ]
        )
        max_error = float(abs(residuals).max(initial=0) / (targets[0].sum() or 1))
        if max_error <= settings.tolerance:
            break
    return factors, max_error


def rake_in_memory(
    cells: DataFrame, targets: DataFrame, num_margins: int, settings: RakingSettings
) -> tuple[DataFrame, float]:
    """Rake on the driver, returning the cells with `probability` added and the maximum error.

    `cells` is a small table of `cell` and `tokens`. `targets` holds the `target` token count for
    each `margin` and `value`.
    """
    cell_table = cells.coalesce(1).sortWithinPartitions("cell").toArrow()
    target_table = targets.toArrow()
    targets_by_margin = [
        target_table.filter(pc.field("margin") == margin)
        for margin in range(num_margins)
    ]
    codes = [
        pc.index_in(
            pc.list_element(cell_table["cell"], margin), margin_targets["value"]
        ).to_numpy()
        for margin, margin_targets in enumerate(targets_by_margin)
    ]
    target_tokens = [
        margin_targets["target"].to_numpy() for margin_targets in targets_by_margin
    ]
    factors, max_error = rake(
        codes, cell_table["tokens"].to_numpy(), target_tokens, settings
    )
    fitted_cells = cell_table.append_column(
        "probability", pa.array(_compute_probabilities(factors, codes))
    )
    return cells.sparkSession.createDataFrame(fitted_cells), max_error


def rake_on_cluster(
    cells: DataFrame, targets: DataFrame, num_margins: int, settings: RakingSettings
) -> tuple[DataFrame, float]:
    """Run the distributed equivalent of `rake_in_memory`, collecting only the error to the driver."""
    factor_columns = [f"factor_{margin}" for margin in range(num_margins)]
    probability = least(math.prod(map(col, factor_columns)), lit(1.0))
    tokens, target = col("tokens"), col("target")
    adjustment = when(tokens > 0, target / tokens).otherwise(1).alias("step")
    sample_size = F.sum(when(col("margin") == 0, target))
    max_error_expr = try_divide(F.max(F.abs(tokens - target)), sample_size)

    def compute_marginal_totals(fitted_cells: DataFrame) -> DataFrame:
        totals = sum_tokens_by_value(
            fitted_cells.withColumn("tokens", tokens * probability)
        )
        return join_lookup(totals, targets, ["margin", "value"], nulls_match=True)

    fitted_cells = cells.withColumns(dict.fromkeys(factor_columns, lit(1.0)))
    for _ in range(settings.max_sweeps):
        for margin, factor_column in enumerate(factor_columns):
            adjustments = (
                compute_marginal_totals(fitted_cells)
                .filter(col("margin") == margin)
                .select("value", adjustment)
            )
            keyed_cells = fitted_cells.withColumn("value", col("cell")[margin])
            scaled_cells = join_lookup(
                keyed_cells, adjustments, ["value"], nulls_match=True
            ).withColumn(
                factor_column, least(col(factor_column) * col("step"), lit(_MAX_FACTOR))
            )
            fitted_cells = materialize(
                scaled_cells.select(fitted_cells.columns), "raked-cells"
            )
        max_error = (
            compute_marginal_totals(fitted_cells).agg(max_error_expr).first()[0] or 0.0
        )
        if max_error <= settings.tolerance:
            break
    return (
        fitted_cells.select(*cells.columns, probability.alias("probability")),
        max_error,
    )


def _compute_probabilities(
    factors: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    return np.minimum(
        math.prod(factor[code] for factor, code in zip(factors, codes)), 1
    )
