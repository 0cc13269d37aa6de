"""Batch scoring with a network that was trained elsewhere."""

from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.expressions import project
from panelcast.functions.numeric import cost, non_negative
from panelcast.learners.blocks import with_predictions
from panelcast.operators.features import HAS_FULL_HISTORY, with_lags
from panelcast.runtime.workspace import materialize
from panelcast.settings import PANEL_KEY
from panelcast.sources.schemas import LAG_STEPS, LAGGED_MEASURES

# The order of a unit's `input_weights`.
NETWORK_INPUTS = [
    f"{measure}_lag_{step}" for step in LAG_STEPS for measure in LAGGED_MEASURES
]

UNITS_PER_PASS = 1_024


def score_with_network(
    totals: DataFrame, units: DataFrame, units_per_pass: int = UNITS_PER_PASS
) -> DataFrame:
    """Apply a network of one rectified hidden layer to each employee-month that has three earlier rows.

    `units` has one row per hidden unit. The outputs are sums over units, so a network too large to hand to
    every task is applied one share of its units at a time.
    """
    lagged = with_lags(totals).filter(HAS_FULL_HISTORY)
    rows = project(lagged, *PANEL_KEY, *NETWORK_INPUTS, p44="0D", p70="0D")
    n_passes = ceil(units.count() / units_per_pass)
    for number in range(n_passes):
        share = units.filter(
            f"pmod(xxhash64(unit_id), {n_passes}) = {number}"
        ).collect()
        share.sort(key=lambda unit: unit.unit_id)
        predict = partial(
            _forward,
            weights=np.array([unit.input_weights for unit in share]).reshape(
                -1, len(NETWORK_INPUTS)
            ),
            biases=np.array([unit.bias for unit in share]),
            outputs=np.array([(unit.out44, unit.out70) for unit in share]).reshape(
                -1, 2
            ),
        )
        if number:
            rows = materialize(rows, "partial-scores")
        scored = with_predictions(rows, NETWORK_INPUTS, ["more44", "more70"], predict)
        rows = project(
            scored, *PANEL_KEY, *NETWORK_INPUTS, p44="p44 + more44", p70="p70 + more70"
        )
    return project(
        rows,
        *PANEL_KEY,
        "p44",
        "p70",
        pred_cost=cost(non_negative("p44"), non_negative("p70")),
    )


def _forward(
    values: np.ndarray, weights: np.ndarray, biases: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    return np.maximum(values @ weights.T + biases, 0) @ outputs
