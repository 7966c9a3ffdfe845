"""Test that trees compiled in the JVM follow exactly the same decision paths as the saved nodes."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sheafcast.models.regressors import (
    COMPILED_NODES_SETTING,
    Input,
    Regressor,
    prediction_column,
)
from sheafcast.models.tree_sql import unscaled_thresholds
from sheafcast.models.trees import Tree
from tests.sessions import get_executed_plan, settings

INPUTS = [Input("yr", 2010.3, 5.7), Input("x", 0.1, 0.3, weight=2.0), Input("code")]
FEATURE_VALUES = [
    [2009, 2010, 2011, None],
    [-0.7, 0.0, 0.1, 0.1 + 0.2, 0.3, 1e9, None],
    [0, 1, 7, None],
]


def standardize_feature(feature_index: int, value: float | None) -> float:
    return ((value or 0) - INPUTS[feature_index].center) / INPUTS[feature_index].spread


def generate_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a full binary tree whose thresholds are within one ULP of a standardized feature value."""
    nodes = []
    for node_id in range(2**depth - 1):
        feature_index = rng.randrange(len(INPUTS))
        value = standardize_feature(
            feature_index, rng.choice(FEATURE_VALUES[feature_index])
        )
        threshold = math.nextafter(value, rng.choice([-math.inf, value, math.inf]))
        nodes.append(
            dict(
                input_pos=feature_index,
                threshold=threshold,
                low_child=2 * node_id + 1,
                high_child=2 * node_id + 2,
            )
        )
    return nodes + [{"leaf_value": rng.uniform(-9, 9)} for _ in range(2**depth)]


def predict_leaf_value(nodes: list[dict], row: tuple) -> float:
    node = nodes[0]
    while "leaf_value" not in node:
        is_below_threshold = (
            standardize_feature(node["input_pos"], row[node["input_pos"]])
            < node["threshold"]
        )
        node = nodes[node["low_child" if is_below_threshold else "high_child"]]
    return node["leaf_value"]


@given(st.floats(-1e300, 1e300), st.floats(-1e12, 1e12), st.floats(1e-12, 1e12))
def test_unscaled_threshold_is_smallest_value_routed_to_high_child(
    threshold, center, scale
):
    (unscaled,) = unscaled_thresholds(
        *np.array([[threshold], [center], [scale]])
    ).tolist()
    assert (
        (unscaled - center) / scale
        >= threshold
        > (math.nextafter(unscaled, -math.inf) - center) / scale
    )


@pytest.mark.parametrize(("most_nodes", "n_python_steps"), [("8000", 0), ("100", 1)])
def test_compiled_and_arrow_scoring_match_reference_traversal(
    spark, most_nodes, n_python_steps
):
    rng = random.Random(1)
    trees = [generate_random_tree(rng, rng.randrange(6)) for _ in range(60)]
    rows = [
        (*map(rng.choice, FEATURE_VALUES), rng.choice([True, True, False, None]))
        for _ in range(400)
    ]
    model = Regressor(
        "made up", 5.0, INPUTS, [Tree.from_nodes(nodes) for nodes in trees]
    )
    with settings(spark, {COMPILED_NODES_SETTING: most_nodes}):
        df = spark.createDataFrame(
            rows, "yr int, x double, code bigint, is_wanted boolean"
        )
        scored_df = df.select(prediction_column(model, only_where=col("is_wanted")))
    assert get_executed_plan(scored_df).count("EvalPython") == n_python_steps
    for row, (predicted,) in zip(rows, scored_df.collect(), strict=True):
        expected = (
            5
            + 2 * standardize_feature(1, row[1])
            + sum(predict_leaf_value(nodes, row) for nodes in trees)
        )
        assert predicted == (pytest.approx(expected, rel=1e-12) if row[3] else None)
