"""Tests that Python task code can be unpickled on workers without the package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from yieldloom.analytics.downsampling import fewest_points
from yieldloom.operators.flattening import flatten_batches
from yieldloom.sources.node import LiveNode

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['yieldloom'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.mark.parametrize("task_code", [fewest_points, flatten_batches, LiveNode(dict)])
def test_task_code_is_pickled_by_value(task_code):
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(task_code),
        check=True,
    )
