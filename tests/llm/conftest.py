"""These tests run many plans over a handful of rows."""

import pytest


@pytest.fixture(autouse=True)
def small_plans(few_tasks, many_partitions):
    """Two tasks to a stage, which are neither merged nor joined by an automatic broadcast."""
