"""Running independent Spark jobs side by side.

Spark accepts jobs from several driver threads at once and schedules their tasks together, so
independent writes (the three dimension tables, the three marts) keep the cluster busy instead
of waiting on each other's stragglers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_side_by_side(*steps: Callable[[], T]) -> list[T]:
    """Run each step in its own driver thread; return their results in order, raising the first error."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
