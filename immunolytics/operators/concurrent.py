"""Run independent Spark actions concurrently from one driver.

Spark schedules jobs submitted from several driver threads side by side, so
independent writes (one per extract or table) share the cluster instead of
queuing behind each other. Errors are re-raised in the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(actions: Iterable[Callable[[], T]], max_workers: int = 5) -> list[T]:
    """Run every action (each submitting its own Spark jobs) and return their results in order."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(actions)))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
