"""Per-table success and failure reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from tillworks.session import run_concurrently
from tillworks.tables import Table

log = logging.getLogger(__name__)


class JobFailedError(RuntimeError):
    """Raised when a job fails to write at least one of its tables."""


@dataclass(frozen=True)
class Outcome:
    """Result of writing one table. After a failure, the table remains at its last published version."""

    table: Table
    error: Exception | None = None

    @classmethod
    def skipped(cls, table: Table) -> Outcome:
        return cls(
            table, JobFailedError("skipped, because a table that it depends on failed")
        )

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def __str__(self) -> str:
        return f"{self.table}: " + (
            "succeeded" if self.succeeded else f"failed: {self.error}"
        )


def attempt(table: Table, step: Callable[[], object]) -> Outcome:
    """Run a table's write step, capturing any exception, then log and return the outcome."""
    try:
        step()
    except Exception as error:
        log.exception("%s: failed", table)
        return Outcome(table, error)
    log.info("%s: succeeded", table)
    return Outcome(table)


def run_steps_concurrently(
    spark: SparkSession, steps: Mapping[Table, Callable[[], object]]
) -> list[Outcome]:
    """Run independent steps concurrently. A failed step does not stop the others."""
    return run_concurrently(
        spark, *(partial(attempt, table, step) for table, step in steps.items())
    )


def all_succeeded(outcomes: Iterable[Outcome]) -> bool:
    """Return whether every table was written successfully."""
    return all(outcome.succeeded for outcome in outcomes)


def require_success(*outcomes: Outcome) -> None:
    """Raise ``JobFailedError`` listing the failed tables, if there are any."""
    failures = [outcome for outcome in outcomes if not outcome.succeeded]
    if failures:
        raise JobFailedError("; ".join(map(str, failures))) from failures[0].error
