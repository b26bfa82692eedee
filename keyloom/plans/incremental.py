"""Batch-at-a-time loads that record every batch and resume after a stop.

Each batch adds its own folder to the table (:mod:`keyloom.sources.folders`), so
its cost does not grow with the table. Reading merges the folders in the order of
the rows, not of their arrival: a late batch gives the same table, and a batch
that was recorded is never applied again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.plans.index import DocumentIndex


def apply_batches(
    batches: DataFrame,
    done: Callable[[str], bool],
    step: Callable[[DataFrame, str], None],
    batch_col: str = "batch_no",
    stop_after: int | None = None,
) -> None:
    """Call ``step(batch, key)`` for every batch that is not ``done``, in ``batch_col``
    order. ``stop_after`` ends the run after so many batches."""
    # One number per delivery, so the list is small.
    numbers = sorted(r[0] for r in batches.select(batch_col).distinct().collect())
    waiting = [n for n in numbers if not done(f"{batch_col}={n}")]
    for n in waiting[:stop_after]:
        step(batches.where(F.col(batch_col) == F.lit(n)), f"{batch_col}={n}")


def load_document_batches(
    index: DocumentIndex,
    batches: DataFrame,
    key: Sequence[str],
    strategy: str = "replace",
    order_by: str = "seq",
    stop_after: int | None = None,
    batch_col: str = "batch_no",
) -> DataFrame:
    """Load batches into an index one at a time; returns its documents."""

    def step(batch: DataFrame, load_key: str) -> None:
        index.load(batch, key, strategy, order_by, load_key=load_key, series="batches")

    apply_batches(batches, index.folders.holds, step, batch_col, stop_after)
    return index.documents()
