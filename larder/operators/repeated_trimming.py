"""Iterative outlier trimming, repeated until no more rows are removed.

Extreme outliers inflate the standard deviation and mask smaller ones, so convergence takes dozens
of rounds of three dependent steps. To avoid a full scan per step, rows well within the limits (the
core) are aggregated once into moments, and only rows near the limits (the fringe) are rescanned.
Whenever a limit excludes core rows, the split is recomputed, so the result matches naive iteration.
"""

from __future__ import annotations

import math
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from larder.operators.parsing import all_of
from larder.operators.summary import can_collect
from larder.operators.trimming import Limits, cached_macros
from larder.schema import MACROS

# Limits converge roughly geometrically, so the core's margin is this multiple of their last shift.
_LOOKAHEAD_FACTOR = 4.0
# Narrowing the fringe pays off once removals per round drop by this factor from their peak.
_SLOWDOWN = 2.5


class TrimRound(NamedTuple):
    """Statistics for one trimming round. Round 0 drops the incomplete rows."""

    round_no: int
    rows_removed: int
    rows_left: int
    avg_protein_g: float | None
    avg_carbs_g: float | None
    avg_fat_g: float | None


ROUND_SCHEMA = (
    "round_no int, rows_removed bigint, rows_left bigint, "
    "avg_protein_g double, avg_carbs_g double, avg_fat_g double"
)


@dataclass(frozen=True)
class _Moments:
    """Row count and each macro's mean, sum of squared deviations, minimum and maximum."""

    count: int
    mean: np.ndarray
    squares: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame | np.ndarray, bounds: _MacroBounds) -> _Moments:
        """Compute the moments of the rows within ``bounds``."""
        if isinstance(rows, DataFrame):
            functions = ("avg", "var_pop", "min", "max")
            aggregates = (
                f"{function}({macro})" for function in functions for macro in MACROS
            )
            count, *values = (
                rows.filter(bounds.holds()).selectExpr("count(*)", *aggregates).first()
            )
        else:
            inliers = rows[
                ((bounds.lower <= rows) & (rows <= bounds.upper)).all(axis=1)
            ]
            count = len(inliers)
            aggregates = (np.mean, np.var, np.min, np.max)
            values = [
                agg(inliers, axis=0) if count else [None] * len(MACROS)
                for agg in aggregates
            ]
        mean, variance, minimum, maximum = np.array(values, dtype=float).reshape(4, -1)
        return cls(count, mean, variance * count, minimum, maximum)

    def __add__(self, other: _Moments) -> _Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return _Moments(
            count,
            self.mean + delta * (other.count / count),
            self.squares
            + other.squares
            + delta**2 * (self.count * other.count / count),
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )

    def limits(self, axis: int) -> Limits:
        stddev = (
            math.sqrt(self.squares[axis] / (self.count - 1)) if self.count > 1 else None
        )
        mean, minimum, maximum = (
            float(v[axis]) for v in (self.mean, self.least, self.greatest)
        )
        return Limits.around(MACROS[axis], mean, stddev, minimum, maximum)

    def means(self) -> list[float | None]:
        return self.mean.tolist() if self.count else [None] * len(MACROS)


@dataclass(frozen=True)
class _MacroBounds:
    """An inclusive range for each macro."""

    lower: np.ndarray
    upper: np.ndarray

    def steps(self) -> list[Limits]:
        return [*map(Limits, MACROS, self.lower.tolist(), self.upper.tolist())]

    def holds(self) -> Column:
        return all_of(limits.admit() for limits in self.steps())

    def covers(self, moments: _Moments) -> bool:
        return not moments.count or all(
            (self.lower <= moments.least) & (moments.greatest <= self.upper)
        )

    def cut(self, axis: int, limits: Limits) -> _MacroBounds:
        lower = self.lower.copy()
        upper = self.upper.copy()
        lower[axis] = max(
            lower[axis], math.inf if limits.lower is None else limits.lower
        )
        upper[axis] = min(
            upper[axis], -math.inf if limits.upper is None else limits.upper
        )
        return _MacroBounds(lower, upper)


def trim_until_stable(parsed: DataFrame) -> tuple[list[TrimRound], list[Limits]]:
    """Trim outliers until a round removes no rows. Return per-round statistics and final limits."""
    with cached_macros(parsed) as complete_rows, closing(
        _RetainedRows(complete_rows)
    ) as retained:
        previous_count = parsed.count()
        rounds = []
        while True:
            moments = retained.moments
            rounds.append(
                TrimRound(
                    len(rounds),
                    previous_count - moments.count,
                    moments.count,
                    *moments.means(),
                )
            )
            if len(rounds) > 1 and moments.count == previous_count:
                return rounds, retained.box.steps()
            for axis in range(len(MACROS)):
                retained.trim(axis)
            previous_count = moments.count


class _RetainedRows:
    """The rows within the tightening bounds, stored as core moments plus individual fringe rows."""

    def __init__(self, complete_rows: DataFrame):
        self.box = _MacroBounds(
            np.full(len(MACROS), -math.inf), np.full(len(MACROS), math.inf)
        )
        self.moments = _Moments.of(complete_rows, self.box)
        self._complete = complete_rows
        self._core = _Moments.of(np.empty((0, len(MACROS))), self.box)
        self._fringe: DataFrame | np.ndarray = complete_rows
        # The limit shift and the number of rows removed in each macro's latest step.
        self._moves = np.zeros(len(MACROS))
        self._removals = np.zeros(len(MACROS))
        self._busiest_round = 0

    def trim(self, axis: int) -> None:
        """Apply one macro's current limits."""
        previous_moments = self.moments
        limits = self.moments.limits(axis)
        bounds = self.box.cut(axis, limits)
        if not bounds.covers(previous_moments):
            if not bounds.covers(self._core) or self._is_fringe_wasteful():
                self._split()
            self.moments = self._core + _Moments.of(self._fringe, bounds)
        self.box = bounds
        self._moves[axis] = _max_bound_shift(limits, self.moments.limits(axis))
        self._removals[axis] = previous_moments.count - self.moments.count
        self._busiest_round = max(self._busiest_round, self._removals.sum())

    def close(self) -> None:
        """Unpersist the cached fringe rows."""
        if isinstance(self._fringe, DataFrame) and self._fringe is not self._complete:
            self._fringe.unpersist()

    def _is_fringe_wasteful(self) -> bool:
        has_slowed = _SLOWDOWN * self._removals.sum() < self._busiest_round
        return has_slowed and isinstance(self._fringe, DataFrame)

    def _split(self) -> None:
        """Recompute the split so the core is within the next step's limits, and likely later ones."""
        core_bounds = self.box
        for axis, margin in enumerate(
            _LOOKAHEAD_FACTOR * np.nan_to_num(self._moves, posinf=0.0)
        ):
            limits = self.moments.limits(axis)
            if limits.lower is not None:
                limits = Limits(
                    limits.macro, limits.lower + margin, limits.upper - margin
                )
            core_bounds = core_bounds.cut(axis, limits)

        self.close()
        self._busiest_round = 0
        self._core = _Moments.of(self._complete, core_bounds)
        fringe = self._complete.filter(self.box.holds() & ~core_bounds.holds())
        fringe_count = self.moments.count - self._core.count
        if can_collect(
            fringe.sparkSession, fringe_count, fringe_count * 8 * len(MACROS)
        ):
            self._fringe = np.column_stack(
                [column.to_numpy() for column in fringe.toArrow().columns]
            )
        else:
            self._fringe = fringe.persist()


def _max_bound_shift(old: Limits, new: Limits) -> float:
    if old.lower is None or new.lower is None:
        return 0.0
    return max(abs(old.lower - new.lower), abs(old.upper - new.upper))
