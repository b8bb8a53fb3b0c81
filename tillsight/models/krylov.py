"""Solving ``values = earned + chances @ values`` by GMRES, with the matrix product as a join.

Vectors are tables with a row per state and outcome, and each outcome is solved alongside the others. Only dot
products are collected. Unlike following the walks step by step, this is not slowed by walks that linger.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    posexplode,
    sqrt,
    try_element_at,
    zip_with,
)

from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import RollingTable, materialize_to_parquet

_KEY_COLUMNS = ("source", "outcome")
# Taking several steps per product needs as many joins in all, but far fewer jobs.
_STEPS_PER_PRODUCT = 4
_INITIAL_BASIS_SIZE = 32
# Relative to the solution, a residual this small is close to rounding error.
_TOLERANCE = 1e-14


def solve(links: DataFrame, earned: DataFrame) -> DataFrame:
    """The ``value`` of each ``source`` and ``outcome``, given links and the ``value`` that each visit earns.

    There is no limit on iterations. The method starts over from its best answer when its basis is full, with
    room for twice as many vectors, and ends once the true residual is negligible or only rounding error is left.
    """
    values, basis_size, settled = earned, _INITIAL_BASIS_SIZE, {}
    while True:
        moved_on = _propagate_values(links, values, earned).select(
            *_KEY_COLUMNS, col("value").alias("residual")
        )
        both = moved_on.unionByName(
            values.withColumn("residual", -col("value")), allowMissingColumns=True
        )
        state = materialize_to_parquet(
            both.groupBy(*_KEY_COLUMNS).agg(
                F.sum("value").alias("value"), F.sum("residual").alias("residual")
            )
        )
        norms = state.groupBy("outcome").agg(
            *(sqrt(F.sum(col(name) ** 2)) for name in ("residual", "value"))
        )
        searches = {
            outcome: _Arnoldi(residual, size)
            for outcome, residual, size in norms.collect()
            if 10 * _TOLERANCE * size < residual < settled.get(outcome, math.inf)
        }
        if not searches:
            return state.drop("residual")
        values = _run_gmres_cycle(links, state, searches, basis_size)
        # If a search that saw its residual vanish has not even halved the true one, the rest is rounding error.
        settled |= {
            outcome: search.first_residual / 2
            for outcome, search in searches.items()
            if search.has_converged
        }
        basis_size *= 2


def _propagate_values(
    links: DataFrame, values: DataFrame, earned: DataFrame | None = None
) -> DataFrame:
    """What each state can expect of the values a few steps on, plus anything ``earned`` on the way."""
    for _ in range(_STEPS_PER_PRODUCT):
        onward = join_summary(
            links, values.withColumnRenamed("source", "target"), "target"
        )
        terms = onward.select(
            *_KEY_COLUMNS, (col("chance") * col("value")).alias("value")
        )
        if earned is not None:
            terms = terms.unionByName(earned)
        values = terms.groupBy(*_KEY_COLUMNS).agg(F.sum("value").alias("value"))
    return values


def _run_gmres_cycle(
    links: DataFrame,
    state: DataFrame,
    searches: Mapping[str, "_Arnoldi"],
    basis_size: int,
) -> DataFrame:
    """Add to the values the mix of the residual and its products that leaves the smallest residual.

    A row's ``vectors`` are its entries of the basis and, last, of a product that is yet to be made orthogonal.
    """

    def mixed(weights: Mapping[str, np.ndarray]) -> Column:
        by_outcome = create_map(
            *(
                lit(part)
                for name, own in weights.items()
                for part in (name, own.tolist())
            )
        )
        terms = zip_with(
            "vectors",
            try_element_at(by_outcome, col("outcome")),
            lambda entry, by: entry * by,
        )
        return coalesce(
            aggregate(array_compact(terms), lit(0.0), lambda total, term: total + term),
            lit(0.0),
        )

    table = RollingTable()
    rows = state.select(*_KEY_COLUMNS, "value", array("residual").alias("vectors"))
    for size in range(basis_size):
        going = {
            outcome: search
            for outcome, search in searches.items()
            if not search.has_ended
        }
        if not going:
            break
        newest = mixed(
            {outcome: search.next_vector for outcome, search in going.items()}
        )
        products = _propagate_values(
            links, rows.select(*_KEY_COLUMNS, newest.alias("value"))
        ).withColumnRenamed("value", "product")
        vectors = concat(
            F.slice("vectors", 1, size), array(newest, coalesce("product", lit(0.0)))
        )
        rows = table.replace(
            rows.join(products, list(_KEY_COLUMNS), "left").select(
                *_KEY_COLUMNS, "value", vectors.alias("vectors")
            )
        )
        for outcome, dots in _dot_products(rows).items():
            if outcome in going:
                going[outcome].extend(*np.array(dots).T)
    correction = mixed(
        {outcome: search.solution for outcome, search in searches.items()}
    )
    return table.replace(
        rows.select(*_KEY_COLUMNS, (col("value") + correction).alias("value"))
    )


def _dot_products(rows: DataFrame) -> dict[str, list]:
    """Per outcome, each vector's dot products with the last two."""
    sums = (
        rows.withColumn("last_two", F.slice("vectors", -2, 2))
        .select("outcome", "last_two", posexplode("vectors").alias("place", "entry"))
        .groupBy("outcome", "place")
        .agg(*(F.sum(col("entry") * col("last_two")[which]) for which in (0, 1)))
    )
    dots = defaultdict(list)
    for outcome, _, *pair in sorted(sums.collect()):
        dots[outcome].append(pair)
    return dots


class _Arnoldi:
    """One outcome's small least-squares problem, kept triangular by Givens rotations."""

    def __init__(self, residual: float, size: float):
        self.first_residual, self._size = residual, size
        self.next_vector = np.array([1 / residual])
        self.solution = np.zeros(1)
        self.has_converged = self.has_ended = False
        self._columns = []
        self._rotations = []
        self._target = [residual]

    def extend(self, with_newest: np.ndarray, with_product: np.ndarray) -> None:
        """Take in the dot products of the newest basis vector, and of its product, with all vectors."""
        count = len(self._columns) + 1
        # Rounding leaves the basis slightly oblique. Allowing for that keeps the error from growing.
        self._oblique = (
            np.pad(self._oblique, (0, 1)) if self._columns else np.zeros((1, 1))
        )
        self._oblique[-1] = self._oblique[:, -1] = with_newest[:-1] - np.eye(count)[-1]
        along = with_product[:-1] - self._oblique @ with_product[:-1]
        beyond = math.sqrt(max(with_product[-1] - along @ with_product[:-1], 0))

        column = np.append(np.eye(count)[-1] - along, -beyond)
        for place, rotation in enumerate(self._rotations):
            column[place : place + 2] = rotation @ column[place : place + 2]
        length = math.hypot(*column[-2:])
        cosine, sine = column[-2:] / length
        self._rotations.append(np.array([[cosine, sine], [-sine, cosine]]))
        self._columns.append(np.append(column[:-2], length))
        self._target[-1:] = [cosine * self._target[-1], -sine * self._target[-1]]

        self.solution = np.array(self._target[:-1])
        for place in reversed(range(count)):
            self.solution[place] /= self._columns[place][-1]
            self.solution[:place] -= self.solution[place] * self._columns[place][:-1]
        self.has_converged = abs(self._target[-1]) <= _TOLERANCE * (
            self._size + math.hypot(*self.solution)
        )
        self.has_ended = self.has_converged or beyond <= 1e-7 * math.sqrt(
            with_product[-1]
        )
        if not self.has_ended:
            self.next_vector = np.append(-along, 1) / beyond
