"""Expected outcomes of an absorbing Markov chain, with no limit on the number of states or the path length.

A chain is a DataFrame with the columns ``source``, ``target``, ``chance`` and one per outcome.
A transition row has a target, its probability in ``chance``, and 0 for every outcome. A reward row has a null
target, a ``chance`` of 0, and its source's per-visit reward for every outcome.

A site's pages form a densely connected core and a long tail, including long paths that only crawlers follow.
Low-degree states are first eliminated with joins, which is exact and shortens such paths by a third per pass.
The remaining system is solved by a Krylov method. Both phases are distributed and work the same at any scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillsight.functions.arithmetic import zero_if_null
from tillsight.models import krylov
from tillsight.plans.lineage import RollingTable, materialize, materialize_to_parquet

# Each remaining state costs about one extra solver step, and an elimination pass costs about this many steps.
_ELIMINATION_THRESHOLD = 24


def expected_outcomes(chain: DataFrame) -> DataFrame:
    """Return the expected total of every outcome for each starting state (``source``).

    Every state must have one reward row (null target), and every path must eventually terminate.
    """
    chain_table = RollingTable()
    values_table = RollingTable()
    eliminated = []
    chain = chain_table.replace(chain)
    while (
        to_eliminate := _select_states_to_eliminate(
            chain, _state_stats(chain), seed=len(eliminated)
        )
    ).count() >= _ELIMINATION_THRESHOLD:
        eliminated.append(
            materialize_to_parquet(_outgoing_transitions(chain, to_eliminate))
        )
        chain = chain_table.replace(
            _substitute(chain.join(to_eliminate, "source", "left_anti"), eliminated[-1])
        )
    values = values_table.replace(
        _solve_chain(
            materialize_to_parquet(_outgoing_transitions(chain, _state_stats(chain)))
        )
    )
    for outgoing in reversed(eliminated):
        values = values_table.replace(values.unionByName(_substitute(outgoing, values)))
    return values.drop("target", "chance")


def _solve_chain(chain: DataFrame) -> DataFrame:
    """Solve for each state's expected outcomes and return them as reward rows."""
    outcomes = [name for name in _reward_columns(chain) if name != "chance"]
    rewards = _reward_rows(chain).unpivot("source", outcomes, "outcome", "value")
    return (
        krylov.solve(
            _transition_rows(chain).select("source", "target", "chance"), rewards
        )
        .groupBy("source")
        .agg(
            *(
                F.max(when(col("outcome") == name, col("value"))).alias(name)
                for name in outcomes
            )
        )
        .withColumns({"target": lit(None).cast("string"), "chance": lit(0.0)})
    )


def _reward_columns(chain: DataFrame) -> list[str]:
    return [name for name in chain.columns if name not in ("source", "target")]


def _transition_rows(chain: DataFrame) -> DataFrame:
    return chain.filter(col("target").isNotNull())


def _reward_rows(chain: DataFrame) -> DataFrame:
    return chain.filter(col("target").isNull())


def _is_self_loop() -> Column:
    return col("source").eqNullSafe(col("target"))


def _as_targets(states: DataFrame) -> DataFrame:
    return states.select(col("source").alias("target"))


def _state_stats(chain: DataFrame) -> DataFrame:
    """Compute the in-degree, out-degree and self-loop probability (``stay``) of each state (``source``)."""
    changes_state = col("source") != col("target")
    outgoing = chain.select(
        "source",
        changes_state.alias("is_out"),
        when(_is_self_loop(), col("chance")).alias("stay"),
    )
    incoming = chain.filter(changes_state).select(
        col("target").alias("source"), lit(True).alias("is_in")
    )
    return materialize(
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            count_if("is_in").alias("ins"),
            count_if("is_out").alias("outs"),
            zero_if_null(F.sum("stay")).alias("stay"),
        )
    )


def _select_states_to_eliminate(
    chain: DataFrame, states: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set of states that can be eliminated together without increasing the edge count.

    A seeded hash breaks ties between adjacent candidates, selecting about a third of a long crawler path per pass.
    """

    def hash_priority(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("lot"), col(column).alias("state")
        )

    candidates = states.filter(
        (least("ins", "outs") <= 1) | (greatest("ins", "outs") <= 2)
    )
    conflicts = (
        chain.filter(~_is_self_loop())
        .join(candidates, "source", "left_semi")
        .join(_as_targets(candidates), "target", "left_semi")
    )
    excluded = conflicts.select(
        greatest(hash_priority("source"), hash_priority("target"))["state"].alias(
            "source"
        )
    )
    return materialize(candidates.join(excluded, "source", "left_anti"))


def _outgoing_transitions(chain: DataFrame, states: DataFrame) -> DataFrame:
    """Return the given states' transition and reward rows without self-loops, rescaled by ``1 / (1 - stay)``."""
    rescaled_columns = (
        (col(name) / (1 - col("stay"))).alias(name) for name in _reward_columns(chain)
    )
    return (
        chain.filter(~_is_self_loop())
        .join(states, "source")
        .select("source", "target", *rescaled_columns)
    )


def _substitute(chain: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Replace each transition into a source of ``outgoing`` with that state's rows, weighted by its probability."""
    next_hops = outgoing.select(
        col("source").alias("target"),
        struct("target", *_reward_columns(chain)).alias("onward"),
    )
    target = when(col("onward").isNull(), col("target")).otherwise(col("onward.target"))
    return (
        chain.join(next_hops, "target", "left")
        .groupBy("source", target.alias("target"))
        .agg(
            *(
                expr(f"sum(coalesce(chance * onward.{name}, {name})) AS {name}")
                for name in _reward_columns(chain)
            )
        )
    )
