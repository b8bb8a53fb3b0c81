"""Test Markov chain attribution against a dense reference solution of the full chain."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tillsight.definitions import FUNNEL_PAGES
from tillsight.models import attribution
from tillsight.models.markov import expected_outcomes
from tillsight.sources.tables import Shop


def solve_by_block_elimination(
    transitions: np.ndarray, rewards: np.ndarray
) -> np.ndarray:
    """Solve ``values = rewards + transitions @ values`` by block elimination."""
    if len(transitions) == 1:
        return rewards / (1 - transitions)
    mid = len(transitions) // 2
    upper_solution = solve_by_block_elimination(
        transitions[:mid, :mid], np.hstack((transitions[:mid, mid:], rewards[:mid]))
    )
    upper_to_lower, upper_rewards = np.hsplit(upper_solution, [len(transitions) - mid])
    lower_to_upper = transitions[mid:, :mid]
    lower_values = solve_by_block_elimination(
        transitions[mid:, mid:] + lower_to_upper @ upper_to_lower,
        rewards[mid:] + lower_to_upper @ upper_rewards,
    )
    return np.vstack((upper_rewards + upper_to_lower @ lower_values, lower_values))


class DenseMarkovChain:
    def __init__(self, views, orders):
        journeys = {}
        for view in sorted(set(views.dropna(subset="pageview_url").collect())):
            journeys.setdefault(view.website_session_id, []).append(view.pageview_url)
        converted_session_ids = {order.website_session_id for order in orders.collect()}
        self.index = {
            url: idx
            for idx, url in enumerate(
                {url for urls in journeys.values() for url in urls}
            )
        }
        n_pages = len(self.index)
        self.moves, (self.views, self.starts, self.sales) = np.zeros(
            (n_pages, n_pages)
        ), np.zeros((3, n_pages))
        for session_id, urls in journeys.items():
            page_indices = [self.index[url] for url in urls]
            np.add.at(self.views, page_indices, 1)
            for source, target in zip(page_indices, page_indices[1:]):
                self.moves[source, target] += 1
            self.starts[page_indices[0]] += 1 / len(journeys)
            self.sales[page_indices[-1]] += session_id in converted_session_ids

    def chances(self, removed_page: str | None = None) -> np.ndarray:
        """Return each page's conversion probability, treating visits to ``removed_page`` as drop-offs."""
        active_mask = np.array([url != removed_page for url in self.index])
        transitions = self.moves * (active_mask / self.views)[:, None]
        direct_conversion_probs = self.sales * active_mask / self.views
        return solve_by_block_elimination(
            transitions, direct_conversion_probs[:, None]
        )[:, 0]

    def probability_rows(self) -> list[tuple]:
        return list(zip(self.index, self.views.tolist(), self.chances().tolist()))

    def removal_rows(self, pages) -> list[tuple]:
        baseline = float(self.starts @ self.chances())
        return [
            (page, baseline, float(1 - self.starts @ self.chances(page) / baseline))
            for page in pages
        ]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_conversion_probabilities_and_removal_effects_match_dense_solution(
    spark, shops, name
):
    shop = Shop(spark, shops[name])
    chain = DenseMarkovChain(shop.views, shop.orders)
    assert_same_rows(
        attribution.page_conversion_probability(shop.views, shop.orders),
        chain.probability_rows(),
    )
    assert_same_rows(
        attribution.page_removal_effect(shop.views, shop.orders),
        chain.removal_rows(FUNNEL_PAGES),
    )


def test_long_tail_urls_and_sequential_crawl_match_dense_solution(make):
    rng = random.Random(5)
    urls = ["/home", "/products", "/cart"] * 40 + [f"/search?q={i}" for i in range(12)]
    crawler_urls = [f"/archive/{i // 2}" for i in range(300)] + ["/archive/18", "/home"]
    views = make.journeys(
        crawler_urls, *(rng.choices(urls, k=rng.randint(1, 6)) for _ in range(300))
    )
    orders = make.orders("website_session_id", *range(2, 300, 5))
    chain = DenseMarkovChain(views, orders)
    pages = ["/cart", "/search?q=3", "/archive/18"]
    assert_same_rows(
        attribution.page_conversion_probability(views, orders), chain.probability_rows()
    )
    assert_same_rows(
        attribution.page_removal_effect(views, orders, pages), chain.removal_rows(pages)
    )


def test_random_crawl_over_thousands_of_pages_matches_dense_solution(make):
    rng = random.Random(6)
    crawler_urls = [
        "/home",
        *(f"/archive/{rng.randrange(3000)}" for _ in range(60_000)),
    ]
    crawler_urls[30_000] = "/cart"
    views = make.journeys(
        crawler_urls,
        *(rng.choices(["/home", "/products", "/cart"], k=3) for _ in range(300)),
    )
    orders = make.orders("website_session_id", *range(1, 300, 5))
    expected = DenseMarkovChain(views, orders).probability_rows()
    assert_same_rows(attribution.page_conversion_probability(views, orders), expected)


def test_conversion_probability_is_exactly_zero_without_path_to_order(make):
    views = make.journeys(["/a", "/b", "/c", "/b", "/c"], ["/a", "/d"] + ["/d"] * 500)
    result_df = attribution.page_conversion_probability(
        views, make.orders("website_session_id", 2)
    )
    probabilities = {
        row.pageview_url: row.conversion_probability for row in result_df.collect()
    }
    assert probabilities == {
        "/a": pytest.approx(0.5),
        "/b": 0,
        "/c": 0,
        "/d": pytest.approx(1),
    }


def test_removal_effects_are_null_without_orders_or_views(make):
    result_df = attribution.page_removal_effect(
        make.journeys(["/a"]), make.orders(), ["/a", "/b"]
    )
    assert_same_rows(result_df, [("/a", 0.0, None), ("/b", 0.0, None)])
    assert_same_rows(
        attribution.page_removal_effect(make.views(), make.orders(), ["/a"]),
        [("/a", None, None)],
    )
    assert attribution.page_conversion_probability(
        make.views(), make.orders()
    ).isEmpty()


def test_slowly_absorbing_chain_converges(spark):
    states = "abcde"
    transitions = [
        (source, target, 0.24, 0.0)
        for source in states
        for target in states
        if source != target
    ]
    transitions += [(source, None, 0.0, 0.04) for source in states]
    chain_df = spark.createDataFrame(
        transitions, "source string, target string, chance double, ended double"
    )
    assert_same_rows(expected_outcomes(chain_df), [(state, 1.0) for state in states])


def test_solves_long_linear_chain_without_one_iteration_per_state(spark):
    n_states, state_id = 3000, col("id")
    rewards_df = spark.range(n_states).select(
        state_id.cast("string").alias("source"), lit(1.0).alias("steps_taken")
    )
    transitions_df = spark.range(n_states - 1).select(
        state_id.cast("string").alias("source"),
        (state_id + 1).cast("string").alias("target"),
        lit(1.0).alias("chance"),
    )
    chain_df = transitions_df.unionByName(rewards_df, allowMissingColumns=True).fillna(
        0.0
    )
    result_df = expected_outcomes(chain_df)
    assert_same_rows(
        result_df, [(str(state), float(n_states - state)) for state in range(n_states)]
    )
