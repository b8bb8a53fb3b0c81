import random
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    words,
)
from tillsight.llm import near_dedup
from tillsight.llm.components import connected_components
from tillsight.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def compute_expected_components(edges) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(rows):
    def get_shingles(text):
        tokens = words(ascii_lower(text))
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = compute_expected_components(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def test_groups_edge_case_rows_transitive_chains_and_threshold_pairs(spark):
    # Jaccard similarity is 30/40 for pairs at the threshold and 29/40 for pairs just below it.
    at_threshold = [
        make_numbered_words(f"at{pair}", 0, end)
        for pair in range(150)
        for end in (34, 44)
    ]
    below_threshold = [
        make_numbered_words(f"below{pair}", 0, end)
        for pair in range(50)
        for end in (33, 44)
    ]
    chain = [make_numbered_words("chain", 8 * i, 8 * i + 70) for i in range(30)]
    random.Random(0).shuffle(chain)
    edge_cases = ["two words", "É a b c d", "é a b c d", generate_text(0, 59_000)]
    rows = make_edge_case_rows() + list(
        enumerate(at_threshold + below_threshold + chain + edge_cases, 100)
    )
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        compute_expected_groups(rows),
    )


def test_large_nodes_split_and_are_compared_exhaustively_at_max_depth(spark):
    # All texts are 70% similar, so branching cannot separate them. Every tenth has a near-duplicate.
    template = make_numbered_words("template", 0, 104)
    texts = [f"{template} {make_numbered_words(f'own{i}', 0, 21)}" for i in range(60)]
    rows = list(
        enumerate(
            texts
            + [text + " more" for text in texts[::10]]
            + [f"{template} {generate_text(1, 12)}"]
        )
    )
    result_df = near_duplicate_groups(
        create_documents_df(spark, rows), ChosenPathConfig(small_node=8, max_depth=8)
    )
    assert_same_rows(result_df, compute_expected_groups(rows))


def test_large_near_duplicate_group_scales_linearly_with_bounded_cell_sizes(
    spark, monkeypatch
):
    cell_sizes = []
    original_compare_cells = near_dedup._compare_cells

    def spy_compare_cells(texts, cells, search):
        cell_sizes.extend(
            size for _, size in cells.distinct().groupBy("cell").count().collect()
        )
        return original_compare_cells(texts, cells, search)

    monkeypatch.setattr(near_dedup, "_compare_cells", spy_compare_cells)
    rows = [
        (doc_id, f"{make_numbered_words('body', 0, 80)} {doc_id}")
        for doc_id in range(3000)
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, rows), ChosenPathConfig(small_node=64)
    )
    assert_same_rows(
        result_df, [(doc_id, 77, 0, doc_id == 0) for doc_id in range(3000)]
    )
    assert max(cell_sizes) <= 3 * 64 and sum(cell_sizes) <= 20 * len(rows)


def test_retained_rows_are_unchanged(spark):
    extra_columns = (*CONFLICTING_COLUMNS, "kept")
    docs_df = create_documents_df(
        spark,
        [(2, generate_text(0, 50)), (1, generate_text(0, 51)), (3, None), (4, None)],
        extra_columns,
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [
            (1, generate_text(0, 51), *extra_columns),
            (3, None, *extra_columns),
            (4, None, *extra_columns),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(percent=100).trees
        == 1
        < ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_on_long_path_and_random_graph(spark, edges_per_task):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)),
    ]
    expected = [
        (node, root)
        for node, root in compute_expected_components(edges).items()
        if node != root
    ]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    assert_same_rows(connected_components(edges_df, edges_per_task), expected)
