"""Tests that the blocked Jaccard join finds exactly the same links as an all-pairs comparison."""

import random

import pytest

from growthsieve.llm import jaccard
from growthsieve.llm.jaccard import jaccard_join, deduplicate_by_jaccard
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    get_query_plan,
    generate_text,
    shingle_set,
)


def brute_force_clusters(rows, percent, width):
    shingle_sets = [shingle_set(split_lowercase_words(text), width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = {start}, {start}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        cluster_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[start]), cluster_id, len(neighbors[start])


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"w{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize(("percent", "width", "block_rows"), [(80, 5, 7), (50, 2, 512)])
def test_clusters_and_link_counts_match_brute_force(spark, percent, width, block_rows):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(400)]
    passage = generate_text(2, 70)
    texts = [
        *(edited(generate_text(1, 150), rng.randrange(5), rng) for _ in range(70)),
        *(
            edited(generate_text(seed, 20 + 9 * seed), num_edits, rng)
            for seed in range(10, 30)
            for num_edits in (0, 1, 3)
        ),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{generate_text(seed, seed % 30)} {passage}" for seed in range(100, 160)),
        *(
            edited(generate_text(3, 12_000), num_edits, rng)
            for num_edits in (0, 200, 900)
        ),
        *["a b c", "A\tB\nc", "a b", "a b c d e", "b " * 9, "b " * 5, "É é", "é é"],
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], generate_text(4, 900)),
        (None, texts[75]),
        (None, generate_text(5, 30)),
        (None, generate_text(5, 30)),
    ]
    assert_rows(
        jaccard_join(documents(spark, rows), percent, width, block_rows),
        brute_force_clusters(rows, percent, width),
    )


def test_salting_hot_shingles_and_large_duplicate_groups_preserves_links(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("growthsieve.llm.jaccard.ROWS_PER_SLICE", 5)
    monkeypatch.setattr("growthsieve.llm.jaccard._BLOCKS_PER_SLICE", 2)
    passage = generate_text(2, 70)
    rows = list(
        enumerate(
            [
                *[passage] * 30,
                *(
                    f"{generate_text(seed, seed % 30)} {passage}"
                    for seed in range(100, 160)
                ),
            ]
        )
    )
    joined_df = jaccard_join(documents(spark, rows), block_rows=4)
    assert "_slice" in get_query_plan(joined_df, capsys)
    assert_rows(joined_df, brute_force_clusters(rows, 80, 5))


def test_templated_pages_below_threshold_are_pruned_before_multiplication(
    spark, monkeypatch
):
    tile_counts = []
    original_multiply = jaccard._multiply
    monkeypatch.setattr(
        jaccard,
        "_multiply",
        lambda *args: tile_counts.append(args[0].count()) or original_multiply(*args),
    )
    pages = [
        f"{generate_text(1, 170)} " + " ".join(f"{page}x{word}" for word in range(30))
        for page in range(300)
    ]
    assert (
        jaccard_join(documents(spark, pages), block_rows=10)
        .filter("n_links > 0")
        .isEmpty()
    )
    assert tile_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    size_pairs = [
        (4 * scale - shortfall, 5 * scale)
        for scale in range(1, 30)
        for shortfall in (0, 1)
    ]
    texts = [
        " ".join(f"{pair_id}x{word}" for word in range(size + 4))
        for pair_id, sizes in enumerate(size_pairs)
        for size in sizes
    ]
    link_counts_df = jaccard_join(documents(spark, texts)).select("doc_id", "n_links")
    assert_rows(
        link_counts_df, [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(len(texts))]
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    expected_rows = [
        (1, first + " more"),
        (2, second),
        (4, "shares an id with a copy"),
        (None, third),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (4, first),
        (None, first),
        (2, second),
        (2, second),
        (None, third),
    ]
    assert_rows(
        deduplicate_by_jaccard(documents(spark, duplicate_rows + expected_rows)),
        documents(spark, expected_rows),
    )
