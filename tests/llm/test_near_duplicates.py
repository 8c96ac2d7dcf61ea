import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetframe.llm.arrays import mix64, lengths_to_offsets
from fleetframe.llm.bag_minhash import Bags, compute_signatures
from fleetframe.llm.components import find_component_roots
from fleetframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    generate_words,
    split_words,
)
from tests.llm.graphs import find_connected_components
from tests.made_up import make_df


def make_bags(*weight_lists):
    elements = np.concatenate(
        [np.flatnonzero(weights) for weights in weight_lists]
    ).astype(np.uint64)
    weights = np.concatenate(weight_lists).astype(np.int64)
    return Bags(
        mix64(elements + 1),
        weights[weights > 0],
        lengths_to_offsets(list(map(np.count_nonzero, weight_lists))),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5, 1, 0], [7, 0, 3]),
        ([1_000_000_000, 3], [700_000_001, 3]),
        ([1] * 3000 + [0] * 500, [0] * 500 + [1] * 3000),
        (list(range(200)), list(range(200))[::-1]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    num_hashes = 4096
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    left, right = compute_signatures(make_bags(one, other), num_hashes)
    assert (
        abs((left == right).mean() - similarity)
        < 4 * (similarity * (1 - similarity) / num_hashes) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    batch_signatures = compute_signatures(make_bags([0], [3, 1, 9], [1] * 500), 64)
    assert not batch_signatures[0].any() and batch_signatures[1:].all()
    assert (
        batch_signatures[1].tolist()
        == compute_signatures(make_bags([3, 1, 9]), 64)[0].tolist()
    )


def test_finds_connected_components_across_partitions(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 160)),
        (7000, 7000),
    ]
    roots_df = find_component_roots(
        make_df(spark, random.Random(2).sample(edges, len(edges)), "a long, b long"), 30
    )
    assert_rows_equal(
        roots_df,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in (500, *range(101, 160))),
        ],
    )


def brute_force_near_duplicates(documents):
    def count_shingles(text):
        words = split_words(text)
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )

    def is_near_duplicate(i, j):
        overlap = sum(
            min(bags[i][shingle], bags[j][shingle])
            for shingle in bags[i].keys() & bags[j].keys()
        )
        is_exact_duplicate = (documents[i][1] or "") == (documents[j][1] or "")
        return is_exact_duplicate or (
            overlap and 5 * overlap >= 4 * (sizes[i] + sizes[j] - overlap)
        )

    bags = [count_shingles(text) for _, text in documents]
    sizes = [bag.total() for bag in bags]
    edges = (
        pair
        for pair in combinations(range(len(documents)), 2)
        if is_near_duplicate(*pair)
    )
    for (doc_id, _), members in zip(
        documents, find_connected_components(len(documents), edges), strict=True
    ):
        min_doc_id = min(
            {documents[member][0] for member in members} - {None}, default=None
        )
        yield doc_id, min_doc_id, len(members), doc_id == min_doc_id


def apply_random_edits(words, num_edits, seed):
    edited_words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited_words)), num_edits),
        generate_words(num_edits, seed),
        strict=True,
    ):
        edited_words[index] = word
    return edited_words


def test_clusters_match_brute_force(spark):
    base_words = generate_words(150, 1)
    shared_prefix = generate_text(120, 2)
    edit_chain = [generate_words(100, 3)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, 300 + step))
    texts = [
        " ".join(apply_random_edits(base_words, 1 + seed % 4, seed))
        for seed in range(100, 160)
    ]
    outlier = apply_random_edits(base_words, 4, 4)
    texts += [
        " ".join(words)
        for words in (outlier, apply_random_edits(outlier, 2, 5), *edit_chain)
    ]
    texts += [
        f"{shared_prefix} {generate_text(10 + seed % 30, seed)}"
        for seed in range(200, 240)
    ]
    texts += [generate_text(50, 6)] * 60 + [
        generate_text(50, 6).upper().replace(" ", ",\n"),
        "Two words",
        "two, WORDS!",
        "two",
    ]
    documents = [
        *enumerate(random.Random(1).sample(texts, len(texts))),
        (None, generate_text(50, 6)),
        *make_edge_case_documents(),
    ]
    assert_rows_equal(
        find_near_duplicates(table(spark, documents), tile_shingles=4000),
        list(brute_force_near_duplicates(documents)),
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    phrase = "la le li lo lu "
    texts = [
        generate_text(104, 1),
        generate_text(84, 1),
        generate_text(104, 2),
        generate_text(83, 2),
        phrase * 10,
        phrase * 20,
        phrase * 21,
    ]
    clusters_df = find_near_duplicates(table(spark, list(enumerate(texts)))).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(clusters_df, list(enumerate([0, 0, 2, 3, 4, 5, 5])))


def test_retains_exactly_one_row_per_cluster(spark):
    text = generate_text(60, 1)
    other_text = generate_text(60, 2)
    docs_df = table(
        spark,
        [
            (2, text),
            (2, text),
            (3, f"{text} more"),
            (None, text),
            (None, other_text),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, text), (None, other_text), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize(("own_words", "classes"), [(10, 1), (11, 200)])
def test_templated_texts_are_clustered_without_tiling(
    spark, monkeypatch, own_words, classes
):
    """With 80 shared shingles and 10 unique shingles per text, the Jaccard similarity is exactly 0.8."""
    monkeypatch.delattr("fleetframe.llm.near_duplicates._tiles")
    documents = [
        (doc_id, f"{generate_text(84, 777_777)} {generate_text(own_words, doc_id)}")
        for doc_id in range(200)
    ]
    assert (
        find_near_duplicates(table(spark, documents)).filter("kept").count() == classes
    )
