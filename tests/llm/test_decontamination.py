import random

import pytest

from fleetframe.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    generate_words,
    split_words,
)
from tests.made_up import make_df


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def brute_force_contamination(documents, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in documents:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), str(
            sorted(matched_item_ids, key=lambda item_id: (item_id is not None, item_id))
        )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_words(30, 1)
    documents = [
        (1, " ".join(["so", *item_words[3:12], "on"])),
        (2, ",\n".join(["so", *item_words[3:13], "on"]).upper()),
        (3, " ".join([*item_words[:12], "and", *item_words[20:]])),
        (4, " ".join(reversed(item_words))),
    ]
    expected = [
        (1, 11, 0, [], []),
        (2, 12, 10, [{"start": 1, "end": 11}], [7]),
        (3, 23, 22, [{"start": 0, "end": 12}, {"start": 13, "end": 23}], [7]),
        (4, 30, 0, [], []),
    ]
    documents_df = table(spark, documents)
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item_words))])
    assert_rows_equal(find_contamination(documents_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df),
        rows(documents_df.filter("doc_id IN (1, 4)")),
    )


def test_matches_brute_force_on_small_vocabulary_and_edge_cases(spark):
    rng = random.Random(1)

    def sample_text(num_words):
        return " ".join(rng.choices(["a", "É", "b2"], [4, 3, 1], k=num_words))

    items = [
        (item_id, sample_text(length))
        for item_id, length in enumerate([3, 4, 5, 9, 10, 11, 25, 60])
    ]
    items += [
        (20, None),
        (21, "..."),
        (22, "中文"),
        (23, "naïve 😀"),
        (None, sample_text(6)),
        items[6],
        (24, items[6][1]),
    ]
    items += [(7, generate_text(12, -1)), (25, "é a a")]
    documents = [(doc_id, sample_text(doc_id % 40)) for doc_id in range(150)]
    documents += [
        documents[39],
        (39, sample_text(30)),
        (None, sample_text(30)),
        (200, sample_text(5000)),
        *make_edge_case_documents(),
    ]
    result_df = find_contamination(
        table(spark, documents), make_benchmark_df(spark, items)
    ).drop("spans")
    assert_rows_equal(
        [(*row[:3], str(row[3])) for row in rows(result_df)],
        list(brute_force_contamination(documents, items)),
    )


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_handles_empty_documents_or_benchmark(spark, documents, items):
    result_df = find_contamination(
        table(spark, documents), make_benchmark_df(spark, items)
    )
    assert rows(result_df) == [(1, 2, 0, [], [])] * len(documents)
