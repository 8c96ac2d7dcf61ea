import string
from collections import defaultdict

import pytest

from fleetframe.llm import joins
from fleetframe.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import lower_ascii, make_edge_case_documents, generate_text, table
from tests.made_up import make_df
from tests.physical import plan_of

BOILERPLATE_LINE = "all rights reserved."


def brute_force_line_dedup(documents):
    def normalise(line):
        return lower_ascii(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < 20
            or len(doc_ids_by_line[normalise(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalise(line)] - {None})
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_in_three_documents_is_retained_only_for_max_doc_id(spark):
    documents = [
        (1, f"one\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE[:19]}"),
        (
            2,
            f" \t{BOILERPLATE_LINE.upper()}\r\n{BOILERPLATE_LINE[:19]}\nonly two documents have this",
        ),
        (
            3,
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE[:19]}\nonly two documents have this\nonly two documents have this",
        ),
    ]
    expected = [
        (1, f"one\n\n{BOILERPLATE_LINE[:19]}", 5, 2),
        (2, f"{BOILERPLATE_LINE[:19]}\nonly two documents have this", 3, 1),
        (3, documents[2][1], 5, 0),
    ]
    assert_rows_equal(deduplicate_lines(table(spark, documents)).drop("row"), expected)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_matches_brute_force_with_edge_cases_and_skew(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    documents = [
        (doc_id, f"{generate_text(5, doc_id % 70)}\n{BOILERPLATE_LINE}\n")
        for doc_id in range(150)
    ]
    documents += [
        (200, "é" * 20),
        (201, "É" * 20),
        (202, "é" * 20),
        *((203 + n, "😀" * 19) for n in range(3)),
    ]
    documents += [
        (210, "École Élémentaire ABC"),
        (211, "École Élémentaire abc"),
        (None, "ÉCOLE ÉLéMENTAIRE abc"),
    ]
    documents += [(220, generate_text(9, 1000))] * 3 + [
        (5, BOILERPLATE_LINE),
        (-1, f"{BOILERPLATE_LINE}\nx\n" * 5000),
        *make_edge_case_documents(),
    ]
    result_df = deduplicate_lines(table(spark, documents)).drop("row")
    assert ("BroadcastHashJoin" in plan_of(result_df)) == bool(broadcast_limit)
    assert_rows_equal(result_df, list(brute_force_line_dedup(documents)))


def test_drop_repeated_lines_updates_n_chars_only_for_modified_rows(spark):
    documents = [
        (1, f"é\n{BOILERPLATE_LINE}", 22, "a"),
        (2, BOILERPLATE_LINE, None, None),
        (3, BOILERPLATE_LINE, -5, "c"),
        (4, None, None, "d"),
    ]
    docs_df = make_df(
        spark, documents, "doc_id long, text string, n_chars long, n_dropped string"
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df, [(1, "é", 1, "a"), (2, "", 0, None), *documents[2:]])


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_repeated_lines(table(spark, []))) == []
