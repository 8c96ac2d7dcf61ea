import random

import numpy as np
import pytest

from fleetframe.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.made_up import make_df

# Synthetic languages with overlapping alphabets, so that single words can be ambiguous.
ALPHABETS = {"aa": "abcdefgh", "bb": "bcdefghi", "cc": "cdefghié"}


def generate_labelled_examples(count, first_seed, lengths=range(5, 60)):
    rng = random.Random(first_seed)
    seed_lang_pairs = zip(
        range(first_seed, first_seed + count),
        rng.choices(list(ALPHABETS), k=count),
        strict=True,
    )
    return [
        (seed, generate_text(rng.choice(lengths), seed, ALPHABETS[lang]), lang)
        for seed, lang in seed_lang_pairs
    ]


def make_examples_df(spark, examples):
    return make_df(spark, examples, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(1, None, "aa"), (2, "123", "dd"), (3, "no label", None)]
    return train_language_model(
        make_examples_df(
            spark,
            generate_labelled_examples(600, 10)
            + invalid_examples
            + generate_labelled_examples(1, 10) * 300,
        )
    )


def test_held_out_accuracy_and_rejection_rate(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    predictions_df = identify_languages(
        make_examples_df(spark, generate_labelled_examples(300, 5000)), model
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang_pred = row.lang))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.97 and rejection_rate <= 0.03


def test_scores_are_calibrated_on_short_texts(spark, model):
    predictions_df = identify_languages(
        make_examples_df(spark, generate_labelled_examples(1500, 5000, lengths=[1, 2])),
        model,
    )
    accuracy, mean_score = predictions_df.selectExpr(
        "avg(int(lang_pred = row.lang))", "avg(score)"
    ).first()
    assert accuracy < 0.9 and abs(mean_score - accuracy) < 0.07


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark, model):
    mostly_cc = f"{generate_text(2000, 1, ALPHABETS['aa'])} {generate_text(20_000, 2, ALPHABETS['cc']).upper()}"
    docs_df = table(spark, [(1, mostly_cc), (2, generate_text(50, 3, "жзклмнп"))])
    assert_rows_equal(
        drop_unidentified(docs_df, model), rows(docs_df.filter("doc_id = 1"))
    )
    assert (
        identify_languages(docs_df, model).filter("doc_id = 1").first().lang_pred
        == "cc"
    )


@pytest.mark.parametrize("filler", ["copies", "numbers"])
def test_duplicates_and_non_alphabetic_texts_do_not_shrink_training_sample(
    spark, filler
):
    examples = generate_labelled_examples(300, 10)
    _, text, lang = examples[0]
    padding = [
        (1000 + i, text if filler == "copies" else str(i), lang) for i in range(20_000)
    ]
    baseline_model, padded_model = (
        train_language_model(make_examples_df(spark, dataset), 150)
        for dataset in (examples, examples + padding)
    )
    assert padded_model.languages == baseline_model.languages == ("aa", "bb", "cc")
    assert np.array_equal(padded_model.evidence, baseline_model.evidence)


def test_handles_edge_case_documents_and_empty_input(spark, model):
    predictions = rows(
        identify_languages(table(spark, make_edge_case_documents()), model).select(
            "row.text", "lang_pred", "score", "rejected"
        )
    )
    assert len(predictions) == len(make_edge_case_documents())
    for text, language, score, rejected in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0 < score <= 1
        else:
            assert (language, score, rejected) == ("und", 0, True)
    assert rows(identify_languages(table(spark, []), model)) == []


@pytest.mark.parametrize(
    ("examples", "answer"),
    [([], ("und", 0.0, False)), ([(1, "abc", "aa")], ("aa", 1.0, False))],
)
def test_trains_on_zero_or_one_example(spark, examples, answer):
    predictions_df = identify_languages(
        table(spark, [(1, "abc"), (2, "12")]),
        train_language_model(make_examples_df(spark, examples)),
    )
    assert_rows_equal(predictions_df.drop("row"), [(1, *answer), (2, "und", 0.0, True)])
