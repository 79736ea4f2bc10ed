import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.language_id import LanguageIdentifierModel, LanguageIdentifier
from pricewright.llm.queries import identify_languages, read_corpus_table
from tests.llm.corpus import prose
from tests.support import collect_sorted_rows, collect_column

# Synthetic languages, enough that each filter slot needs more than one byte.
ALPHABETS = {
    "aa": "abcd",
    "bb": "cdef",
    "cc": "ghij",
    "dd": "klmn",
    "ee": "opqr",
    "ff": "stuv",
    "gg": "wxyz",
}
ALPHABETS |= {"el": "αβγδε", "ru": "абвгд", "zh": "的一是不了"}


@pytest.fixture(scope="module")
def filters(table):
    rows = [
        (prose(seed, 100, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(3)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits only"),
        (prose(9, 500, "abcd"), None),
        rows[0],
    ]
    return LanguageIdentifier(n_slots=2**15).fit(
        table("text string, lang string", *rows, *edge_case_rows)
    )


def test_identifies_language_of_unseen_texts(filters, table):
    docs = table(
        "text string",
        *(prose(99, 20, letters).upper() for letters in ALPHABETS.values()),
    )
    assert collect_column(filters.transform(docs), "lang_pred") == list(ALPHABETS)
    assert set(filters.languages) == set(ALPHABETS)


def test_texts_without_letters_are_undetermined(filters, table):
    assert (
        collect_sorted_rows(
            filters.transform(table("text string", None, "", " \n", "12 + 3!")),
            "lang_pred",
            "score",
        )
        == [("und", 0.0)] * 4
    )


def test_long_text_is_not_truncated(filters, table):
    text = f"{prose(1, 20_000, 'ghij')} {prose(2, 100_000, 'klmn')}"
    assert collect_column(
        filters.transform(table("text string", text)), "lang_pred"
    ) == ["dd"]


def test_duplicate_rows_score_equally_and_output_columns_are_overwritten(
    filters, table
):
    result_df = filters.transform(
        table("text string, score string, language int", *[("abab dada", "old", 7)] * 2)
    )
    assert result_df.columns == ["id", "text", "score", "language", "lang_pred"]
    first, second = collect_sorted_rows(result_df, "lang_pred", "score", "language")
    assert first == second and first[0] == "aa" and 0.9 < first[1] <= 1


def test_tie_break_prefers_language_with_more_training_text(table):
    docs = table(
        "text string, lang string",
        ("same words", "a"),
        ("same words", "b"),
        ("same words", "b"),
    )
    assert set(
        collect_column(LanguageIdentifier().fit(docs).transform(docs), "lang_pred")
    ) == {"b"}


def test_corrects_for_false_positives_in_saturated_filter(table):
    docs = table(
        "text string, lang string",
        (prose(1, 1200, "abcdefghijklm"), "large"),
        ("zyx", "small"),
    )
    saturated_model = LanguageIdentifier(n_slots=2**13).fit(docs)
    assert saturated_model.false_positive_rates[0] > 0.6
    mostly_unseen_df = table(
        "text string", f"{prose(2, 300, 'nopqrstuv')} {'zyx ' * 200}"
    )
    assert collect_column(saturated_model.transform(mostly_unseen_df), "lang_pred") == [
        "small"
    ]


def test_empty_tables(filters, table):
    empty_df = table("text string, lang string")
    assert filters.transform(empty_df).count() == 0
    assert collect_sorted_rows(
        LanguageIdentifier().fit(empty_df).transform(table("text string", "abc")),
        "lang_pred",
    ) == [("und",)]


def test_model_save_load_round_trip(filters, tmp_path):
    filters.save(str(tmp_path / "filters"))
    loaded_model = LanguageIdentifierModel.load(str(tmp_path / "filters"))
    assert loaded_model.languages == filters.languages and np.array_equal(
        loaded_model.filters, filters.filters
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = identify_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    accuracy, count = (
        predictions_df.filter("held_out")
        .agg(F.expr("avg(int(lang = lang_pred))"), F.count("*"))
        .first()
    )
    assert accuracy > 0.98 and count > 250
