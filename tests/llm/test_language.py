import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag.llm import queries
from shiplag.llm.language import identify_languages, train_language_model
from shiplag.llm.suffix_automaton import CrossParser, SuffixAutomaton
from shiplag.llm.workers import lengths_to_offsets
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import data_dir

ENGLISH = "the weather was nice and the children were playing in the garden while their mother was reading. "
GERMAN = "das Wetter war schön und die Kinder spielten im Garten, während ihre Mutter ein Buch gelesen hat. "


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=3
    ),
    st.lists(st.text("abcé", max_size=30).map(str.encode), min_size=1, max_size=12),
    st.sampled_from([1, 5]),
)
def test_cross_parsing_matches_brute_force_greedy_parse(references, texts, num_copies):
    texts = texts * num_copies
    parser = CrossParser([SuffixAutomaton.of(reference) for reference in references])
    counts = parser.phrase_counts(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )
    assert counts.tolist() == [
        [count_greedy_phrases(text, reference) for reference in references]
        for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = queries.language_id(spark, input_dir).join(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert 280 < len(held_out) < 390
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_edge_case_rows_are_classified_using_full_text(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, "123", "xx"),
        (4, None, "yy"),
    ]
    model = train_language_model(
        with_conflicting_columns(
            documents(spark, [*training_rows, (5, "unlabelled", None)])
        )
    )
    assert list(model.automata) == ["de", "en"]

    texts = [
        None,
        "",
        "12 + 3 😀",
        "the mother was nice",
        "die Kinder",
        "die Kinder",
        ENGLISH * 100 + GERMAN * 20_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text, "fr") for text in texts])
    )
    predictions_df = identify_languages(docs_df, model)
    rows = predictions_df.select("lang_pred", "score", "bits_per_byte", "key").collect()

    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "de",
        "de",
    ]
    assert tuple(rows[0]) == ("und", 0.0, None, "extra") and rows[-1].score == 1.0
    assert predictions_df.columns.count("score") == 1


def test_tie_resolves_to_smallest_label_with_half_score(spark):
    docs_df = documents(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")])
    assert (
        identify_languages(docs_df, train_language_model(docs_df))
        .select("lang_pred", "score")
        .collect()
        == [("a", 0.5)] * 2
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "und"
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.001"), "documents")
    model, repartitioned_model = [
        train_language_model(df, 40, 50)
        for df in (docs_df, docs_df.repartition(5).orderBy(F.desc("doc_id")))
    ]
    for lang, automaton in model.automata.items():
        assert 400 < automaton.size < 700
        assert np.array_equal(
            automaton.targets, repartitioned_model.automata[lang].targets
        )
    with pytest.raises(ValueError, match="cannot cover 4 languages"):
        train_language_model(docs_df, sample_size=3)
