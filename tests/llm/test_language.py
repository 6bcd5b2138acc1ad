import math
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import language
from riskframe.llm.language import (
    LanguageModel,
    NgramConfig,
    fit_language_model,
    identify_languages,
)
from riskframe.llm.queries import document_languages
from riskframe.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, random_text
from tests.support import assert_same_rows


def ngrams_of(text):
    text = f" {text.lower()} "
    return Counter(
        text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)
    )


def test_saved_model_matches_unhashed_naive_bayes(spark, documents, tmp_path):
    training_data = [
        ("abba cab", "aa"),
        ("bad cab", "aa"),
        ("dab bac", "bb"),
        ("ignored", None),
        ("123", "cc"),
    ]
    fitted_model = fit_language_model(
        documents([make_document(0, text, lang=lang) for text, lang in training_data]),
        smoothing=0.5,
    )
    fitted_model.save(spark, str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))

    def compute_joint_likelihood(text, lang):
        texts = [sample for sample, sample_lang in training_data if sample_lang == lang]
        counts = sum(map(ngrams_of, texts), Counter())
        likelihoods = (
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**18)
            for ngram in ngrams_of(text).elements()
        )
        return len(texts) * math.prod(likelihoods)

    texts = ["Ab", "bac", "d", "z"]
    predictions_df = identify_languages(
        documents([make_document(*row) for row in enumerate(texts)]), loaded_model
    ).orderBy("doc_id")
    for text, row in zip(texts, predictions_df.collect(), strict=True):
        likelihoods = {
            lang: compute_joint_likelihood(text, lang) for lang in ("aa", "bb")
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-4
        )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )
    assert len(held_out) > 200 and held_out.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97


def test_texts_without_letters_are_undetermined(awkward):
    letter_flags = [
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, "xx", 1.0) if has_letter else (doc_id, "und", 0.0)
        for doc_id, has_letter in letter_flags
    ]
    assert_same_rows(
        identify_languages(awkward, fit_language_model(awkward)).collect(), expected
    )


def test_breaks_language_ties_alphabetically(documents):
    tied_df = documents(
        [make_document(1, "same", lang="b"), make_document(2, "same", lang="a")]
    )
    assert_same_rows(
        identify_languages(tied_df, fit_language_model(tied_df)).collect(),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )


def test_segmentation_preserves_all_ngrams(monkeypatch):
    text = random_text(0, 50)
    unsegmented_buckets = np.concatenate(list(NgramConfig().buckets(text)))
    monkeypatch.setattr(language, "SEGMENT_CHARS", 7)
    assert sorted(np.concatenate(list(NgramConfig().buckets(text)))) == sorted(
        unsegmented_buckets
    )
    assert len(unsegmented_buckets) == ngrams_of(text).total()


def test_handles_empty_input(awkward, no_documents):
    empty_model = fit_language_model(no_documents)
    assert {
        row.lang_pred for row in identify_languages(awkward, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_documents, empty_model).count() == 0


def test_rejects_model_too_large_to_broadcast(awkward):
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(awkward, NgramConfig(bits=30))
