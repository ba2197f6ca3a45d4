"""Tests for language identification, evaluated on held-out texts."""

import pytest
from pyspark.sql import functions as F

from seatlens.llm import queries
from seatlens.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from seatlens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    add_extra_columns,
    column,
    documents,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    return documents(
        spark,
        [*rows, *[rows[0]] * 90, (1, None, "void"), (2, "12", "void"), (3, "abc")],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(add_extra_columns(training, "language", "lot", "n"))


def test_classifies_unseen_texts_of_varying_length(spark, model):
    cases = [
        (language, num_words) for language in SYLLABLES for num_words in (6, 60, 60_000)
    ]
    texts = [
        generate_text(999, num_words, language).upper() for language, num_words in cases
    ]
    predictions_df = identify_languages(
        add_extra_columns(create_documents_df(spark, texts), "score", "accepted"), model
    )
    assert_same_rows(
        predictions_df["doc_id", "lang_pred", "accepted"],
        [(doc_id, language, True) for doc_id, (language, _) in enumerate(cases)],
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "これは学習していない言語で書かれた文章です。",
        generate_text(999, 30),
        generate_text(999, 30),
    ]
    docs = add_extra_columns(create_documents_df(spark, texts), "accepted")
    predictions_df = identify_languages(docs, model)
    assert column(predictions_df, "lang_pred")[:3] == ["und"] * 3
    assert column(predictions_df, "lang_pred")[3] in SYLLABLES
    assert (
        filter_by_language_confidence(docs, model).collect()
        == docs.filter("doc_id > 3").collect()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    models = [
        train_language_model(
            training.repartition(num_partitions),
            texts_per_language=5,
            dictionary_chars=500,
        )
        for num_partitions in (1, 7)
    ]
    assert models[0].dictionaries == models[1].dictionaries
    assert set(models[0].dictionaries) == set(SYLLABLES)
    assert all(
        400 < len(content.decode()) <= 510
        for content in models[0].dictionaries.values()
    )


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="doc_id has 2001 values"):
        train_language_model(create_documents_df(spark, ["a"] * 2001), label="doc_id")


def test_handles_ties_and_single_language_or_empty_models(spark, model):
    north_dictionary = model.dictionaries["north"]
    text = generate_text(999, 40)
    assert LanguageModel({"b": north_dictionary, "a": north_dictionary}).classify(
        text
    ) == ("a", 0.0)
    language, margin = LanguageModel({"north": north_dictionary}).classify(text)
    assert language == "north" and margin > 0.1
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.classify(text) == ("und", 0.0)
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert (
        train_language_model(documents(spark, [(1, "x", "tiny")])).classify("x y")[0]
        == "tiny"
    )


def test_held_out_accuracy_and_no_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    predictions_df = queries.language_predictions(spark, sample_dir)
    labelled_df = predictions_df.join(docs, "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    assert labelled_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.97

    mislabelled_df = labelled_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.language_predictions(spark, str(tmp_path)), predictions_df.collect()
    )
