"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatlens.llm.queries import load_tokenizer
from seatlens.sources.scratch import materialize
from tests.llm.corpus import add_extra_columns, documents, generate_text

# The email address is fake.
TEXT_WITH_PII = f"{generate_text(100, 60)} ann@example.org"
ROWS = [
    *((n, generate_text(n, 100), "north", "big") for n in range(30)),
    *((n, generate_text(n, 100, "south"), "south", None) for n in range(30, 50)),
    (50, TEXT_WITH_PII, None, "a small one"),
    (50, TEXT_WITH_PII, None, "a small one"),
    (51, generate_text(0, 100), "north", "big"),
    (52, generate_text(1, 99), "north", "big"),
    (53, None, "north", "big"),
    (54, "", None, None),
    (55, "1 2 3", "south", "big"),
    (56, generate_text(56, 30_000), "north", "big"),
    (None, generate_text(57, 100), "north", "big"),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs = add_extra_columns(
        documents(spark, ROWS), "accepted", "class_id", "size", "token_ids"
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, ""))
    return stage_outputs


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    *dfs, _ = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in dfs)


def test_filters_drop_only_expected_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == {53, 54, 55}
    assert ids(outputs["language_id"]) - ids(outputs["near_duplicates"]) == {
        51,
        52,
        None,
    }
    assert outputs["near_duplicates"].count() == outputs["personal_data"].count() == 52


def test_mix_upsamples_small_source_and_preserves_total_word_count(outputs):
    before, after = (
        outputs[name].collect() for name in ("personal_data", "source_mix")
    )
    assert sum(len(row.text.split()) for row in after) == pytest.approx(
        sum(len(row.text.split()) for row in before), abs=1
    )
    redacted = TEXT_WITH_PII.replace("ann@example.org", "[EMAIL]")
    assert [row.text for row in after if row.doc_id == 50] == [redacted] * 3
    assert all(row.n_chars == len(row.text) for row in after)


def test_token_ids_decode_to_mixed_texts(outputs):
    tokenizer = load_tokenizer()
    tokenized_rows = outputs["tokenize"].collect()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized_rows
    )
    assert sorted(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized_rows
    ) == sorted(outputs["source_mix"]["doc_id", "text"].collect())


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def fail(*_args):
        raise OSError("power cut")

    # Deliberately corrupted: the byte FF cannot occur in UTF-8.
    corrupt_df = documents(spark, [(1,)]).withColumn(
        "text", F.expr("string(X'61FF62')")
    )
    corrupt_df.write.parquet(str(tmp_path / "documents.parquet"))
    redact = corpus_pipeline.redact_personal_data
    tokenize = corpus_pipeline.tokenize
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", redact), ("second", fail)]
    )
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", tokenize)]
    )
    tokenized_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert (
        load_tokenizer().decode(tokenized_df.first().token_ids)
        == "a\N{REPLACEMENT CHARACTER}b"
    )
