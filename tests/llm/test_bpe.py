"""Tests that dynamic-programming BPE produces the same token IDs as iterative pair merging."""

import hashlib
import os
import random
from itertools import pairwise

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seatlens.llm import bpe, queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import add_extra_columns, column, documents, create_documents_df

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a  b   c \n\n d\t\r\n",
    "it's I'LL we'd've",
    "<|endoftext|> x<|endoftext|><|endof",
    "😀👩‍👩‍👧 日本語 ñ é\u0301 \x00\x1c\x85\xa0\u2028",
    "1234567890" * 30,
    "a" * 20_001,
    "=-" * 5000,
    "\u088f's \U000323b0'll 1\U00011de0'd",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(path)


def reference_bpe_encode(text, merges):
    tokens = list(text)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_random_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 20:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = [*map(chr, range(256)), *tokens[2:]]
    encoder = bpe.Tokenizer({token: i for i, token in enumerate(vocab)}, merges, {})
    for length in range(40):
        text = "".join(rng.choices("aab", k=length))
        assert [
            vocab[token_id] for token_id in encoder.encode(text)
        ] == reference_bpe_encode(text, merges)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text(
        st.sampled_from(" \n'sta1.") | st.characters(exclude_categories=["Cs", "Cn"])
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, library, text):
    ids = tokenizer.encode(text).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(ids) == text


def test_pretokenize_matches_tokenizers_library_across_code_points(library):
    characters = [chr(code) for code in [*range(0xD800), *range(0xE000, 0x40000)]]
    for start in range(0, len(characters), 256):
        text = "".join(
            f"a{character}1" for character in characters[start : start + 256]
        )
        pretokens = library.pre_tokenizer.pre_tokenize_str(text)
        assert bpe.pretokenize(text) == [
            text[begin:end] for _, (begin, end) in pretokens
        ]


def test_decoding_invalid_sequences_matches_tokenizers_library(tokenizer, library):
    rng = random.Random(1)
    for _ in range(300):
        ids = rng.choices([*range(90, 260), 50256, 60000], k=6)
        assert tokenizer.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 2)
    text = "the quick brown fox jumps over the lazy dog " * 3
    assert queries.load_tokenizer().encode(text).tolist() == library.encode(text).ids


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, None, EDGE_CASE_TEXTS[2]]
    docs = add_extra_columns(create_documents_df(spark, texts), "token_ids", "decoded")
    for decoded_df in (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        bpe.round_trip(docs, tokenizer),
    ):
        assert_same_rows(
            decoded_df["doc_id", "token_ids", "decoded"],
            [
                (doc_id, library.encode(text or "").ids, text or "")
                for doc_id, text in enumerate(texts)
            ],
        )


def test_null_ids_and_empty_tables(spark, tokenizer):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [None, 64, -1])], "doc_id long, token_ids array<int>"
    )
    assert column(bpe.decode(token_ids_df, tokenizer), "decoded") == ["", "a"]
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_on_sample_data(spark, sample_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in run_sql(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
