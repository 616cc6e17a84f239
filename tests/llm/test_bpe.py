import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from orbitloom.llm import queries
from orbitloom.llm.automaton import MergeAutomaton
from orbitloom.llm.bpe import BytePairEncoding, Codec
from orbitloom.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_generated_rows
from tests.support import assert_rows, get_generated_dataset_dir


def round_trip_with_library(tokenizer, text):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(token_ids, TOKEN_ID_DTYPE).tobytes(), tokenizer.decode(
        token_ids, skip_special_tokens=False
    )


def generate_random_merges(seed):
    """Generate a vocabulary and BPE merges over two letters. Many merges overlap, repeat a token or are unreachable."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 10:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    return {token: token_id for token_id, token in enumerate(tokens)}, merges


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer = load_tokenizer(resolve_tokenizer_path(request.param))
    return tokenizer, Codec(tokenizer)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_encoding_and_acceptance_match_reference_bpe(seed):
    vocabulary, merges = generate_random_merges(seed)
    automaton = MergeAutomaton(vocabulary, merges)
    model = BPE(vocabulary, merges)
    for tokens in product(vocabulary, repeat=3):
        word, token_ids = "".join(tokens), [vocabulary[token] for token in tokens]
        expected_ids = [token.id for token in model.tokenize(word)]
        assert automaton.encode(word) == expected_ids
        assert automaton.accepts(token_ids) == (token_ids == expected_ids)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="earlier"):
        MergeAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="dropout"):
        Codec(Tokenizer(BPE({"a": 0}, [], dropout=0.5)))


@given(texts=st.lists(st.text() | st.text("aSÉ, '́ \n.Σİ1<|>"), min_size=1, max_size=5))
@settings(deadline=None, max_examples=200)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(both, texts):
    tokenizer, codec = both
    token_ids = codec.encode(pa.array(texts, pa.string()))
    actual = list(
        zip(token_ids.to_pylist(), codec.decode(token_ids).to_pylist(), strict=True)
    )
    assert actual == [round_trip_with_library(tokenizer, text) for text in texts]


def test_each_edge_case_row_produces_one_output_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    path = resolve_tokenizer_path(queries.TOKENIZER)
    encoding = BytePairEncoding(spark, path)
    tokenizer = load_tokenizer(path)
    expected = [
        (doc_id, *round_trip_with_library(tokenizer, text)) for doc_id, text in rows
    ]
    assert_rows(encoding.encode(documents(spark, rows), with_decoded=True), expected)
    assert_rows(
        encoding.decode(encoding.encode(documents(spark, rows))),
        [row[::2] for row in expected],
    )
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_rows(
        encoding.encode(invalid_utf8_df, with_decoded=True),
        [(1, *round_trip_with_library(tokenizer, "a\ufffd"))],
    )


def test_token_digests_match_reference_on_generated_corpus(spark):
    tokenizer = load_tokenizer(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text, *_ in read_generated_rows("documents", "sf0.001"):
        encoded, decoded = round_trip_with_library(tokenizer, text)
        expected.append(
            (
                doc_id,
                len(encoded) // 4,
                sha256(encoded).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_rows(
        queries.token_digests(spark, get_generated_dataset_dir("sf0.001")), expected
    )
