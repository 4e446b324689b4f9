"""Test chunked BPE encoding against whole-text encoding by the tokenizers library."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm import bpe
from rollbook.llm.chunk_encoder import ChunkEncoder, split_into_chunks
from rollbook.llm.texts import TextBuffer
from tests.llm.corpus import (
    make_corpus,
    make_document,
    perturb_text,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_prose,
    make_documents_df,
    preserves_extra_columns,
)
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *("it's", "'ll", "İ", "ΣΑΣ", "é", "́", "한국어", "😀"),
    *("12", "...", "\x7f", "<|endoftext|>"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x00",
        "\x1c",
        "a ",
        "word ",
        "x" * 90,
    ),
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def assert_matches_reference_tokenizer(encoded, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = encoded.select("text", "token_ids", bpe.decode("token_ids", tokenizer_path))
    for text, token_ids, decoded in rows.collect():
        assert token_ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(token_ids, skip_special_tokens=False)


def test_joined_chunks_match_reference_at_any_boundary(file):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(2_500)))
        for _ in range(200)
    ]
    chunks = split_into_chunks(TextBuffer([text.encode() for text in texts]))
    encoder = ChunkEncoder(Path(file).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(file)
    chunk_tokens = encoder.encode(
        [chunk for text_chunks in chunks for chunk in text_chunks]
    )
    assert len(chunk_tokens) > 4 * len(texts)
    for text, joined in zip(texts, encoder.join(chunks, chunk_tokens), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(joined, encoder.id_type).tolist() == expected


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = make_prose(0, 3_000).encode()
    standalone, embedded = split_into_chunks(
        TextBuffer([passage, b"An opening. " + passage + b" An end."])
    )
    assert len(standalone) > 20
    assert set(standalone[1:-1]) <= set(embedded)


def test_shared_chunks_are_not_reencoded(spark, file, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingEncoder(ChunkEncoder):
        def encode(self, texts):
            encoded_bytes.add(sum(map(len, texts)))
            return super().encode(texts)

    monkeypatch.setattr(bpe, "ChunkEncoder", CountingEncoder)
    texts = [
        perturb_text(make_prose(0, 3_000, "cc"), seed, seed % 2) for seed in range(40)
    ]
    rows = [
        *map(make_document, range(40), texts),
        *[make_document(40, make_prose(1, 3_000))] * 40,
    ]
    assert_matches_reference_tokenizer(
        bpe.encode(make_documents_df(spark, rows), file), file
    )
    assert 0 < encoded_bytes.value < sum(n_chars for *_, n_chars in rows) / 3


def test_encodes_chunk_shared_by_all_documents(spark, file, any_group_size):
    documents = make_corpus(
        spark, [make_prose(seed, 20) + make_prose(0, 900) for seed in range(30)]
    )
    encoded = bpe.encode(documents, file)
    assert to_multiset(encoded, "doc_id") == to_multiset(documents, "doc_id")
    assert_matches_reference_tokenizer(encoded, file)


def test_encodes_edge_cases_and_preserves_rows_and_columns(spark, file):
    encoded = bpe.encode(make_edge_case_corpus(spark), file)
    assert_matches_reference_tokenizer(encoded, file)
    assert to_multiset(encoded, "doc_id", "text") == to_multiset(
        [row[:2] for row in make_edge_case_rows()]
    )
    assert preserves_extra_columns(encoded)


def test_handles_empty_input_and_null_or_unknown_token_ids(spark, file):
    assert bpe.encode(make_corpus(spark, []), file).isEmpty()
    token_ids = spark.sql("VALUES (array(-1, 64, 999999)), (NULL) AS given(ids)")
    assert [
        text for (text,) in token_ids.select(bpe.decode("ids", file)).collect()
    ] == ["a", ""]
