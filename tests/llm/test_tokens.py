"""Tests that per-word encoding produces the same token ids as the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lpad
from tokenizers import Tokenizer

from lakesift.llm.batches import limit_arrow_batch_size, map_texts, iter_chunk_slices
from lakesift.llm.tokens import Vocabulary, WordEncoder

EDGE_CASE_CHARS = "   \n\x0b\x1c\x85\xa0\u0301.,!'-_ΣİÉßЖǅ"
PIECES = st.sampled_from(
    [*EDGE_CASE_CHARS, "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "ab", "The"]
)
TEXTS = st.lists(PIECES | st.text(max_size=4), max_size=20).map("".join)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_dir):
    return WordEncoder(
        Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), capacity=20
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, encode, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, tokenizer_dir
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = ["two  spaces\n", ""]
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.from_file(path, end_id=7, by_word=True)
    encode = Vocabulary.from_file(path, end_id=7).encoder(spark)
    ((_, ids, offsets),) = encode([pa.record_batch({"doc_id": [1, 2], "text": texts})])
    expected = Tokenizer.from_file(path).encode(texts[0], add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 7, 7]
    assert offsets.tolist() == [0, len(expected) + 1, len(expected) + 2]


def test_first_arrow_batch_size_limit_is_not_overridden(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session, 10_000)
    limit_arrow_batch_size(session, 1_000_000)
    batch_size_col = map_texts(
        lpad("id", 1000, "0"),
        lambda: lambda texts: [len(texts)] * len(texts),
        pa.int64(),
    )
    sizes = [
        size for (size,) in session.range(0, 100, 1, 1).select(batch_size_col).collect()
    ]
    assert len(sizes) == 100 and max(sizes) <= 11


def test_chunks_cover_batch_with_at_most_one_long_text_each():
    texts = pa.array(["", "abc", "x" * 50, "y" * 50, "d", "e"])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 10)] == [
        ["", "abc"],
        ["x" * 50],
        ["y" * 50, "d", "e"],
    ]
