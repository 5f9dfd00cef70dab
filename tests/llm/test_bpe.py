import random

import numpy as np
import pytest
import tiktoken

from regiometer.llm import bpe
from regiometer.llm.jobs import MULTILINGUAL_VOCABULARY
from regiometer.llm.vocabulary import ID_TYPE, SPLIT_PATTERN, read_vocabulary
from regiometer.sources.literals import create_literal_table
from tests.llm.support import documents, make_edge_case_documents
from tests.support import rows

TEXT_FRAGMENTS = [
    *"''slrev  \n\t.1é漢😀\xa0\x1c",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "z" * 30,
    " " * 12,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(MULTILINGUAL_VOCABULARY)


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(4, 3), (9, 8), (16, 6), (64, 24), (16_384, 256)]
)
def test_chunked_encoding_matches_full_text_encoding(spark, vocabulary, chunk, overlap):
    rng = random.Random(chunk)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(400)
    ]
    reference_tokenizer = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded = bpe.encode(documents(spark, texts), vocabulary, chunk, overlap)
    _, packed_ids, decoded = zip(*rows(bpe.decode(encoded, vocabulary)))
    token_ids = [np.frombuffer(buffer, ID_TYPE).tolist() for buffer in packed_ids]
    assert token_ids == reference_tokenizer.encode_ordinary_batch(texts)
    assert list(decoded) == [text.encode() for text in texts]


def test_long_texts_and_pre_tokens_round_trip(spark, vocabulary):
    texts = ["ab" * 150_000, " " * 1_200_000 + "x", "Een lange zin. " * 200_000]
    decoded = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    assert [text.decode() for _, text in rows(decoded, "doc_id", "decoded")] == texts


def test_unknown_ids_decode_to_null(spark, vocabulary):
    input_rows = [(1, None), (2, np.array([0, 2**31], ID_TYPE).tobytes())]
    decoded = bpe.decode(
        create_literal_table(spark, input_rows, "doc_id long, ids binary"), vocabulary
    )
    assert rows(decoded, "doc_id", "decoded") == [(1, b""), (2, None)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary("word_bpe_49k.json")


def test_handles_edge_case_rows(spark, vocabulary):
    decoded = bpe.decode(
        bpe.encode(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    assert rows(decoded, "doc_id", "decoded") == [
        (1, b""),
        (2, b""),
        (3, b"a b"),
        (4, b"y z"),
    ]
