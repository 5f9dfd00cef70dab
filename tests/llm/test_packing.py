import math
import os
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, xxhash64
from tokenizers import Tokenizer

from regiometer.llm import packing
from regiometer.llm.jobs import PACKING_VOCABULARY
from regiometer.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from regiometer.llm.packing_plan import plan_layouts
from regiometer.llm.vocabulary import ID_TYPE, read_vocabulary
from regiometer.sources.literals import create_literal_table
from tests.llm.support import documents, make_edge_case_documents, generate_random_text
from tests.support import rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(PACKING_VOCABULARY)


def validate_and_count_sequences(histogram, capacity, groups=256, large_share=1 / 3):
    """Assert that the plan packs each piece once within capacity and return its sequence count."""
    layouts = plan_layouts(histogram, capacity, groups, large_share)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            0
            <= layout.room
            == capacity - sum(n * repeats for n, repeats in layout.contents)
        )
        for length, repeats in layout.contents:
            packed_counts[length] += repeats * layout.count
    assert packed_counts == histogram
    return sum(layout.count for layout in layouts)


@pytest.mark.parametrize("seed", range(30))
def test_plan_is_valid_for_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 512])
    histogram = {
        rng.randint(1, capacity): 10 ** rng.randrange(7) for _ in range(seed * 3)
    }
    validate_and_count_sequences(
        histogram, capacity, rng.choice([1, 5, 40]), rng.choice([0.05, 0.3, 0.6])
    )


def test_configurations_beat_best_fit_decreasing_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert validate_and_count_sequences(histogram, 1000, large_share=1) == 1100
    assert (
        validate_and_count_sequences(histogram, 1000, groups=5, large_share=0.2) == 900
    )


def test_plan_is_near_optimal_for_billions_of_pieces():
    density = {n: math.exp(-(math.log(n / 700) ** 2) / 2) / n for n in range(1, 2049)}
    histogram = {length: math.ceil(1e9 * share) for length, share in density.items()}
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert validate_and_count_sequences(histogram, 2048) < 1.002 * lower_bound


def test_sequences_are_contiguous_with_skewed_lengths(spark, either_size):
    rng = random.Random(9)
    lengths = [
        rng.choice([37, rng.randint(1, 128), rng.randint(1, 40)]) for _ in range(6000)
    ]
    pieces_df = create_literal_table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = rows(
        pack_pieces(pieces_df, 128), "sequence_id", "offset", "length", "doc_id"
    )
    assert sorted(doc_id for *_, doc_id in packed) == list(range(6000))
    for _, sequence in groupby(packed, lambda row: row[0]):
        _, offsets, sizes, _ = zip(*sequence)
        *starts, end = accumulate(sizes, initial=0)
        assert list(offsets) == starts and end <= 128
    assert packed[-1][0] < 1.005 * sum(lengths) / 128


def test_skewed_length_is_ranked_in_bounded_number_of_balanced_slices(spark):
    pieces_df = spark.range(20_000).select(
        lit(7).alias("length"),
        xxhash64("id").alias("lot"),
        struct(col("id").alias("doc_id"), lit(0).alias("piece")).alias("row"),
    )
    ranks, slices = zip(*rows(packing._rank_within_length(pieces_df), "rank", "slice"))
    assert ranks == tuple(range(20_000))
    assert all(200 < size < 500 for size in Counter(slices).values())


def test_token_ids_match_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY)
    )
    rng = random.Random(10)
    edge_case_text = "It's  \n 漢😀\x1c\xa0 <|endoftext|>'ll 12.5"
    texts = [
        " a" * 15,
        " a" * 16,
        " a" * 31,
        edge_case_text,
        f"{generate_random_text(rng, 25_000)}{edge_case_text}",
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, texts), vocabulary, capacity=16), capacity=16
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    pieces = rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    for doc_id, doc_pieces in groupby(pieces, lambda row: row[0]):
        token_ids = []
        for index, (_, piece, start, length, sequence_id, offset) in enumerate(
            doc_pieces
        ):
            assert (piece, start) == (index, len(token_ids)) and (
                length == 16 or piece == 0
            )
            token_ids += np.frombuffer(sequences[sequence_id], ID_TYPE)[
                offset : offset + length
            ].tolist()
        assert token_ids == [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            0,
        ]


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_table(
                spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA
            ),
            capacity=8,
        )


def test_handles_edge_case_rows(spark, vocabulary):
    packed_df = pack_pieces(
        split_into_pieces(make_edge_case_documents(spark), vocabulary)
    )
    expected = [(1, 1, 0), (2, 1, 0), (3, 3, 0), (4, 3, 0)]
    assert rows(packed_df, "doc_id", "length", "sequence_id") == expected
