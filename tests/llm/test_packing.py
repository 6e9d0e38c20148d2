from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwatch.llm import queries
from orderwatch.llm.packing import (
    TextEncoder,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pack_by_sum_of_squares,
)
from orderwatch.llm.texts import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_column_by_id


def compute_reference_pieces(rows, capacity, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_packed_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("seed", range(4))
def test_each_placement_minimizes_sum_of_squares(seed):
    def compute_placement_cost(candidate, length):
        new_gaps = [
            gap - length * (index == candidate) for index, gap in enumerate([*gaps, 12])
        ]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12)

    lengths, gaps = random.Random(seed).choices(range(1 + seed, 13), k=120), []
    for length, sequence, offset in zip(lengths, *pack_by_sum_of_squares(lengths, 12)):
        candidates = [index for index, gap in enumerate([*gaps, 12]) if gap >= length]
        assert sequence in candidates
        assert compute_placement_cost(sequence, length) == min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        gaps += [12] * int(sequence == len(gaps))
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_chunks_match_reference_tokenizer_and_assemble_into_sequences(
    spark, name
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "it's 2.5%,it'll do"]),
        (None, prose(1)),
        (4, "x"),
        (4, "x"),
    ]
    docs = documents(spark, rows).withColumn("piece", F.lit("clash"))
    pieces_df = chunk_documents(
        docs, TextEncoder(resolve_tokenizer_path(name)), end_id=1, capacity=64
    )
    colliding_columns = {name: F.lit("x") for name in ("row", "lot", "shard", "offset")}
    packed_df = pack_pieces(
        pieces_df.withColumns(colliding_columns), capacity=64, shard_pieces=100
    )
    assert Counter(row[:5] for row in packed_df.collect()) == Counter(
        compute_reference_pieces(rows, 64, name)
    )

    sequences = validate_packed_sequences(packed_df.collect(), 64)
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in sequences.items()
    ]
    assert sorted(assemble_sequences(packed_df).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "text",
    [
        "hello <|endoftext|> world",
        "<|startoftext|>Hi,<|endoftext|>.",
        "<|ENDOFTEXT|>",
        "<|endoftext| >",
    ],
)
@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_encoding_matches_reference_tokenizer(text, as_text):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    encoder = TextEncoder(tokenizer_path)
    if as_text:
        tokenizer.encode_special_tokens, encoder = True, TextEncoder(
            tokenizer_path, special_tokens_as_text=True
        )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packs_sample_corpus_into_near_optimal_sequence_count(spark, medium_dir):
    packed_rows = queries.packed_sequences(spark, medium_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_reference_pieces(
            read_column_by_id(medium_dir).items(), 4096
        )
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(validate_packed_sequences(packed_rows, 4096))
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_packing_is_independent_of_partitioning_and_duplicates_do_not_skew_shards(
    spark,
):
    pieces_df = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 64) AS length"
    )
    single_partition, multi_partition = (
        sorted(
            pack_pieces(pieces_df.repartition(count), 64, shard_pieces=100).collect()
        )
        for count in (1, 5)
    )
    assert single_partition == multi_partition
    duplicates_df = pieces_df.withColumns({"doc_id": F.lit(7), "length": F.lit(9)})
    shard_sizes = Counter(
        row.sequence_id % 6
        for row in pack_pieces(duplicates_df, 64, shard_pieces=100).collect()
    )
    assert shard_sizes.total() == 600 and max(shard_sizes.values()) < 150


def test_empty_input_yields_no_pieces_and_oversized_piece_raises(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        ).collect()
