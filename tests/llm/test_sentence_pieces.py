from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderwatch.llm import queries
from orderwatch.llm.merging import MergeTable
from orderwatch.llm.sentence_pieces import (
    SentencePieceModel,
    with_decoded_text,
    with_piece_ids,
)
from orderwatch.llm.texts import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_column_by_id

REPEATED_TEXT_STRATEGY = st.builds(
    str.__mul__,
    st.text(" ▁\r\n-=.aeht字🙂", min_size=1, max_size=3),
    st.integers(1, 40) | st.just(300),
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model")),
        add_bos=True,
        add_eos=True,
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    texts=st.lists(
        st.lists(st.text(max_size=12) | REPEATED_TEXT_STRATEGY, max_size=6).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=200, database=None)
@given(
    ids=st.lists(
        st.just(0) | st.integers(3, 300) | st.integers(3, 31_999) | st.just(28_705),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    sequences = [ids, [1, *ids, 2], [], [1, 2]]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(seq) if seq else "" for seq in sequences
    ]


@pytest.mark.parametrize(
    "text",
    [
        prose(1, 50_000).replace(" ", ""),
        "数据处理不需要空格，データの処理。" * 12_000,
        "function(a,b){return(a.length>b.length)?interpolate(a):b};" * 4000,
        "o" * 200_001,
        "-=" * 50_000 + "-" * 100_003,
        " " * 200_005 + "end",
    ],
    ids=["prose", "ideographs", "code", "letter", "rules", "blanks"],
)
def test_long_word_matches_sentencepiece_with_bounded_merge_rounds(
    model, library, monkeypatch, text
):
    round_calls = []
    original_round = MergeTable._round
    monkeypatch.setattr(
        MergeTable,
        "_round",
        lambda *args: round_calls.append(1) or original_round(*args),
    )
    assert model.encode(pa.array([text])).to_pylist() == library.encode([text])
    assert 0 < len(round_calls) < 200


@settings(deadline=None, max_examples=500, database=None)
@given(
    ranks=st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 4), max_size=14
    ),
    word=st.text("ab", max_size=40),
)
def test_batched_merges_match_sequential_merges_with_tied_or_non_monotonic_ranks(
    ranks, word
):
    parts = list(word)
    while candidates := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    vocab = ["a", "b", *ranks]
    pair_texts = {
        (left, right): vocab[left] + vocab[right]
        for left in range(len(vocab))
        for right in range(len(vocab))
    }
    merges = {
        pair: (ranks[text], vocab.index(text))
        for pair, text in pair_texts.items()
        if text in ranks
    }
    table = MergeTable(
        merges,
        [
            pair
            for pair, text in pair_texts.items()
            if any(text in piece for piece in ranks)
        ],
    )
    symbols, _ = table.apply(
        np.array([*map(vocab.index, word)]), np.array([0, len(word)])
    )
    assert [vocab[symbol] for symbol in symbols] == parts


def test_decode_rejects_out_of_vocabulary_ids(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(pa.array([[1, 32_000]]))


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 3000).replace(" ", "")),
        (4, "x"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"ids": F.lit("clash"), "decoded": F.lit(0)}
    )
    result = with_decoded_text(with_piece_ids(docs_df, model), model).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert (
            row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
        )
    assert (
        with_decoded_text(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), model)
        .first()
        .decoded
        == ""
    )
    assert with_piece_ids(documents(spark, []), model).collect() == []


def test_query_matches_sentencepiece_digests_and_encodes_once(
    spark, sample_dir, library
):
    def compute_digests(ids):
        return (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )

    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_column_by_id(sample_dir).items()
    }
    result = queries.piece_round_trip(spark, sample_dir)
    assert sorted(result.collect()) == sorted(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded.items()
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("encode(") == 1
