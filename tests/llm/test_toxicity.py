from __future__ import annotations

import math
import random
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.fitting import bounded_sample, held_out
from orderwatch.llm.folding import normalize_words, without_accents
from orderwatch.llm.toxicity import (
    BASIC_LEXICON,
    Lexicon,
    train_lexicon,
    add_toxicity_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    read_column_by_id,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, texts, lexicon=BASIC_LEXICON):
    return [
        row.toxicity
        for row in add_toxicity_score(documents(spark, texts), lexicon)
        .orderBy("doc_id")
        .collect()
    ]


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijkmnopqrstuvwxy", k=9)) for _ in range(count)]


# The insults and their obfuscated spellings in this file are synthetic test data.
@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOTS",
        "1d10t5",
        "!d!ots!!",
        "іdіοts",
        "ｉｄｉｏｔｓ",
        "İdïots$$$",
        "id\N{ZERO WIDTH SPACE}iots",
        "𝐢𝐝𝐢𝐨𝐭𝐬",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert list(map(without_accents, normalize_words(f"455 you,{disguised} 7"))) == [
        "you",
        "idiots",
    ]


def test_scores_reflect_term_weights_text_length_and_exceptions(spark):
    lexicon = Lexicon(
        {"bad": 2.0, "rot*": 1.0, "go away": 3.0, "pâté": 5.0},
        ["not bad", "rotat*"],
        bias=-4.0,
    )
    expected_weights = {
        "Bad, b4d!": 4,
        "rotten rot carrot": 2,
        "go\naway": 3,
        "badge": 0,
        "not bad bad": 2,
        "it rotates": 0,
    }
    expected_weights |= {
        "bad " + "filler " * 374: 2,
        "bäd": 2,
        "PÂTE\N{COMBINING ACUTE ACCENT} pate pâte": 5,
    }
    logits = [
        -4 + weight * math.sqrt(100 / (len(text.split()) + 25))
        for text, weight in expected_weights.items()
    ]
    assert score_texts(spark, expected_weights, lexicon) == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_automaton_matches_brute_force_search(spark):
    lexicon = Lexicon(
        {"bad": 0.3, "bad bad": 0.2, "rot*": 0.1, "go away": 0.4},
        ["not bad", "rotat*"],
        bias=-2.0,
    )
    rng = random.Random(1)
    vocabulary = "bad badge not rot rotten rotate carrot go away".split()
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(300)]

    def find_matches(term, words):
        spans = (
            range(start, start + len(term.split()))
            for start in range(len(words) - len(term.split()) + 1)
        )
        return [
            span
            for span in spans
            if fnmatchcase(" ".join(words[span.start : span.stop]), term)
        ]

    def compute_expected_score(words):
        exempt_positions = {
            pos
            for phrase in lexicon.exceptions
            for span in find_matches(phrase, words)
            for pos in span
        }
        matches = (
            (weight, span)
            for term, weight in lexicon.weights.items()
            for span in find_matches(term, words)
        )
        total = sum(
            weight for weight, span in matches if not exempt_positions.issuperset(span)
        )
        return 1 / (1 + math.exp(2 - total * math.sqrt(100 / (len(words) + 25))))

    assert score_texts(spark, map(" ".join, texts), lexicon) == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_edge_case_rows_get_baseline_score(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, (None, "x"), (4, "x")]).withColumn(
        "toxicity", F.lit("clash")
    )
    assert [
        row.toxicity for row in add_toxicity_score(docs_df).collect()
    ] == pytest.approx([1 / (1 + math.exp(5))] * 14)
    assert score_texts(
        spark, ["you stupid m0r0n " * 20_000, "pond scum"]
    ) == pytest.approx([1, 0], abs=0.01)
    assert score_texts(spark, []) == [] and score_texts(
        spark, ["idiot"], Lexicon({}, bias=0.0)
    ) == [0.5]


def test_training_learns_stems_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(1)

    def make_toxic_text(seed):
        return prose(seed, 80) + "".join(
            f" zorg{rng.choice('abcdefgh')}{rng.choice('mnpq')}" for _ in range(3)
        )

    toxic_texts = [
        *map(make_toxic_text, range(40)),
        *[make_toxic_text(40) + " bystander"] * 100,
    ]
    clean_texts = [
        prose(seed, 80) + " bystander" * (seed < 104) for seed in range(100, 400)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 140)) for doc_id in range(440)], LABEL_SCHEMA
    )
    lexicon = train_lexicon(
        documents(spark, toxic_texts + clean_texts).withColumn("toxic", F.lit("clash")),
        labels_df,
    )
    unseen_variant_score, clean_score = score_texts(
        spark,
        [prose(500, 80) + " z0rgx zorgy ZORGZ", prose(501, 80) + " bystander"],
        lexicon,
    )
    assert unseen_variant_score > 0.9 and clean_score < 0.1


def test_duplicates_of_long_text_cause_no_false_negatives_or_positives(spark):
    long_text = " ".join(generate_random_words(3000, seed=2))
    toxic_texts = [long_text] * 60 + [
        apply_random_edits(long_text, 5, seed) for seed in range(60)
    ]
    toxic_texts += [prose(seed, 80) + " zorgan" for seed in range(30)]
    clean_texts = [prose(seed, 80) for seed in range(100, 400)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 150)) for doc_id in range(450)], LABEL_SCHEMA
    )
    lexicon = train_lexicon(documents(spark, toxic_texts + clean_texts), labels_df)
    toxic_score, *clean_scores = score_texts(
        spark, [prose(500, 80) + " zorgan", prose(501, 80), long_text[:2000]], lexicon
    )
    assert toxic_score > 0.9 and max(clean_scores) < 0.1


def test_training_learns_all_predictive_terms_in_large_vocabulary(spark):
    insults = generate_random_words(1200, seed=3)
    toxic_texts = [
        f"{prose(seed, 8)} {insult}" for seed, insult in enumerate(insults * 5)
    ]
    clean_texts = [prose(seed, 150) for seed in range(6000, 9000)]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 6000)) for doc_id in range(9000)], LABEL_SCHEMA
    )
    lexicon = train_lexicon(documents(spark, toxic_texts + clean_texts), labels_df)
    assert sum(insult in lexicon.weights for insult in insults) == 1200


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, None), (None, 1), (2, 7), (99, 1)], [(4, 1), (4, 0), (5, 1)]],
)
def test_training_returns_basic_lexicon_when_a_class_is_missing(spark, labels):
    assert (
        train_lexicon(
            documents(spark, EDGE_CASE_TEXTS),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
        == BASIC_LEXICON
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, "id").collect()
        for num_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 50
        and single_partition_sample == multi_partition_sample
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    result = collect_by_id(queries.toxicity_scores(spark, medium_dir))
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    label_prediction_pairs = [
        (toxic, result[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if result[doc_id].held_out
    ]
    assert (
        label_prediction_pairs.count((1, 1))
        >= 0.85 * sum(toxic for toxic, _ in label_prediction_pairs)
        > 0
    )
    assert label_prediction_pairs.count((0, 1)) <= 0.02 * len(label_prediction_pairs)

    flipped_label = F.when(held_out(3), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    queries.read(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, medium_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == result
