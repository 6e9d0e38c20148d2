"""Score text toxicity with a weighted lexicon that can be extended and calibrated on labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.fitting import SparseMatrix, bounded_sample, fit_logistic
from orderwatch.llm.folding import normalize_words, without_accents
from orderwatch.llm.near_dedup import find_near_duplicate_groups
from orderwatch.llm.texts import CachedBroadcast, limit_arrow_batch_size, sanitize_text
from orderwatch.storage.scratch import ScratchDir

# Common abusive English terms by weight, and harmless phrases that contain them. A trailing * matches any suffix.
_ABUSIVE_TERMS_BY_WEIGHT = {
    4.0: "asshole*, bastard*, bitch*, dickhead*, fuck*, go to hell, kill yourself, motherfuck*, piece of shit",
    3.0: "cretin*, dumbass*, idiot*, imbecile*, jackass*, moron*, scum, scumbag*, shut up",
    1.5: "disgusting, dumb, fool, garbage, hate you, jerk, loser, losers, pathetic, shit, stupid, ugly, worthless",
}
_ALLOWLISTED_PHRASES = "april fool, dumb luck, dumb terminal, garbage collect*, idiot proof, jerk chicken, knee jerk, pond scum"

_STEM_LENGTHS = (3, 4, 5, 6, 7)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``idiot*``). Matches inside one of the ``exceptions`` are ignored.

    Extra accents in the text don't prevent a match, but a term's own accents are required because they
    distinguish words.

    A text's log-odds of being toxic are ``bias`` plus the weights of its matches. Weights apply unscaled to a
    text of 75 words and decay with the square root of the text length.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -5.0


BASIC_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _ABUSIVE_TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    tuple(_ALLOWLISTED_PHRASES.split(", ")),
)


class _TermMatcher:
    """Aho-Corasick matcher that finds all terms and exceptions in one pass over normalised text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._terms = [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, term in self._terms:
            unaccented = without_accents(pattern := _term_to_pattern(term))
            automaton.add_word(
                unaccented, [*automaton.get(unaccented, []), (term_id, pattern)]
            )
        automaton.make_automaton()
        return automaton

    def densities(self, text: str) -> dict[int, float]:
        """Return the length-normalised match count of each matched term, keyed by term index."""
        words = normalize_words(text)
        unaccented = without_accents(normalized := f" {' '.join(words)} ")
        matches = [
            (term_id, end, len(pattern))
            for end, entries in (
                self._automaton.iter(unaccented) if len(self._automaton) else ()
            )
            for term_id, pattern in entries
            if all(
                char in (unaccented[pos], normalized[pos])
                for pos, char in enumerate(pattern, end + 1 - len(pattern))
            )
        ]
        allowlisted_positions = {
            end - offset
            for term_id, end, length in matches
            if term_id is None
            for offset in range(length)
        }
        counts = Counter(
            term_id
            for term_id, end, length in matches
            if term_id is not None
            and not allowlisted_positions.issuperset(range(end - length + 1, end))
        )
        return {
            term_id: count * math.sqrt(100 / (len(words) + 25))
            for term_id, count in counts.items()
        }


def _term_to_pattern(term: str) -> str:
    """Pad a term with spaces to anchor it at word boundaries. Stems are anchored at the start only."""
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


def add_toxicity_score(
    docs: DataFrame, lexicon: Lexicon = BASIC_LEXICON, output_col: str = "toxicity"
) -> DataFrame:
    """Add a column with each text's probability of being toxic, without a shuffle.

    The score depends only on the text. Null and empty texts score the same as any text with no matches.
    """
    weights = list(lexicon.weights.values())
    broadcast_matcher = CachedBroadcast(docs.sparkSession, _TermMatcher(lexicon))

    @F.arrow_udf("double")
    def sum_term_weights(texts: pa.Array) -> pa.Array:
        matches = (
            broadcast_matcher.value.densities(text.as_py()).items() for text in texts
        )
        return pa.array(
            [
                sum(weights[term_id] * density for term_id, density in terms)
                for terms in matches
            ],
            pa.float64(),
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, 1 / (1 + F.exp(-lexicon.bias - sum_term_weights(sanitize_text())))
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = BASIC_LEXICON,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that indicate toxicity, then fit all weights and the bias.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. At most ``max_examples`` labels are sampled, by a hash
    of the id. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The weights in
    ``base_lexicon`` are lower bounds, and it is returned unchanged unless both classes have examples.

    Exact and near duplicates with the same label count as one document, so duplicated texts are not overweighted.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")),
        max_examples,
    )
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")

    @F.arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_words(text.as_py())) for text in texts], pa.string()
        )

    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.keep(labelled.withColumn("text", normalize_texts("text")))
        examples = examples.join(
            F.broadcast(scratch.keep(_find_duplicates(examples))), "doc_id", "left"
        )
        existing_patterns = set(map(_term_to_pattern, base_lexicon.weights))
        new_terms = [
            term
            for term in _select_discriminative_terms(examples, scratch)
            if _term_to_pattern(term) not in existing_patterns
        ]
        return _fit_weights(
            examples,
            replace(
                base_lexicon,
                weights={**base_lexicon.weights, **dict.fromkeys(new_terms, 0.0)},
            ),
        )


def _find_duplicates(examples: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that has an exact or near duplicate, with its group's smallest id as ``original``."""
    groups = find_near_duplicate_groups(examples).select(
        "doc_id", F.col("component_id").alias("original")
    )
    duplicate_groups = groups.groupBy("original").count().filter("count > 1")
    return groups.join(F.broadcast(duplicate_groups), "original", "semi").distinct()


def _select_discriminative_terms(examples: DataFrame, scratch: ScratchDir) -> list[str]:
    """Return the terms at least ten times as frequent in toxic texts as in others, ranked by G-test statistic."""
    words = examples.select(
        "original",
        "toxic",
        F.explode_outer(F.array_distinct(F.split("text", " "))).alias("word"),
    )
    words = words.filter("original IS NULL").union(
        words.filter("original IS NOT NULL").distinct()
    )
    counts = scratch.keep(
        words.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("all")
        )
    )
    toxic_total, total = counts.agg(F.sum("toxic"), F.sum("all")).first()
    if not toxic_total or toxic_total == total:
        return []
    toxic_share = toxic_total / total

    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = counts.select(
        F.explode(F.array("word", *stems)).alias("term"), "toxic", "all"
    ).filter("term != ''")
    sums = [F.sum(name).alias(name) for name in ("toxic", "all")]
    terms = terms.groupBy("term").agg(
        F.count_if(F.col("toxic") > 0).alias("words"), *sums
    )
    # Require several distinct words per stem, so that one toxic word doesn't flag every word with its prefix.
    terms = terms.filter((F.col("words") >= 3) | ~F.col("term").endswith("*"))
    toxic_count = F.col("toxic")
    clean_count = F.col("all") - F.col("toxic")

    def g_test_component(observed: Column, expected_share: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (F.col("all") * expected_share))
        )

    g_statistic = g_test_component(toxic_count, toxic_share) + g_test_component(
        clean_count, 1 - toxic_share
    )
    selected = terms.filter(
        (toxic_count >= 3)
        & (g_statistic >= 15)
        & (toxic_count / toxic_share >= 10 * clean_count / (1 - toxic_share))
    )
    return [row.term for row in selected.orderBy(g_statistic.desc(), "term").collect()]


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the lexicon by logistic regression, which down-weights terms that merely co-occur with toxic ones."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _TermMatcher(lexicon)
        for batch in batches:
            batch_matches = [matcher.densities(text.as_py()) for text in batch["text"]]
            terms = pa.array(
                [list(matches) for matches in batch_matches], pa.list_(pa.int32())
            )
            densities = pa.array(
                [list(matches.values()) for matches in batch_matches],
                pa.list_(pa.float32()),
            )
            yield batch.drop_columns("text").append_column(
                "terms", terms
            ).append_column("densities", densities)

    texts = examples.select(
        "doc_id", F.coalesce("original", "doc_id").alias("original"), "toxic", "text"
    )
    schema = "doc_id long, original long, toxic int, terms array<int>, densities array<float>"
    example = F.struct("original", "toxic", "terms", "densities")
    deduplicated = (
        texts.mapInArrow(extract_features, schema)
        .groupBy("doc_id")
        .agg(F.max(example).alias("example"))
    )
    table = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    labels = table["toxic"].to_numpy()
    if len(set(labels)) < 2:
        return lexicon
    terms = table["terms"].combine_chunks()
    densities = table["densities"].combine_chunks()
    coo_arrays = (
        column.to_numpy()
        for column in (
            terms.value_parent_indices(),
            terms.flatten(),
            densities.flatten(),
        )
    )
    lower_bounds = np.array([*lexicon.weights.values(), lexicon.bias])
    matrix = SparseMatrix(*coo_arrays, shape=(len(table), len(lexicon.weights)))
    group_keys = np.column_stack([table["original"].to_numpy(), labels])
    _, group_ids, group_sizes = np.unique(
        group_keys, axis=0, return_inverse=True, return_counts=True
    )
    coefficients = fit_logistic(
        matrix,
        labels,
        classes=2,
        penalty=0.02,
        least=lower_bounds,
        importance=1 / group_sizes[group_ids.ravel()],
    )
    *weights, bias = coefficients[0].tolist()
    return Lexicon(
        {term: weight for term, weight in zip(lexicon.weights, weights) if weight},
        lexicon.exceptions,
        bias,
    )
