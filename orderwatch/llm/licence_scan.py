"""Detect licence notices with one logistic regression per family over each paragraph's unigrams and bigrams.

The model is small enough to embed in the query plan as literals, so a scan is one projection of built-in functions.
"""

from __future__ import annotations

import itertools
import json
import random
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import licence_texts
from orderwatch.llm.fitting import SparseMatrix, bounded_sample, fit_logistic
from orderwatch.llm.licence_texts import FAMILIES, LicenceFamily
from orderwatch.llm.texts import evaluate_once, sanitize_text

UNKNOWN = "unknown"
# A newline ends a paragraph unless the line looks hard-wrapped: 50 to 120 characters, ending mid-sentence.
PARAGRAPH_BREAK = r"\n(?<!(?:^|\n)[^\n]{49,119}[^\s.!?]\r?\n)"

# Stop words are features only in a bigram with a non-stop word, so most paragraphs have no features at all.
_STOP_WORDS = frozenset(
    "a an and any are as at be by for from in is it of on or that the this to was with".split()
)
_TABLE_BUCKETS = 512
_SENTENCE_BREAK = r"(?<=[.!?])\s+(?!\d)"
# A name with fewer n-grams (up to three words) is ambiguous unless its sentence grants a licence.
_MIN_DISTINCTIVE_NGRAMS = 7


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier. ``bias``, each n-gram's ``weights`` and ``templates`` have one entry per family.

    Each template is a mapping with its ``grams`` and its ``kind``: ``passage``, ``name`` (a short one) or ``fallback``.
    A paragraph with no likely family is ``UNKNOWN``: it has no notice, or one that the model wasn't trained on.
    """

    families: Sequence[str]
    bias: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[Sequence[Mapping[str, object]]]


class _TrainingExample(NamedTuple):
    """A text, the families it grants, and an optional ``wording`` that groups examples for the holdout split."""

    text: str
    families: tuple[str, ...]
    wording: str | None = None


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_background: int = 4000,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> LicenceModel:
    """Train on variations of each family's wording, with other sentences and ``docs`` as ``UNKNOWN`` examples.

    One paragraph is sampled from each of at most ``max_background`` documents, and dropped if it mentions licences
    or rights. These negatives show the model which of its words are common in this corpus. An empty corpus adds none.
    """
    spark, examples = docs.sparkSession, [
        *_generate_citation_examples(families),
        *_generate_passage_examples(families),
    ]
    ngrams = _collect_ngrams(spark, [example.text for example in examples])
    labelled_ngrams = (
        ngram
        for example, example_ngrams in zip(examples, ngrams)
        if example.families
        for ngram in example_ngrams
    )
    vocabulary = sorted(
        {
            ngram
            for ngram in labelled_ngrams
            if not _STOP_WORDS.issuperset(ngram.split())
        }
    )
    background = _sample_background_ngrams(
        docs, vocabulary, max_background, paragraph_break
    )
    examples += [
        _TrainingExample("", (), f"paragraph {index}")
        for index in range(len(background))
    ]

    labels = np.array(
        [[name in example.families for name in families] for example in examples],
        np.int64,
    )
    holdout_wordings = set(
        sorted({example.wording for example in examples} - {None})[1::4]
    )
    holdout_mask = np.array(
        [example.wording in holdout_wordings for example in examples]
    )
    *ngram_weights, bias = (
        _fit_calibrated([*ngrams, *background], labels, holdout_mask, vocabulary)
        .T.round(4)
        .tolist()
    )
    return LicenceModel(
        list(families),
        bias,
        dict(zip(vocabulary, ngram_weights)),
        _build_templates(spark, families),
    )


def _generate_citation_examples(
    families: Mapping[str, LicenceFamily],
) -> Iterator[_TrainingExample]:
    """Yield each licence name in every citation and multi-licence template, plus negative examples for short names."""
    rng = random.Random(0)
    titles = [
        (title, name) for name, family in families.items() for title in family.names
    ]
    for title, name in [
        *titles,
        *((title, UNKNOWN) for title in licence_texts.OTHER_LICENCES),
    ]:
        for citation in licence_texts.CITATION_TEMPLATES:
            prefix = (
                rng.choice(licence_texts.COPYRIGHT_PREFIXES) if name != UNKNOWN else ""
            )
            yield _TrainingExample(prefix + citation.format(title), (name,), citation)
        for template in licence_texts.MULTI_LICENCE_TEMPLATES:
            other_title, other_name = rng.choice(titles)
            yield _TrainingExample(
                template.format(title, other_title), (name, other_name), template
            )
        if title.isalnum():
            yield from (
                _TrainingExample(mention.format(title), (), mention)
                for mention in licence_texts.NEGATIVE_MENTION_TEMPLATES
            )


def _generate_passage_examples(
    families: Mapping[str, LicenceFamily],
) -> Iterator[_TrainingExample]:
    """Yield passages augmented with copyright prefixes, truncation and word dropout to resemble real notices."""
    rng = random.Random(0)
    for name, family in {
        UNKNOWN: LicenceFamily((), licence_texts.NEGATIVE_EXAMPLES),
        **families,
    }.items():
        prefixes = licence_texts.COPYRIGHT_PREFIXES[: 2 if name == UNKNOWN else None]
        for passage, prefix in itertools.product(
            (*family.passages, *family.fallbacks), prefixes
        ):
            words = passage.split()
            yield _TrainingExample(prefix + passage, (name,))
            for _ in range(4):
                dropped_indices = rng.sample(range(len(words)), len(words) // 6)
                remaining_words = [
                    word
                    for index, word in enumerate(words)
                    if index not in dropped_indices
                ]
                start = rng.randint(0, len(words) // 6)
                yield _TrainingExample(
                    prefix + " ".join(remaining_words[start:]), (name,)
                )


def _build_templates(
    spark: SparkSession, families: Mapping[str, LicenceFamily]
) -> list[list[dict[str, object]]]:
    texts = [text for family in families.values() for text in itertools.chain(*family)]
    ngrams_by_text = dict(zip(texts, _collect_ngrams(spark, texts)))

    def build_template(text: str, family: LicenceFamily) -> dict[str, object]:
        is_short_name = (
            text in family.names and len(ngrams_by_text[text]) < _MIN_DISTINCTIVE_NGRAMS
        )
        kind = (
            "name"
            if is_short_name
            else "fallback" if text in family.fallbacks else "passage"
        )
        return {"grams": ngrams_by_text[text], "kind": kind}

    return [
        [build_template(text, family) for text in itertools.chain(*family)]
        for family in families.values()
    ]


def _collect_ngrams(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    words = F.transform(_nested_literal(texts, "array<string>"), _words)
    return spark.range(0, 1, 1, 1).select(F.transform(words, _ngrams)).first()[0]


def _sample_background_ngrams(
    docs: DataFrame, vocabulary: Sequence[str], max_rows: int, paragraph_break: str
) -> list[list[str]]:
    paragraphs = docs.select(
        "doc_id", F.split(sanitize_text(), paragraph_break).alias("all")
    )
    sampled_paragraph = F.get("all", F.pmod(F.hash("doc_id"), F.size("all")))
    sample_df = bounded_sample(
        paragraphs.select("doc_id", sampled_paragraph.alias("paragraph")), max_rows
    )
    background_df = sample_df.filter(
        ~F.col("paragraph").rlike(
            r"(?i)licen[cs]|copyright|rights|permi[st]|public domain|\bcc\b"
        )
    )
    known_ngrams = F.filter(
        _ngrams(F.col("words")), lambda ngram: ngram.isin(vocabulary)
    )
    return sorted(
        row[0]
        for row in background_df.select(_words(F.col("paragraph")).alias("words"))
        .select(known_ngrams)
        .collect()
    )


def _fit_calibrated(
    examples: list[list[str]],
    labels: np.ndarray,
    holdout_mask: np.ndarray,
    vocabulary: list[str],
) -> np.ndarray:
    """Fit without the holdout set, grid-search a logit scale and an ``UNKNOWN`` offset on it, and refit on all data."""
    feature_index = {ngram: column for column, ngram in enumerate(vocabulary)}

    def build_feature_matrix(mask: np.ndarray) -> SparseMatrix:
        rows = enumerate(itertools.compress(examples, mask))
        row, column = np.array(
            [
                (row, feature_index[ngram])
                for row, ngrams in rows
                for ngram in ngrams
                if ngram in feature_index
            ]
        ).T
        return SparseMatrix(
            row, column, np.ones(len(row)), (mask.sum(), len(vocabulary))
        )

    def fit(mask: np.ndarray) -> np.ndarray:
        features = build_feature_matrix(mask)
        return np.vstack(
            [
                fit_logistic(features, family_labels, 2, penalty=0.1, steps=50)
                for family_labels in labels[mask].T
            ]
        )

    logits = build_feature_matrix(holdout_mask).logits(fit(~holdout_mask))[:, 1:]
    signs = 2 * labels[holdout_mask] - 1

    def log_loss(calibration: tuple[float, float]) -> float:
        scale, offset = calibration
        return np.logaddexp(0, -signs * (scale * logits - offset)).mean()

    scale, offset = min(
        itertools.product(np.arange(0.5, 2.1, 0.25), np.arange(-3, 3.1, 0.5)),
        key=log_loss,
    )
    weights = scale * fit(np.ones(len(labels), bool))
    weights[:, -1] -= offset
    return weights


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_match: float = 0.7,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add ``notices``, one per paragraph and predicted family, and ``licences``, the confirmed families.

    A notice has a 0-based ``paragraph``, a ``family`` and a ``probability``. Its ``match`` is the largest fraction of
    a template's n-grams found in the paragraph, and it is ``confirmed`` at ``min_match`` or above. A short name counts
    only in a sentence that grants a licence, and negated clauses are ignored. "All rights reserved" isn't
    confirmed if its paragraph grants another licence, or if it ends a copyright line and the next paragraph does.

    ``licences`` is sorted and deduplicated. Both arrays are empty for text without notices, including null or empty
    text. Families are classified independently, so equally likely ones all appear, in the model's order.
    ``paragraph_break`` is a Java regex; the default keeps hard-wrapped sentences together.
    """
    unigrams = [ngram for ngram in model.weights if " " not in ngram]
    templates = _nested_literal(
        model.templates, "array<array<struct<grams: array<string>, kind: string>>>"
    )

    def has_features(paragraph: Column) -> Column:
        """Prefilter on unigrams: every feature contains one, and the bias alone predicts ``UNKNOWN``."""
        return F.exists(_words(paragraph["text"]), lambda word: word.isin(unigrams))

    def predict_families(paragraph: Column) -> Column:
        def to_prediction(logit: Column, family_index: Column) -> Column:
            return F.struct(
                family_index.alias("family"),
                (1 / (1 + F.exp(-logit))).alias("probability"),
            )

        predictions = F.transform(
            _compute_logits(paragraph["grams"], model), to_prediction
        )
        return F.filter(
            predictions, lambda prediction: prediction["probability"] >= min_probability
        )

    def extract_grant_ngrams(paragraph: Column) -> Column:
        sentences = F.filter(
            F.split(paragraph["text"], _SENTENCE_BREAK),
            lambda text: text.rlike(licence_texts.GRANT_PATTERN),
        )
        return F.flatten(F.transform(F.transform(sentences, _words), _ngrams))

    def match_templates(paragraph: Column, prediction: Column) -> Column:
        def compute_overlap(template: Column) -> Column:
            ngrams = F.when(
                template["kind"] == "name", paragraph["granting"]
            ).otherwise(paragraph["grams"])
            return F.size(F.array_intersect(template["grams"], ngrams)) / F.size(
                template["grams"]
            )

        family_templates = F.get(templates, prediction["family"])
        has_non_fallback_match = F.exists(
            family_templates,
            lambda template: (template["kind"] != "fallback")
            & (compute_overlap(template) >= min_match),
        )
        return F.struct(
            paragraph["number"].alias("paragraph"),
            F.get(F.lit(list(model.families)), prediction["family"]).alias("family"),
            prediction["probability"].alias("probability"),
            F.array_max(F.transform(family_templates, compute_overlap)).alias("match"),
            has_non_fallback_match.alias("firm"),
            paragraph["text"]
            .rlike(r"(?i)copyright|©|\(c\)")
            .cast("int")
            .alias("reach"),
        )

    def build_notices(paragraph: Column) -> Column:
        return F.transform(
            paragraph["likely"],
            lambda prediction: match_templates(paragraph, prediction),
        )

    candidates = F.split(sanitize_text(), paragraph_break)
    candidates = F.transform(
        candidates,
        lambda text, index: F.struct(index.alias("number"), text.alias("text")),
    )
    candidates = F.filter(candidates, has_features)
    candidates = _with_field(
        candidates,
        "text",
        lambda paragraph: F.regexp_replace(
            paragraph["text"], licence_texts.NEGATION_PATTERN, ""
        ),
    )
    candidates = _with_field(
        candidates, "grams", lambda paragraph: _words(paragraph["text"])
    )
    candidates = _with_field(
        candidates, "grams", lambda paragraph: _ngrams(paragraph["grams"])
    )
    candidates = F.filter(
        _with_field(candidates, "likely", predict_families),
        lambda paragraph: F.size(paragraph["likely"]) > 0,
    )
    candidates = F.flatten(
        F.transform(
            _with_field(candidates, "granting", extract_grant_ngrams), build_notices
        )
    )
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    scanned_df = docs.withColumn("notices", evaluate_once(candidates))
    scanned_df = scanned_df.withColumn(
        "notices", _with_confirmation(F.col("notices"), min_match)
    )
    return scanned_df.withColumn(
        "licences", F.array_sort(F.array_distinct(confirmed_families))
    )


def _with_confirmation(notices: Column, min_match: float) -> Column:
    """Confirm each ``firm`` notice, and each fallback match unless a firm one follows within ``reach`` paragraphs."""

    def confirm(notice: Column) -> Column:
        def overrides(other: Column) -> Column:
            return other["firm"] & (other["paragraph"] - notice["paragraph"]).between(
                0, notice["reach"]
            )

        is_confirmed = notice["firm"] | (notice["match"] >= min_match) & ~F.exists(
            notices, overrides
        )
        return notice.withField("confirmed", is_confirmed).dropFields("firm", "reach")

    return F.transform(notices, confirm)


def _with_field(
    structs: Column, name: str, value_fn: Callable[[Column], Column]
) -> Column:
    return F.transform(structs, lambda struct: struct.withField(name, value_fn(struct)))


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    return F.array_distinct(F.concat(words, F.array_compact(bigrams)))


def _compute_logits(ngrams: Column, model: LicenceModel) -> Column:
    """Sum the bias and n-gram weights. Spark map lookups are linear scans, so weights are bucketed by CRC32."""
    buckets: list[dict[str, Sequence[float]]] = [{} for _ in range(_TABLE_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _TABLE_BUCKETS][ngram] = weights
    lookup_table = _nested_literal(buckets, "array<map<string, array<double>>>")

    def look_up_weights(ngram: Column) -> Column:
        return F.try_element_at(
            F.get(
                lookup_table,
                (F.crc32(ngram.cast("binary")) % _TABLE_BUCKETS).cast("int"),
            ),
            ngram,
        )

    def add_weights(logits: Column, weights: Column) -> Column:
        return F.zip_with(logits, weights, lambda acc, weight: acc + weight)

    return F.aggregate(
        F.array_compact(F.transform(ngrams, look_up_weights)),
        _nested_literal(model.bias, "array<double>"),
        add_weights,
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
