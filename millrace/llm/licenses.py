"""Identify the licences that documents declare. The scan uses Spark SQL functions only.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family or ``unknown``. A
prediction is confirmed if the paragraph also contains most of the n-grams in one of that family's templates.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.llm import license_texts
from millrace.llm.batches import stored, temp_column_name, expand_struct
from millrace.llm.learning import Adam, bounded_sample, softmax
from millrace.llm.license_texts import UNKNOWN
from millrace.llm.word_lists import STOP_WORDS
from millrace.operators.joins import join_lookup

MAX_EXAMPLES = 20_000
MAX_FEATURES = 20_000
MIN_PROBABILITY = 0.5
MIN_OVERLAP = 0.8

# A paragraph ends at a blank line or at a line break after a sentence; other line breaks are treated as wrapping.
_PARAGRAPH_END = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier over ``families``, the first of which is ``unknown``.

    ``weights`` has at most ``max_features`` rows and ``templates`` one per family, so both can be broadcast. Every
    feature contains at least one of ``words``.
    """

    families: list[str]
    intercepts: list[float]
    words: list[str]
    weights: DataFrame
    templates: DataFrame


def build_synthetic_paragraphs(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Build a DataFrame of labelled paragraphs generated from the built-in templates."""
    return _literal_dataframe(
        spark,
        license_texts.generate_labelled_paragraphs(count, seed),
        "family string, text string",
    )


def train_model(
    paragraphs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> LicenseModel:
    """Train the classifier on 80% of the sampled paragraphs; calibrate its temperature and unknown prior on the rest.

    Args:
        paragraphs: ``family`` and ``text`` columns. A null family means ``unknown``, and rows are deduplicated.
        templates: ``(family, text)`` pairs used to confirm predictions. Defaults to the built-in templates.
        max_examples: Maximum number of examples to collect to the driver.
        max_features: Maximum number of n-grams to use, most frequent first. Stop-word-only n-grams are excluded.
    """
    spark = paragraphs.sparkSession
    family = F.coalesce("family", F.lit(UNKNOWN)).alias("family")
    labelled_df = paragraphs.select(family, _tokenize(F.col("text")).alias("words"))
    rows = bounded_sample(
        labelled_df.select("family", _ngram_features(F.col("words")).alias("grams")),
        max_examples,
    )
    families = [UNKNOWN, *sorted({row.family for row in rows} - {UNKNOWN})]
    ngram_counts = Counter(
        ngram
        for row in rows
        for ngram in row.grams
        if not STOP_WORDS.issuperset(ngram.split())
    )
    feature_ids = {
        ngram: index
        for index, (ngram, _) in enumerate(ngram_counts.most_common(max_features))
    }
    if len(rows) < 5 or not feature_ids:
        raise ValueError("more labelled paragraphs are needed")

    examples = [
        [feature_ids[ngram] for ngram in row.grams if ngram in feature_ids]
        for row in rows
    ]
    targets = np.eye(len(families))[[families.index(row.family) for row in rows]]
    weights, intercepts = _fit(examples, targets, len(feature_ids))
    weights_df = _literal_dataframe(
        spark, zip(feature_ids, weights.tolist()), "gram string, weights array<double>"
    )
    weights_df = stored(weights_df, "license-weights")
    templates_df = _literal_dataframe(
        spark, templates or license_texts.templates(), "family string, template string"
    )
    ngrams_df = templates_df.withColumn(
        "gram", F.explode(_ngram_features(_tokenize(F.col("template"))))
    ).join(F.broadcast(weights_df), "gram")
    by_template_df = ngrams_df.groupBy("family", "template").agg(
        F.collect_set("gram").alias("grams")
    )
    by_family_df = by_template_df.groupBy("family").agg(
        F.collect_list(F.struct("template", "grams")).alias("templates")
    )
    words = sorted(
        {word for ngram in feature_ids for word in ngram.split()} - STOP_WORDS
    )
    return LicenseModel(
        families,
        intercepts.tolist(),
        words,
        weights_df,
        stored(by_family_df, "license-templates"),
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_overlap: float = MIN_OVERLAP,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with the licences detected in its paragraphs.

    ``notices`` lists the paragraphs (zero-indexed) whose predicted family reaches ``min_probability``, with their
    closest template and whether it confirms the prediction. ``licenses`` lists the confirmed families alphabetically.
    ``license`` is the one with the most notices, with ties broken by highest probability, then last in sort order.
    ``license_probability`` is its highest probability. If no family is confirmed, as for null or empty text, these
    two columns are ``unknown`` and null.

    Results are aggregated once per distinct text, and duplicate rows are preserved. Existing columns with the same
    names as the outputs are overwritten.
    """
    digest_column = temp_column_name()
    notices_column = temp_column_name()
    keyed_df = documents.withColumn(
        digest_column,
        F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256),
    )
    predictions_df = _classify(
        keyed_df.select(
            F.col(digest_column).alias("digest"), F.col(text_column).alias("text")
        ),
        model,
    )
    predictions_df = predictions_df.filter(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
    )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template.grams, "grams")) / F.size(
            template.grams
        )
        return F.struct(
            overlap.alias("overlap"),
            F.size(template.grams).alias("size"),
            template.template.alias("text"),
        )

    best_template = F.array_max(F.transform("templates", score_template))
    notice = F.struct(
        "paragraph",
        "probability",
        "family",
        best_template.text.alias("template"),
        best_template.overlap.alias("overlap"),
        F.coalesce(best_template.overlap >= min_overlap, F.lit(False)).alias(
            "confirmed"
        ),
    )
    # The size of the collected notice list is bounded by the number of lines in the text.
    by_digest = predictions_df.join(
        F.broadcast(model.templates), "family", "left"
    ).groupBy(F.col("digest").alias(digest_column))
    joined_df = join_lookup(
        keyed_df,
        by_digest.agg(F.sort_array(F.collect_list(notice)).alias(notices_column)),
        digest_column,
    )

    notices = F.coalesce(notices_column, F.array())
    confirmed_notices = F.filter(notices, lambda x: x.confirmed)
    families = F.array_sort(F.array_distinct(confirmed_notices.family))

    def score_family(family: Column) -> Column:
        probs = F.filter(confirmed_notices, lambda x: x.family == family).probability
        return F.struct(
            F.size(probs),
            F.array_max(probs).alias("probability"),
            family.alias("family"),
        )

    best_match = F.array_max(F.transform(families, score_family))
    summary = F.struct(
        F.coalesce(best_match.family, F.lit(UNKNOWN)).alias("license"),
        best_match.probability.alias("license_probability"),
        families.alias("licenses"),
        notices.alias("notices"),
    )
    return expand_struct(joined_df, summary).drop(digest_column, notices_column)


def _classify(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the matched ``grams``, predicted ``family`` and ``probability`` of each paragraph that has a feature."""
    paragraphs_df = texts.select(
        "digest",
        F.posexplode_outer(F.split("text", _PARAGRAPH_END)).alias("paragraph", "text"),
    )
    # Paragraphs without any vocabulary word have no features, so filter them out before building n-grams.
    vocabulary_sql = ", ".join(f"'{word}'" for word in model.words)
    tokenized_df = paragraphs_df.withColumn("words", _tokenize(F.col("text")))
    tokenized_df = tokenized_df.filter(
        f"exists(words, word -> word IN ({vocabulary_sql}))"
    )
    ngrams_df = tokenized_df.select(
        "digest", "paragraph", F.explode(_ngram_features(F.col("words"))).alias("gram")
    )

    # Duplicate texts share a group. Mean weight times distinct n-gram count gives the sum without double counting.
    mean_weights = [
        F.avg(F.col("weights")[index]) for index in range(len(model.families))
    ]
    grouped = ngrams_df.join(F.broadcast(model.weights), "gram").groupBy(
        "digest", "paragraph"
    )
    grouped = grouped.agg(
        F.collect_set("gram").alias("grams"), F.array(*mean_weights).alias("means")
    )
    logits = F.zip_with(
        "means",
        F.lit(model.intercepts),
        lambda mean, intercept: mean * F.size("grams") + intercept,
    )
    scored_df = grouped.withColumn("logits", logits).withColumn(
        "top", F.array_max("logits")
    )
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )
    family = F.element_at(
        F.lit(model.families), F.array_position("logits", F.col("top")).cast("int")
    )
    probability = F.round(1 / sum_exp, 6).alias("probability")
    return scored_df.select(
        "digest", "paragraph", "grams", family.alias("family"), probability
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("licenc"), F.lit("licens")
    )
    return F.array_remove(F.split(normalized, r"[^a-z0-9\x{C0}-\x{1FFF}]+"), "")


def _ngram_features(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_union(
        words,
        F.zip_with(
            words, next_words, lambda left, right: F.concat_ws(" ", left, right)
        ),
    )


def _literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan as a single literal."""
    schema = StructType.fromDDL(schema_ddl)
    literal = F.lit(json.dumps([dict(zip(schema.names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(literal, ArrayType(schema)))
    )


def _fit(
    examples: list[list[int]], targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts on examples given as feature id lists. The first 20% are held out for calibration."""
    example_ids = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    feature_ids = np.concatenate(examples).astype(np.int64)
    n_holdout = len(examples) // 5
    model = {
        "weights": np.zeros((targets.shape[1], n_features)),
        "intercepts": np.zeros(targets.shape[1]),
    }

    def compute_logits() -> np.ndarray:
        sums = [
            np.bincount(example_ids, weights[feature_ids], len(examples))
            for weights in model["weights"]
        ]
        return np.column_stack(sums) + model["intercepts"]

    optimizer = Adam(model)
    for learning_rate in np.linspace(0.3, 0.02, 80):
        errors = softmax(compute_logits()) - targets
        errors[:n_holdout] = 0
        gradients = np.array(
            [
                np.bincount(feature_ids, class_errors[example_ids], n_features)
                for class_errors in errors.T.copy()
            ]
        )
        optimizer.step(
            {
                "weights": gradients + 0.3 * model["weights"],
                "intercepts": errors.sum(axis=0),
            },
            learning_rate,
        )

    # Label smoothing keeps the temperature from going to zero when every held-out paragraph is classified correctly.
    holdout_logits = compute_logits()[:n_holdout]
    smoothed_targets = targets[:n_holdout] + 1 / (n_holdout * targets.shape[1])
    unknown_one_hot = np.eye(targets.shape[1])[0]

    def compute_loss(scale: float, shift: float) -> float:
        return -(
            smoothed_targets
            * np.log(softmax(scale * holdout_logits + shift * unknown_one_hot) + 1e-300)
        ).sum()

    scale, shift = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)),
        key=lambda params: compute_loss(*params),
    )
    return (
        scale * model["weights"].T,
        scale * model["intercepts"] + shift * unknown_one_hot,
    )
