"""Bayesian language identification from a text and its source metadata.

    posterior = text likelihood x likelihood of the declared language x prior of the host

Everything except the text model is estimated from the input rows, using grouped sums of their
text-only language probabilities. Priors are smoothed hierarchically: host towards domain, domain
towards top-level domain (TLD), and TLD towards the corpus. Each level excludes the one below it,
and the host excludes the row itself, so no text is counted twice. This also down-weights a declared
language that is wrong on many pages, such as a template default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from tablecraft.functions.columns import Expression, as_column
from tablecraft.llm.corpus import bind, document_key, row_struct
from tablecraft.llm.language_model import UNDETERMINED, TrigramModel
from tablecraft.operators.joins import lookup
from tablecraft.session import IntermediateTables, truncate_lineage

# Maps country-code TLDs to the predominant language of their sites.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

# Assumed accuracy of a declared language or country-code TLD before observing the data.
_PRIOR_HINT_WEIGHT = 0.8
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_CONTEXT_COLUMNS = ("host", "domain", "suffix", "declared")


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    key: Expression = "doc_id",
    text: Expression = "text",
    host: Expression = "NULL",
    declared: Expression = "NULL",
    smoothing: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Predict the language of each row.

    Returns ``key``, ``language``, ``confidence``, ``text_language``, ``host`` and ``declared``.

    ``text_language`` is the text-only prediction: ``und`` if the text matches none of the model's
    languages, and null if it has no letters (including null or empty text), in which case only the
    metadata determines ``language``. A null host or declared language contributes no evidence. Ties
    are broken by the model's language order. Duplicate rows are each counted and get the same
    result. ``smoothing`` is the weight of the parent's prior in a group's prior, as a pseudo-count
    of rows.
    """
    languages = model.languages
    with IntermediateTables() as intermediates:
        signals = intermediates.store(
            _extract_language_signals(df, model, key, text, host, declared)
        )
        soft_counts = array(
            *(F.sum(col("own")[index]) for index in range(len(languages)))
        )
        corpus_counts = [
            1 + (count or 0.0) for count in signals.agg(soft_counts).first()[0]
        ]
        corpus_prior = lit([count / sum(corpus_counts) for count in corpus_counts])

        context_counts = intermediates.store(
            signals.groupBy("context").agg(soft_counts.alias("own"))
        )
        contexts = context_counts.select("context", "context.*")
        for group_column in _CONTEXT_COLUMNS:
            group_counts = context_counts.groupBy(f"context.{group_column}").agg(
                soft_counts.alias(f"of_{group_column}")
            )
            contexts = lookup(contexts, group_counts, [group_column])

        text_probs = col("own")
        zeros = lit([0.0] * len(languages))
        host_counts = coalesce("of_host", text_probs)
        domain_counts = coalesce("of_domain", host_counts)
        suffix_counts = coalesce("of_suffix", domain_counts)
        suffix_map = create_map(
            *(lit(item) for pair in suffix_languages.items() for item in pair)
        )
        suffix_language = try_element_at(
            suffix_map.cast("map<string,string>"), col("suffix")
        )
        prior = _biased_prior(corpus_prior, suffix_language, languages)
        for level_counts, child_counts in [
            (suffix_counts, domain_counts),
            (domain_counts, host_counts),
            (host_counts, text_probs),
        ]:
            prior = _dirichlet_smooth(level_counts, child_counts, prior, smoothing)
        declared_prior = _biased_prior(corpus_prior, col("declared"), languages)
        probs_given_declared = _dirichlet_smooth(
            coalesce("of_declared", zeros), text_probs, declared_prior, smoothing
        )

        # P(declared | language) is proportional to P(language | declared) / P(language).
        declared_likelihood = zip_with(
            probs_given_declared,
            corpus_prior,
            lambda conditional, marginal: conditional / marginal,
        )
        context_log_scores = zip_with(
            prior, declared_likelihood, lambda prob, likelihood: log(prob * likelihood)
        )
        posterior = _softmax(
            zip_with("likelihoods", context_log_scores, lambda a, b: a + b)
        )
        return truncate_lineage(
            lookup(signals, contexts, ["context"])
            .withColumn("posterior", posterior)
            .select(
                "key",
                _most_likely_language(col("posterior"), languages).alias("language"),
                F.round(array_max("posterior"), 6).alias("confidence"),
                when(
                    text_probs != zeros, _most_likely_language(text_probs, languages)
                ).alias("text_language"),
                "host",
                "declared",
            )
        )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    allowed_languages: Sequence[str] | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Keep rows predicted to be in ``allowed_languages`` (by default, any the model knows).

    ``min_confidence`` also drops texts that are too short to distinguish between languages. A
    document's ``source`` is used as its host. Texts without letters, including null and empty
    ones, have no language and are dropped. Duplicate rows are kept or dropped together. A model
    fitted without labels cannot reject any other text, so by default all remaining rows are kept.
    """
    if allowed_languages is None and model.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    join_key = struct(document_key(), "source").alias("key")
    languages = list(
        model.languages[:-1] if allowed_languages is None else allowed_languages
    )
    is_accepted = (
        col("text_language").isNotNull()
        & col("language").isin(languages)
        & (col("confidence") >= min_confidence)
    )
    predictions = identify_languages(docs, model, key=join_key, host="source")
    rejected_keys = truncate_lineage(
        predictions.filter(~is_accepted).select("key").distinct()
    )
    keyed_docs = docs.select(join_key, row_struct(docs))
    return lookup(keyed_docs, rejected_keys, ["key"], "left_anti").select("row.*")


def _extract_language_signals(
    df: DataFrame,
    model: TrigramModel,
    key: Expression,
    text: Expression,
    host: Expression,
    declared: Expression,
) -> DataFrame:
    """Return each row's log ``likelihoods``, text-only probabilities (``own``) and ``context``."""

    def extract_field(value: Expression, pattern: str) -> Column:
        normalised = lower(trim(as_column(value).cast("string")))
        return nullif(regexp_extract(normalised, pattern, 0), lit(""))

    context = struct(
        extract_field(host, ".+").alias("host"),
        extract_field(host, _DOMAIN_PATTERN).alias("domain"),
        extract_field(host, r"(?<=\.)[^.]+$").alias("suffix"),
        extract_field(declared, "^[a-z]+").alias("declared"),
    )
    log_likelihoods = col("likelihoods")
    has_letters = exists(log_likelihoods, lambda x: x != 0)
    return df.select(
        as_column(key).alias("key"),
        context.alias("context"),
        model.log_likelihoods(df.sparkSession, as_column(text)).alias("likelihoods"),
    ).withColumn(
        "own", when(has_letters, _softmax(log_likelihoods)).otherwise(log_likelihoods)
    )


def _biased_prior(
    corpus_prior: Column, language_hint: Column, languages: Sequence[str]
) -> Column:
    """Bias the corpus prior towards ``language_hint`` if it is one of the model's languages."""
    hint_odds = _PRIOR_HINT_WEIGHT / (1 - _PRIOR_HINT_WEIGHT)
    return _normalise(
        zip_with(
            corpus_prior,
            lit(list(languages)),
            lambda prob, language: prob
            + when(language == language_hint, hint_odds).otherwise(0.0),
        )
    )


def _dirichlet_smooth(
    group_counts: Column, excluded_counts: Column, parent_prior: Column, strength: float
) -> Column:
    """Return the Dirichlet posterior mean for ``group_counts`` minus ``excluded_counts``."""
    remaining_counts = zip_with(
        group_counts,
        excluded_counts,
        lambda count, excluded: greatest(count - excluded, lit(0.0)),
    )
    return _normalise(
        zip_with(
            remaining_counts, parent_prior, lambda count, prob: count + strength * prob
        )
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda bound_total: transform(values, lambda x: x / bound_total)
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalise(bind(logits, exponentiate))


def _most_likely_language(probs: Column, languages: Sequence[str]) -> Column:
    max_position = array_position(probs, array_max(probs)).cast("int")
    return element_at(lit(list(languages)), max_position)
