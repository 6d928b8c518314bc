"""Language identification that combines evidence from the text with metadata about its source.

The posterior of a language is the product of four factors:

* the likelihood of the text (see ``language_model``);
* the likelihood of the language declared in the markup;
* the likelihood of the address's country-code top-level domain (TLD);
* a prior from the other documents on the same host. For hosts with few documents, it is smoothed
  hierarchically towards the rest of the domain, then the rest of the TLD, then the corpus.

The text likelihood dominates for long texts, while the metadata resolves short or ambiguous ones.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.frames import add_stage_boundary
from marginbook.llm.language_model import UNDETERMINED, LanguageModel
from marginbook.llm.rows import evaluate_once, unpack_row, pack_row
from marginbook.llm.tasks import map_text_column, materialize

# Likelihood ratios: a page declaring its true language versus a given wrong one, and the boost
# that a country-code TLD gives to that country's main language.
DECLARATION_ODDS = 20
SUFFIX_ODDS = 5
# Pseudo-count: the weight of each level's prior, in documents of the level below it.
PRIOR_DOCUMENTS = 5.0

# Country-code TLDs, keyed by main language.
COUNTRY_SUFFIXES = {
    "de": "de at",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:co|com|org|net|ac|gov|ne|or)(?=\.[a-z]{2}$))?\.[^.]+)$"
)
SUFFIX_PATTERN = r"\.([a-z]+)$"
LANG_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
    r"(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
)
MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"
)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the page's visible ``text`` and ``declared`` language."""
    declared = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in LANG_DECLARATION_PATTERNS
    ]
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", MARKUP_PATTERN, " "),
            "declared": F.coalesce(*declared),
        }
    ).drop("html")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    address: str | None = None,
    declared: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.8,
    keep_text: bool = True,
) -> DataFrame:
    """Add the most probable ``language``, its ``confidence`` and an ``accepted`` flag to every row.

    ``address`` names a column of URLs, hosts or source names, and ``declared`` names a column of
    language tags. A row is accepted if its language is in ``wanted`` (default: all model languages)
    and its confidence is at least ``min_confidence``. If ``keep_text`` is false, the ``text``
    column is dropped.

    Null texts and texts without letters are labelled ``und`` with confidence 0. Texts that fit no
    known language are also ``und``, and ``und`` is never accepted. Null or unknown language tags
    are ignored, and null addresses are grouped as one host. Ties resolve to ``und`` first, then
    alphabetically. Duplicate rows each count towards their host's prior, and long texts are not
    truncated. The output columns overwrite existing columns of the same name, and an empty input
    returns an empty DataFrame.
    """
    spark = docs.sparkSession
    labels = model.hypotheses
    broadcast_model = spark.sparkContext.broadcast(model)
    rows = docs.select(
        pack_row(),
        F.regexp_extract(_lower_or_empty(address), HOST_PATTERN, 1).alias("host"),
        F.regexp_extract(_lower_or_empty(declared), "[a-z]+", 0).alias("declared"),
    )
    text_scores = map_text_column(
        spark,
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        F.col("row.text"),
        "array<double>",
    )
    suffix = F.regexp_extract("host", SUFFIX_PATTERN, 1)
    metadata_scores = [
        (F.col("declared") == label).cast("double") * math.log(DECLARATION_ODDS)
        + suffix.isin(COUNTRY_SUFFIXES.get(label, "").split()).cast("double")
        * math.log(SUFFIX_ODDS)
        for label in labels
    ]
    log_likelihoods = F.zip_with(
        "of_text", F.array(*metadata_scores), lambda x, y: x + y
    )
    odds = F.transform("logs", lambda value: F.exp(value - F.array_max("logs")))
    scored = (
        rows.withColumn("of_text", text_scores)
        .withColumn(
            "row",
            F.col("row") if keep_text else F.col("row").withField("text", F.lit("")),
        )
        .withColumn("logs", evaluate_once(log_likelihoods))
        .withColumn("odds", evaluate_once(odds))
        .select("row", "host", _normalize(F.col("odds")).alias("votes"))
    )
    if not keep_text:
        # Materialize only without the text: full rows are cheaper to rescore than to store.
        scored = materialize(scored, "language-votes")

    prior = _leave_one_out_posterior(
        F.col("prior"), F.col("host_votes"), F.col("votes")
    )
    posteriors = scored.join(
        _host_priors(scored, len(labels)), "host", "left"
    ).withColumn(
        "odds",
        evaluate_once(
            F.zip_with("votes", prior, lambda vote, prior_prob: vote * prior_prob)
        ),
    )
    best_label = F.get(
        F.lit(list(labels)), F.array_position("odds", F.array_max("odds")) - 1
    )
    predictions = posteriors.select(
        "row",
        F.coalesce(best_label, F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(F.array_max(_normalize(F.col("odds"))), F.lit(0.0)).alias(
            "confidence"
        ),
    )
    allowed_languages = [
        label for label in model.languages if wanted is None or label in wanted
    ]
    result = unpack_row(
        predictions,
        language=F.col("language"),
        confidence=F.col("confidence"),
        accepted=F.col("language").isin(allowed_languages)
        & (F.col("confidence") >= min_confidence),
    )
    return result if keep_text else result.drop("text")


def _lower_or_empty(column: str | None) -> Column:
    return F.lit("") if column is None else F.lower(F.coalesce(column, F.lit("")))


def _normalize(values: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(values, lambda value: value / total)

    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + value, divide_by_total
    )


def _leave_one_out_posterior(
    prior: Column, group_votes: Column, member_votes: Column
) -> Column:
    """Update a prior with a group's votes, excluding those of the member being scored."""
    other_votes = F.zip_with(
        group_votes,
        member_votes,
        lambda group, member: F.greatest(group - member, F.lit(0)),
    )
    return _normalize(
        F.zip_with(
            other_votes,
            prior,
            lambda votes, prior_prob: votes + PRIOR_DOCUMENTS * prior_prob,
        )
    )


def _host_priors(scored: DataFrame, num_labels: int) -> DataFrame:
    """Return each host's total votes and its prior, estimated from all other hosts."""

    def sum_elementwise(column: str, alias: str) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(num_labels)]).alias(
            alias
        )

    domain = F.nullif(F.regexp_extract("host", DOMAIN_PATTERN, 1), F.lit(""))
    hosts = materialize(
        scored.where("votes IS NOT NULL")
        .groupBy("host")
        .agg(sum_elementwise("votes", "host_votes"))
        .withColumn("domain", F.coalesce(domain, "host"))
        .withColumn("suffix", F.regexp_extract("host", SUFFIX_PATTERN, 1)),
        "language-hosts",
    )
    corpus_votes = [
        votes or 0.0
        for votes in hosts.agg(sum_elementwise("host_votes", "votes")).first()[0]
    ]
    priors = hosts.withColumn("prior", F.lit([1 / num_labels] * num_labels))
    group_votes = F.lit(corpus_votes)
    for level in ("suffix", "domain", "host"):
        if level != "host":
            totals = hosts.groupBy(level).agg(
                sum_elementwise("host_votes", f"{level}_votes")
            )
            priors = priors.join(add_stage_boundary(totals), level)
        level_votes = F.col(f"{level}_votes")
        priors = priors.withColumn(
            "prior",
            evaluate_once(
                _leave_one_out_posterior(F.col("prior"), group_votes, level_votes)
            ),
        )
        group_votes = level_votes
    return materialize(priors.select("host", "host_votes", "prior"), "language-priors")
