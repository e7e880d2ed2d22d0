"""Predict the account for a supplier invoice line from historical postings.

A line's features are its supplier and the unigrams and bigrams of its text. Each feature votes for
the accounts it co-occurred with, weighted by the cube of their relative frequency, so one strongly
predictive feature outweighs many weak ones. Training only counts co-occurrences, so it scales like
any other aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, alias_expressions, when
from tallyhouse.model import Source, open_model
from tallyhouse.model.measures import RESULT_ACCOUNTS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.scopes import Scope, below, known
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.store import publish_table

# Each line yields two phrases: its normalised text and a supplier token. Digits are stripped from
# the text because case and invoice numbers do not generalise to new lines.
_PHRASE_EXPRS = {
    "wording": r"trim(regexp_replace(lower(coalesce(voucher_text, '')), r'\P{L}+', ' '))",
    "supplier": "concat_ws('', '#', supplier_sk)",
}
# Added to every training line. Its top account is the fallback when all other features are unseen.
_PRIOR_FEATURE = literal("#any")
# Votes are scaled to integers so that sums, and therefore ties, do not depend on row order.
_VOTE_SCALE = 10**9


def _extract_ngrams(phrases_df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct unigram and bigram of its ``phrase``."""
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (one, two) -> concat_ws(' ', one, two))"
    return phrases_df.selectExpr("*", "split(phrase, ' ') AS words").selectExpr(
        "* EXCEPT (words)", f"explode(array_union(words, {bigrams_expr})) AS clue"
    )


def train_vote_model(lines_df: DataFrame) -> DataFrame:
    """Compute a ``vote`` weight for each observed pair of feature (``clue``) and ``account_sk``."""
    phrases_sql = ", ".join([*_PHRASE_EXPRS.values(), _PRIOR_FEATURE])
    phrases_df = lines_df.selectExpr(
        f"explode(array({phrases_sql})) AS phrase", "account_sk"
    )
    counts_df = (
        _extract_ngrams(phrases_df.groupBy("phrase", "account_sk").count())
        .groupBy("clue", "account_sk")
        .agg(F.sum("count").alias("count"))
    )
    # Smooth the denominator by one so that a feature seen only once does not get full confidence.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("clue")) + 1)
    return counts_df.select(
        "clue", "account_sk", F.ceil(F.pow(share, 3) * _VOTE_SCALE).alias("vote")
    )


def _tallies(phrases_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Return each phrase's ``votes`` by account, the ``best`` entry and its margin (``lead``)."""
    runner_up_expr = "coalesce(get(sort_array(map_values(votes), false), 1), 0)"
    return (
        lookup_join(_extract_ngrams(phrases_df), votes_df, ["clue"], "inner")
        .groupBy("phrase", "account_sk")
        .agg(F.sum("vote").alias("vote"))
        # Each phrase now has at most one row per account, which bounds the collected list.
        .groupBy("phrase")
        .agg(
            F.expr("map_from_entries(collect_list(struct(account_sk, vote))) AS votes"),
            F.expr("max(struct(vote, account_sk)) AS best"),
        )
        .selectExpr("*", f"best.vote - {runner_up_expr} AS lead")
    )


def _predict_top_accounts(line_phrases_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Return the highest-scoring account for each distinct pair of text and supplier."""
    phrases_df = line_phrases_df.select(
        F.explode(F.array(*_PHRASE_EXPRS)).alias("phrase")
    ).distinct()
    phrase_scores_df = materialise(_tallies(phrases_df, votes_df), "phrase-tallies")
    scored_df = line_phrases_df.distinct()
    for phrase_col in _PHRASE_EXPRS:
        lookup_df = phrase_scores_df.toDF(
            phrase_col,
            f"{phrase_col}_votes",
            f"{phrase_col}_best",
            f"{phrase_col}_lead",
        )
        scored_df = lookup_join(
            scored_df, lookup_df, [phrase_col], census=line_phrases_df
        )
    # The text's top account can only be outscored by an account with supplier votes, and only if
    # the supplier's highest vote is at least the text's margin.
    candidate_expr = when(
        "coalesce(wording_lead, 0) <= supplier_best.vote",
        """array_max(transform(map_entries(supplier_votes), each -> struct(
            each.value + coalesce(wording_votes[each.key], 0) AS vote, each.key AS account_sk)))""",
    )
    prediction_expr = f"greatest(wording_best, {candidate_expr}).account_sk AS winner"
    return scored_df.selectExpr(*_PHRASE_EXPRS, prediction_expr)


def suggest_accounts(lines_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Add ``suggested_account_sk``, scoring each distinct pair of text and supplier only once."""
    line_phrases_df = materialise(
        lines_df.selectExpr("*", *alias_expressions(_PHRASE_EXPRS)), "described-lines"
    )
    predictions_df = _predict_top_accounts(
        line_phrases_df.select(*_PHRASE_EXPRS), votes_df
    )
    fallback_df = votes_df.where(f"clue = {_PRIOR_FEATURE}").selectExpr(
        "max((vote, account_sk)).account_sk"
    )
    suggestion = F.coalesce("winner", fallback_df.scalar()).alias(
        "suggested_account_sk"
    )
    return salted_join(line_phrases_df, predictions_df, list(_PHRASE_EXPRS)).select(
        *lines_df.columns, suggestion
    )


def account_suggestion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Suggest accounts for this year's supplier invoice lines; a mismatch may indicate miscoding.

    The model is trained on prior years and stored in the ``account_votes`` table.
    """
    model = open_model(spark, source, today)
    star = model.star_of(model.source("postings"))
    output_cols = ["voucher_no", "sequence_no", "account_sk"]
    invoice_scope = Scope(known("supplier_sk"), RESULT_ACCOUNTS, HAS_DATE)
    is_prior_year = below("year", model.calendar.today.year)
    training_df, scoring_df = (
        star.rows(
            *output_cols,
            "supplier_sk",
            "voucher_text",
            where=Scope(invoice_scope, period_filter),
        )
        for period_filter in (is_prior_year, ~is_prior_year)
    )
    votes_df = publish_table(train_vote_model(training_df), "account_votes", target)
    return suggest_accounts(scoring_df, votes_df).select(
        *output_cols, "suggested_account_sk"
    )
