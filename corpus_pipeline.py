"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the source table directory. Its
output is materialised as Parquet, so losing an executor recomputes at most one stage. All stages
but the last preserve their input columns. The mix stage adds ``position`` and ``epoch``: sort the
result by ``position`` to read it in schedule order. Stages can also run as standalone jobs, so each
one that runs Python tasks prepares the session itself.

    spark-submit corpus_pipeline.py SOURCE TARGET
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    fit_language_filters,
)
from tallyhouse.llm.personal_data import fit_crf_on_corpus, redact_personal_data
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.queries import (
    PIECE_MODEL,
    read_table,
    get_tokenizer_path,
    plan_training_mix,
)
from tallyhouse.llm.tasks import prepare_session
from tallyhouse.llm.text_dedup import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sources.folders import materialise, work_area

log = logging.getLogger(__name__)

# Minimum fraction of a text's n-grams that must be typical of one of the corpus languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in languages learned from the labelled ones, and fill in missing labels.

    Texts that are null or contain no letters are dropped. If no document is labelled, there is no
    training data and all other rows are kept. Duplicate rows and extra columns pass through, long
    texts are scored without truncation, and empty input returns no rows.
    """
    prepare_session(spark)
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), filters
    )
    is_known = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return predictions.where(is_known).select(row.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each cluster's smallest id.

    Null and blank texts never match other documents. Duplicate rows collapse to one, which keeps
    its extra columns. Long texts are compared without truncation, and empty input returns no rows.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``.

    All rows, including duplicates, are kept with their extra columns, and null texts stay null.
    Long texts are scanned in full, in bounded chunks. Empty input returns no rows.
    """
    prepare_session(spark)
    redacted = redact_personal_data(docs, fit_crf_on_corpus(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, adding its ``epoch`` and ``position`` in the mix.

    Documents without words are excluded, and long ones are not truncated. A null source is treated
    as a separate source, and duplicate rows count as one document. Extra columns pass through
    unless their names collide with the new ones. Empty input returns no rows.
    """
    return plan_training_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``piece_ids``, and flag whether they decode back to the text.

    Copies of a document are adjacent and are encoded only once. Null text yields null ids, empty
    text yields an empty array, and long text is not truncated. Existing columns with the same names
    as the new ones are overwritten, and empty input returns no rows.
    """
    prepare_session(spark)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows.

    Intermediate tables are written under one directory, whose path is logged. Some contain
    unredacted text. The result is stored elsewhere, so that directory can be cleaned up right away.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = PIPELINE_STAGES
    with work_area(spark, "pipeline") as work_dir:
        log.warning(
            "intermediate tables, some with unredacted text, go to %s", work_dir
        )
        for name, stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir), name)
    return materialise(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("target", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
