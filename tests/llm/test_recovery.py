"""Results must not change when tasks fail and are retried after completing their work and side effects."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import align_tokens
from tallyhouse.llm.hard_negatives import mine_hard_negatives
from tallyhouse.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from tests.llm.corpus import generate_text


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path):
    """Return a function that makes subsequent Python tasks fail at the end of their first attempt.

    That function returns a directory that receives one marker file per injected failure.
    """
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def run_then_fail(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (tmp_path / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("lost on purpose")

        return original_map_in_arrow(df, run_then_fail, schema)

    def enable_failures():
        monkeypatch.setattr(dataframe_cls, "mapInArrow", failing_map_in_arrow)
        return tmp_path

    return enable_failures


def alignment_through_a_tree(spark, source):
    byte_vocab = ByteLevelVocabulary(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    piece_vocab = PieceVocabulary(queries.get_tokenizer_path(queries.PIECE_MODEL))
    docs = queries.read_table(spark, source, "documents")
    return align_tokens(
        docs, byte_vocab, piece_vocab, chunk_bytes=100, fan_in=3
    ).report()


def hard_negatives(spark, source):
    embeddings = queries.read_table(spark, source, "embeddings")
    return mine_hard_negatives(embeddings, embeddings.vec_id % 10 == 0)


@pytest.mark.parametrize(
    "job",
    [
        alignment_through_a_tree,
        hard_negatives,
        queries.archived_pages,
        queries.document_secrets,
        queries.document_tokens,
    ],
)
def test_task_retries_do_not_change_results(spark, source_of, lose_first_attempts, job):
    rng = random.Random(0)
    # The secrets are synthetic test data.
    texts = [f"token=abcdef{n} {generate_text(5 * n, n)}" for n in range(20)] * 2
    source = source_of(
        documents=[*enumerate(texts)],
        pages=[
            (n, f"https://example.org/{n}", text * 4) for n, text in enumerate(texts)
        ],
        embeddings=[(n, [rng.random() for _ in range(4)], n % 3) for n in range(60)],
    )
    expected = Counter(job(spark, source).collect())
    failure_marker_dir = lose_first_attempts()
    assert Counter(job(spark, source).collect()) == expected
    assert expected and any(failure_marker_dir.iterdir())
