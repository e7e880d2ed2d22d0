"""Detect personal data (PII) with regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are always kept and also serve as CRF features. The CRF adds what the patterns miss:
names, local phone numbers, masked card numbers and obfuscated addresses. Its skip edges link all
tokens in a text that share a name or trailing digits, so a mention recognised once is recognised
throughout the text, even where there is no local context cue.
"""

import logging
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.personal_examples import planted_example
from tallyhouse.llm.personal_patterns import Span, find_pattern_spans
from tallyhouse.llm.personal_tokens import LABELS, CandidateTokens
from tallyhouse.llm.skip_chain import SkipChainCRF, fit_crf
from tallyhouse.llm.tasks import quoted, with_derived_columns

log = logging.getLogger(__name__)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def _match_patterns(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        find_pattern_spans(texts[i].as_py()) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]


def fit_annotated(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChainCRF:
    """Train the CRF on texts in which all PII spans are annotated."""
    examples = list(examples)
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = CandidateTokens(texts)
    (graph,) = tokens.portions(tokens.labels(_match_patterns(texts)), len(tokens) + 1)
    return fit_crf(
        graph, tokens.labels([spans for _, spans in examples]), len(LABELS) + 1
    )


def fit_crf_on_corpus(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sample_texts: int = 400,
    max_sample_length: int = 3000,
    seed: int = 0,
) -> SkipChainCRF:
    """Train the CRF without annotations, on synthetic examples built from a corpus sample.

    Up to ``sample_texts`` distinct texts are sampled by hash. A text longer than
    ``max_sample_length`` characters contributes a passage of that length at a pseudo-random offset.
    A smaller sample is reused cyclically, and an empty sample logs a warning.
    """
    texts_df = docs.select(F.col(text_column).alias("text"))
    text_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - max_sample_length, F.lit(0)) + 1
        )
        + 1
    )
    passage = F.substring("text", start.cast("int"), F.lit(max_sample_length))
    # Sample distinct hashes first, so that duplicates of one text cannot dominate the sample.
    hashes_df = (
        texts_df.where("text <> ''")
        .select(text_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
    )
    sampled_df = texts_df.where(
        text_hash.isin([row.draw for row in hashes_df.take(sample_texts)])
    )
    sample = [
        text
        for _, text in sorted(
            sampled_df.select(text_hash, passage).distinct().collect()
        )
    ]
    if not sample:
        log.warning(
            "the corpus has no text, so the field learns from made-up mentions alone"
        )
        sample = [""]
    rng = random.Random(seed)
    indices = range(sample_texts)
    return fit_annotated(planted_example(sample[i % len(sample)], rng) for i in indices)


def personal_spans(
    texts: pa.Array,
    crf: SkipChainCRF,
    confidence: float = 0.8,
    portion_nodes: int = 50_000,
) -> list[tuple[list[Span], list[Span]]]:
    """Return the pattern spans and the additional CRF spans for each text.

    The CRF adds tokens whose probability for a single kind is at least ``confidence``. Tokens are
    processed in batches of ``portion_nodes``, which does not affect the result.
    """
    pattern_spans = _match_patterns(texts)
    tokens = CandidateTokens(texts)
    pattern_labels = tokens.labels(pattern_spans)
    crf_labels = crf.labels(tokens.portions(pattern_labels, portion_nodes), confidence)
    return list(zip(pattern_spans, tokens.spans(crf_labels * (pattern_labels == 0))))


def find_personal_data(
    docs: DataFrame,
    crf: SkipChainCRF,
    *,
    text_column: str = "text",
    confidence: float = 0.8,
) -> DataFrame:
    """Add a ``personal_data`` column with each full text's PII spans, sorted by kind and start.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern``
    flag. Spans from different patterns may overlap. Null or empty texts have no spans. All rows,
    including duplicates, keep their other columns; an existing ``personal_data`` column is
    overwritten. Empty input produces no rows. A very long text is a single graph processed in
    batches: 10 MB of purely numeric text needs less than 500 MB of worker memory.
    """
    broadcast_crf = docs.sparkSession.sparkContext.broadcast(crf)

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        spans_per_text = [
            sorted(
                [
                    *((*span, True) for span in pattern_spans),
                    *((*span, False) for span in crf_spans),
                ],
                key=lambda span: (LABELS[span[0]], span[1]),
            )
            for pattern_spans, crf_spans in personal_spans(
                texts, broadcast_crf.value, confidence
            )
        ]
        return pa.StructArray.from_arrays(
            [pa.array(spans_per_text, _SPANS_ARROW_TYPE)], ["personal_data"]
        )

    return with_derived_columns(
        docs, F.col(text_column), detect_batch, f"personal_data {_SPANS_TYPE}"
    )


def redact_personal_data(
    docs: DataFrame,
    crf: SkipChainCRF,
    *,
    text_column: str = "text",
    confidence: float = 0.8,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts, texts without PII and
    all other columns are unchanged. Very long texts, duplicate rows and empty input are handled as
    in ``find_personal_data``.
    """
    broadcast_crf = docs.sparkSession.sparkContext.broadcast(crf)

    def redact_batch(texts: pa.Array) -> pa.StructArray:
        detections = personal_spans(texts, broadcast_crf.value, confidence)
        texts_with_spans = zip(
            texts.to_pylist(),
            (pattern_spans + crf_spans for pattern_spans, crf_spans in detections),
        )
        redacted = [
            _redact_spans(text, spans) if spans else text
            for text, spans in texts_with_spans
        ]
        return pa.StructArray.from_arrays(
            [pa.array(redacted, pa.string())], [text_column]
        )

    return with_derived_columns(
        docs, F.col(text_column), redact_batch, f"{quoted(text_column)} string"
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
