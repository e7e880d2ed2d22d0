"""Jobs that apply each corpus operator to a full table in a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import quality
from tallyhouse.llm.alignment import align_tokens
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.encoders import Encoder
from tallyhouse.llm.language_id import identify_languages, fit_language_filters
from tallyhouse.llm.mixing import MixPlan, plan_mix, cyclic_weights
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.personal_data import find_personal_data, fit_crf_on_corpus
from tallyhouse.llm.personal_patterns import PATTERN_KINDS
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.secret_ledger import BASE_RULES, SecretLedger
from tallyhouse.llm.tasks import prepare_session
from tallyhouse.llm.text_dedup import SimilarityConfig, find_text_duplicates
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from tallyhouse.llm.warc import (
    normalise_archives,
    parse_page_id,
    read_archives,
    write_archives,
)
from tallyhouse.sources.folders import work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Configure the session for the corpus operators and read a Parquet table from ``source``."""
    prepare_session(spark)
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def plan_training_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs_df, cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the training mix uses per document, with its source's target."""
    return plan_training_mix(read_table(spark, source, "documents")).usage()


def duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_table(spark, source, "embeddings"), 0.93, within="label"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs_df = read_table(spark, source, "documents").withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs_df, fit_language_filters(docs_df.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth id, excluding itself."""
    embeddings_df = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), k=20
    )


def document_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs_df = read_table(spark, source, "documents")
    encoded_df = encode_pieces(
        docs_df, get_tokenizer_path(PIECE_MODEL, tokenizers), verify=True
    )
    n_pieces = F.array_size("piece_ids").alias("n_pieces")
    return encoded_df.select("doc_id", "piece_ids", n_pieces, "round_trip")


def document_secrets(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. With a persistent ``ledger``, reruns are incremental."""
    secret_ledger = SecretLedger(spark, ledger or work_folder(spark, "secret-ledger"))
    secrets_df = secret_ledger.scan(read_table(spark, source, "documents"), ["doc_id"])
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda secret: secret["kind"].isin(kinds))
    return secrets_df.select(
        "doc_id", *_summarise_spans(F.col("secrets"), base_spans, kinds)
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, normalise them, and read back each record's metadata."""
    target = target or work_folder(spark, "web-archive")
    streams = write_archives(read_table(spark, source, "pages"), f"{target}/streams")
    normalise_archives(streams, f"{target}/indexed")
    return read_archives(spark, f"{target}/indexed").select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Detect and summarise the personal data (PII) in each document."""
    docs_df = read_table(spark, source, "documents")
    base_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    summary_cols = _summarise_spans(F.col("personal_data"), base_spans, PATTERN_KINDS)
    return find_personal_data(docs_df, fit_crf_on_corpus(docs_df)).select(
        "doc_id", *summary_cols
    )


def document_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write documents to token files and read back each one's offset, token count and checksum."""
    target = target or work_folder(spark, "token-files")
    encoder = Encoder(get_tokenizer_path(WORD_TOKENIZER, tokenizers), by_word=True)
    write_token_files(read_table(spark, source, "documents"), target, encoder, end_id=2)
    return read_token_files(spark, target, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.8 on four-word shingles."""
    return find_text_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=4)
    )


def token_alignment(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report the alignment between each document's byte-level and SentencePiece tokens."""
    byte_vocab = ByteLevelVocabulary(get_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    piece_vocab = PieceVocabulary(get_tokenizer_path(PIECE_MODEL, tokenizers))
    return align_tokens(
        read_table(spark, source, "documents"), byte_vocab, piece_vocab
    ).report()


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document quality metrics, with flags for failing a base rule and passing all."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
    )


def _summarise_spans(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all ``spans`` as a string."""

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
