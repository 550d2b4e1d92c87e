"""Corpus queries, each applying one operator with its production settings to a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url, html) as Parquet. Models are trained on 80% of the documents; the rest are marked
``held_out`` and used for evaluation. Large outputs are reported as SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm import (
    bpe,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    quality,
    toxicity,
    url_filter,
)
from gridmorrow.llm.extraction.extractor import extract_main_text, fit_extractor
from gridmorrow.llm.extraction.supervision import generate_weak_labels
from gridmorrow.llm.pii.candidates import PII_KINDS
from gridmorrow.llm.pii.formats import generate_annotated_examples
from gridmorrow.llm.pii.model import fit_pii_model
from gridmorrow.llm.pii.redaction import redact_pii
from gridmorrow.llm.url_filter import ALLOW, BLOCK, UrlRule

FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
BASE_RULES = ["too_short", "repetition"]
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# A page counts towards its host's spam rate if its visible text fails any of these quality rules.
SPAM_RULES = ("symbols", "capitals", "stop_words")
MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)|&#?\w{1,8};"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag held-out rows. A null ``doc_id`` yields null, excluding the row from both training and evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0).alias(
        "held_out"
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity_model(read_table(spark, folder, "documents"), labels)


def load_production_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document occurrence in a rebalanced source mix the same size as the corpus."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, the counts and digest of its validated spans, and its redacted text digest."""
    redacted = redact_pii(
        read_table(spark, folder, "documents"),
        fit_pii_model(generate_annotated_examples(spark)),
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return redacted.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    return quality.apply_rules(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from it."""
    dedup_results = exact_dedup.find_exact_duplicates(
        spark, f"{folder}/documents.parquet"
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_texts(
        docs, load_production_vocabulary(spark, tokenizer_dir), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component of near duplicates and whether the document is retained."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents")).drop(
        "digest"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(generate_weak_labels(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam rate."""
    pages = read_table(spark, folder, "pages")
    rules = [rule for rule in quality.RULES if rule.name in SPAM_RULES]
    is_spam = ~quality.judge(F.regexp_replace("html", MARKUP, " "), rules)["kept"]
    spam_labels = pages.filter(F.col("html").isNotNull()).select(
        "url", is_spam.alias("bad")
    )
    classified = url_filter.filter_urls(pages, spam_labels, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its toxic sentences as ``start:end`` offsets."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    sentences = F.transform(
        "sentences",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return scored.select(
        "doc_id",
        is_held_out(),
        "score",
        "predicted",
        F.concat_ws(",", sentences).alias("sentences"),
    )
