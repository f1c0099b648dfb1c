"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes its entire input table."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.llm.columns import hex64, split_words
from evenmeans.llm.embeddings import find_near_duplicate_vectors
from evenmeans.llm.encoding import Encoding
from evenmeans.llm.language import fit_languages, identify_languages
from evenmeans.llm.mixing import SourceMix, cyclic_weights
from evenmeans.llm.packing import pack_documents
from evenmeans.llm.pseudonyms import pseudonymize
from evenmeans.llm.repeats import remove_repeats
from evenmeans.llm.simhash import find_near_duplicate_groups
from evenmeans.llm.spotsigs import find_similarity_classes
from evenmeans.llm.warc import describe_records, read_chunks, write_archives
from evenmeans.llm.wordpiece import Vocabulary, count_tokens
from evenmeans.sources.folders import make_unique_folder
from evenmeans.sources.tables import read_table

log = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Spark config holding the pseudonymization key. Spark redacts configs with "secret" in the name.
PSEUDONYM_KEY_CONF = "spark.evenmeans.pseudonyms.secret"
# Fallback for when that config is unset. This key is public, so it provides no protection.
DEMO_KEY = "demonstration"


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def training_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Load the encoding for packed sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return Encoding.from_file(path, END_OF_DOCUMENT_ID)


def training_mix(docs: DataFrame) -> SourceMix:
    """Build a training mix with a budget of 150% of the corpus word count.

    Source weights cycle through 5, 2, 1, and each source is repeated at most twice.
    """
    return SourceMix(docs, cyclic_weights(5, 2, 1), budgets=[1.5], max_repeats=2)


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return DEMO_KEY


def is_held_out() -> Column:
    """Return a predicate for a 20% holdout split by `doc_id` hash. Null ids are also held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in sequences packed to the corpus's source mixture."""
    docs = _read(spark, data_dir, "documents")
    return pack_documents(
        docs, training_encoding(tokenizer_dir), SEQUENCE_TOKENS, with_ids=False
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII replaced."""
    docs = pseudonymize(_read(spark, data_dir, "documents"), get_pseudonym_key(spark))
    n_replaced = F.size("pii_kinds").cast("bigint").alias("n_replaced")
    return docs.select(
        "doc_id", "text", n_replaced, F.array_join("pii_kinds", ",").alias("kinds")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = _read(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedy WordPiece tokens per document using a multilingual vocabulary."""
    path = _tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, Vocabulary.from_rank_file(path)).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, then read back and describe the records."""
    archive_dir = make_unique_folder(spark, "archives")
    write_archives(_read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return describe_records(read_chunks(spark, archive_dir, with_data=False)).drop(
        "record_id"
    )


def repeat_removal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in earlier documents, and hash the remainder."""
    deduplicated_df = remove_repeats(_read(spark, data_dir, "documents"), window=13)
    kept_sha256 = F.sha2(F.array_join(split_words("text"), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count each document contributes to the training mix and its source's target."""
    return training_mix(_read(spark, data_dir, "documents")).report()


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a similarity class based on a SpotSigs overlap of at least 80%."""
    return find_similarity_classes(_read(spark, data_dir, "documents"), threshold=0.8)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings (cosine similarity >= 0.93) within each label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = _read(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", hex64(F.col("fingerprint")))
