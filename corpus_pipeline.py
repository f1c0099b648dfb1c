"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema. Nulls, empty texts and duplicate rows are handled by
each stage's operator, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.llm import queries
from evenmeans.llm.columns import unwrap_rows, wrap_rows
from evenmeans.llm.language import fit_languages, keep_known_languages
from evenmeans.llm.packing import pack_documents
from evenmeans.llm.pseudonyms import pseudonymize
from evenmeans.llm.simhash import drop_near_duplicates
from evenmeans.sources.folders import make_unique_folder
from evenmeans.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language in the labelled documents.

    If no documents are labelled, keep every document that contains a letter.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_known_languages(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust `n_chars` for any change in text length."""
    wrapped_df = pseudonymize(
        wrap_rows(docs, text=F.col("text")), queries.get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(
            F.octet_length("text") - F.octet_length("row.text"), F.lit(0)
        )
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return unwrap_rows(wrapped_df.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the training mix."""
    return queries.training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each match the source mix and return their segments with token ids."""
    return pack_documents(docs, queries.training_encoding(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `<sf_dir>/documents.parquet`, and return the last one's result.

    Each result is written to the shared folder as Parquet, and read from there by the next stage.
    """
    output_dir = make_unique_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
