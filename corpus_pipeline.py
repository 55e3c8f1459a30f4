"""Convert raw documents to token ids: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return the ``documents`` schema. Every stage accepts an empty DataFrame
and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all, unique_column_name
from counterpart.llm.boilerplate import drop_boilerplate
from counterpart.llm.bpe import Tokenizer
from counterpart.llm.columns import text_or_empty
from counterpart.llm.decontamination import drop_contaminated
from counterpart.llm.near_duplicates import drop_near_duplicates
from counterpart.llm.quality import drop_low_quality
from counterpart.llm.queries import VOCABULARY_FILE
from counterpart.llm.vocabulary import vocabulary_path
from counterpart.queries.tables import read_table
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    new_scratch_path,
    persist_as_parquet,
    temporary_folder,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier documents. Duplicate rows are treated identically."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten sources, or by five sources in five distinct texts, and update ``n_chars``.

    A text made up entirely of such lines, such as a widely reprinted article, is kept intact in the row with the
    smallest id and its copies are dropped. Null and empty texts pass through unchanged, and other duplicate rows are
    treated identically.
    """
    removed_col = unique_column_name(docs, "_removed")
    n_chars = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_boilerplate(docs, count=removed_col)
        .withColumn("n_chars", n_chars)
        .select(*quote_all(docs.columns))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster linked by 80% five-word shingle overlap.

    One row is kept per duplicate id. Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Null text is treated as empty and produces no tokens.
    """
    tokenizer = Tokenizer(spark, vocabulary_path(VOCABULARY_FILE))
    ids = F.col("token_ids")
    metrics = {
        "n_tokens": F.size(ids).cast("long"),
        "round_trip": tokenizer.decoded(ids) == text_or_empty("text"),
    }
    return tokenizer.encode(docs).withColumns(metrics).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared storage.

    The final table is retained and returned; intermediate tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in intermediate_stages:
            docs = persist_as_parquet(
                stage(spark, docs, sf_dir), storage.join(temp_dir, name)
            )
        return persist_as_parquet(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        )
