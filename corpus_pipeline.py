"""Corpus preparation pipeline: convert raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import language, lines, mixing, pieces, simhash
from skytally.llm.queries import load, standard_mix
from skytally.session import configure, new_workspace_path


def _pack_passthrough_columns(
    spark: SparkSession, docs: DataFrame, *required_cols: str
) -> DataFrame:
    """Select the required columns and pack the rest into a struct so operator output cannot overwrite them."""
    configure(spark)
    return docs.select(
        *required_cols,
        F.struct(
            *(_quote_identifier(name) for name in docs.drop(*required_cols).columns)
        ).alias("others"),
    )


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the passthrough columns and select the columns of `docs` in their original order."""
    passthrough_cols = packed_df.schema["others"].dataType.names
    return packed_df.select(
        *(
            F.col("others")[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labels, then drop texts that are null, have no letters or match no profile."""
    packed_df = _pack_passthrough_columns(spark, docs, "text")
    return _restore_columns(
        language.identify_languages(packed_df, language.train_profiles(docs)).filter(
            "NOT rejected"
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update `n_chars`. Drop documents that lose every line, but keep those that had none."""
    deduped_df = lines.dedup_lines(
        _pack_passthrough_columns(spark, docs, "doc_id", "text", "n_chars")
    )
    removed_count = F.size("removed_lines")
    deduped_df = deduped_df.filter(
        (removed_count == 0) | (removed_count < F.col("n_lines"))
    )
    n_chars = F.when(removed_count > 0, F.length("text")).otherwise(F.col("n_chars"))
    return _restore_columns(deduped_df.withColumn("n_chars", n_chars), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (3-word shingles, linked at Hamming distance <= 3)."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, emitting zero to three copies of each."""
    return _restore_columns(
        mixing.explode_copies(
            standard_mix(
                _pack_passthrough_columns(spark, docs, "doc_id", "text", "source")
            )
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by round-trip decoding. Null text yields null IDs."""
    configure(spark)
    return pieces.encode(docs, pieces.load_model()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared workspace."""
    docs = load(spark, sf_dir, "documents")
    output_dir = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
