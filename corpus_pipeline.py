"""Filter, deduplicate, mask and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last preserve the columns of ``docs``, including extra ones. Every stage processes full texts of
any length, treats null text as empty, and returns an empty DataFrame for empty input.

Model-based stages also take a ``models_dir``. The first run saves its models there, and later runs
load them instead of retraining, so predictions are consistent and their corpora need no labels.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.llm import exact_dedup, packing, pii, simhash, toxicity
from tallywell.llm.model_store import load_or_train_model
from tallywell.llm.tables import read_corpus_table
from tallywell.llm.vocabularies import END_OF_DOCUMENT_ID, load_packing_tokenizer
from tallywell.llm.workers import limit_arrow_batch_size
from tallywell.session import build_session
from tallywell.workspace import new_run_folder


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is classified independently.
    """

    def train() -> toxicity.ToxicityModel:
        train_dfs = (
            read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
        )
        return toxicity.train_toxicity_model(*train_dfs)

    limit_arrow_batch_size(spark)
    model = load_or_train_model(spark, models_dir, toxicity.ToxicityModel, train)
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per cluster of SimHashes linked by Hamming distance <= 3."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving every row.

    Null text stays null and keeps its ``n_chars``. The column is not added if it is missing.
    """
    limit_arrow_batch_size(spark)
    model = load_or_train_model(spark, models_dir, pii.PiiModel, pii.default_model)
    masked_df = pii.mask_pii(docs, model)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split every row, including duplicates, and pack into 2,048-token sequences."""
    limit_arrow_batch_size(spark)
    pieces_df = packing.split_into_pieces(
        docs, load_packing_tokenizer(), END_OF_DOCUMENT_ID
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]

_MODEL_STAGES = (drop_toxic, mask_personal_data)


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Each stage writes to a subdirectory of ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. The subdirectories must not exist yet. Returns the final output.
    """
    run_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"models_dir": models_dir} if stage in _MODEL_STAGES else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="corpus_dir", help="holds the documents and labels"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    parser.add_argument("--models-dir", help="keeps the trained models for later runs")
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
