"""Jobs that run the operators on the full corpus tables with production settings.

Texts and tokens are mostly reported as digests, so that two runs can be compared cheaply.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.llm import (
    bloom,
    bpe,
    chat,
    clustering,
    exact_dedup,
    language,
    negatives,
    online_packing,
    packing,
    pii,
    sharding,
    simhash,
    toxicity,
)
from tallywell.llm.minhash import MinHash, to_hex
from tallywell.llm.negatives import MiningSpec
from tallywell.llm.online_packing import WindowSpec
from tallywell.llm.pii_patterns import PATTERN_KINDS
from tallywell.llm.tables import in_fold, read_corpus_table
from tallywell.llm.vocabularies import (
    END_OF_DOCUMENT_ID,
    load_byte_pair_codec,
    load_packing_tokenizer,
)
from tallywell.llm.workers import limit_arrow_batch_size


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir, "documents")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn("fingerprint", to_hex(F.array("fingerprint")))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = bpe.round_trip("text", load_byte_pair_codec(tokenizer_dir)).alias("tokens")
    ids_as_text = F.array_join(F.col("tokens.ids").cast("array<string>"), " ")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", tokens)
        .select(
            "doc_id",
            F.size("tokens.ids").cast("long").alias("n_tokens"),
            F.sha2(ids_as_text, 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    tokenizer = load_packing_tokenizer(tokenizer_dir)
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, max_blocks: int = bloom.MAX_BLOCKS
) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, ignoring ASCII case.

    ``max_blocks``, a power of two, limits how many Bloom filter blocks are broadcast at once.
    """
    return exact_dedup.find_exact_duplicates(
        _read_documents(spark, data_dir), max_blocks
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    detected_spans = pii.pii_spans("text", pii.default_model()).alias("found")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", detected_spans)
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
            F.sha2(format_spans(F.filter("found", pii.is_from_pattern)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("found")).alias("spans"),
            F.size("found").cast("long").alias("n_spans"),
        )
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as token ids, with a loss mask over the assistant's replies."""
    limit_arrow_batch_size(spark)
    template = chat.ChatTemplate(load_byte_pair_codec(tokenizer_dir))
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), template
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 64-byte MinHash fingerprint for each document."""
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    return _read_documents(spark, data_dir).select("doc_id", fingerprint)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, holding out one of four folds, and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and colocating identical texts.

    Adding a shard moves every boundary, so ``grown_shard`` (the shard after resizing) is null.
    """
    return sharding.build_shard_manifest(
        _read_documents(spark, data_dir), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, max_languages: int = language.MAX_LANGUAGES
) -> DataFrame:
    """Train a language identifier, holding out one of five folds, and classify every document.

    Each language adds up to 2.4 MB to the model, so exceeding ``max_languages`` raises an error.
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = language.train_language_model(
        docs.filter(~held_out), max_languages=max_languages
    )
    prediction = model.identify("text").alias("answer")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", F.col("answer.lang").alias("lang_pred"), "answer.score"
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    dimensions: int = 64,
    rounds: int = 3,
) -> DataFrame:
    """Return each vector's cluster and squared distance, with inertias and a centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = clustering.cluster_vectors(embeddings, k, dimensions, rounds, scale=64)
    inertias = clustering.compute_inertias(result)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    return result.members.withColumns(
        {
            "cluster_inertia": F.lit(inertias).cast("array<long>")[F.col("cluster")],
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.lit(digests).cast("array<string>")[F.col("cluster")],
        }
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    spec: MiningSpec = MiningSpec(),
) -> DataFrame:
    """Mine training triplets from all rows, using ids divisible by ``anchor_every`` as anchors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_every == 0, spec
    )


def streamed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    spec: WindowSpec = WindowSpec(),
) -> DataFrame:
    """Pack documents into 1,024-token sequences in one pass and return each piece's position."""
    docs = _read_documents(spark, data_dir)
    tokenizer = load_packing_tokenizer(tokenizer_dir)
    return online_packing.pack_online(docs, tokenizer, END_OF_DOCUMENT_ID, spec).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
