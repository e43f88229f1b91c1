"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Mining runs two exact top-k searches: one for the positives, and one for the negatives within the
score band derived from each positive. Both use one-bit codes (``bit_codes``) to bound each row's
score, and compute the exact integer score only if those bounds could put the row in the top k.

Neither anchors nor rows are broadcast or collected. Both are hash-partitioned into blocks of
bounded size, independent of label or content. Each pair of an anchor block and a row block forms a
tile, which is searched separately and emits only its local top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.llm.bit_codes import Codes, num_code_words
from tallywell.llm.vectors import (
    to_list_array,
    to_matrix,
    is_valid_embedding,
    quantize,
    check_overflow,
)
from tallywell.llm.workers import ship_package
from tallywell.workspace import materialize, collect_single_row

ANCHORS_PER_BLOCK = 4096
COMPONENTS_PER_BLOCK = 1 << 22

# Rows scored exactly up front, per top-k slot in each band, to set the pruning threshold.
_SCOUTS_PER_PLACE = 8

_ANY_SCORE = (-(2**62), 2**62)
_CODE = "struct<bits: array<long>, alignment: double, residual: double>"
_FOUND = ("anchor", "band", "vec_id", "score")


@dataclass(frozen=True)
class MiningSpec:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Lower
    scores are too easy, and higher ones may be mislabeled. Each component x is quantized to
    floor(``scale`` * x).
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256


@dataclass(frozen=True)
class Block:
    """An in-memory block of rows and their bit codes, searched by a single task."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: Codes

    def survivors(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        bands: list[tuple[int, int]],
        places: int,
    ) -> np.ndarray:
        """Return the rows whose score bounds could put them in the top ``places`` of any band."""
        estimate, error = self.codes.take(rows).intervals(query)
        lower_bound = estimate - error
        upper_bound = estimate + error
        split = max(len(rows) - _SCOUTS_PER_PLACE * places * len(bands), 0)
        probe_scores = np.sort(
            self.vectors[rows[estimate.argpartition(split)[split:]]] @ query
        )
        is_candidate = np.zeros(len(rows), bool)
        for low, high in bands:
            in_band = probe_scores[(probe_scores >= low) & (probe_scores <= high)]
            threshold = in_band[-places] if len(in_band) >= places else low
            is_candidate |= (upper_bound >= threshold) & (lower_bound <= high)
        return rows[is_candidate]

    def best(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        bands: list[tuple[int, int]],
        places: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``places`` rows within each band."""
        candidates = self.survivors(query, rows, bands, places)
        ids = self.ids[candidates]
        scores = self.vectors.take(candidates, axis=0) @ query
        for low, high in bands:
            hits = np.flatnonzero((scores >= low) & (scores <= high))
            if len(hits) > places:
                hits = hits[
                    scores[hits] >= np.partition(scores[hits], -places)[-places]
                ]
            top_k = hits[np.lexsort((ids[hits], -scores[hits]))[:places]]
            yield ids[top_k], scores[top_k]


def _search_tile(
    dimensions: int, same_label: bool, places: int, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    bits = to_matrix(rows["bits"], num_code_words(dimensions)).view(np.uint64)
    codes = Codes(bits, rows["alignment"].to_numpy(), rows["residual"].to_numpy())
    block = Block(
        rows["vec_id"].to_numpy(), to_matrix(rows["vector"], dimensions), codes
    )
    row_ids = rows["serial"].to_numpy()
    labels = rows["label"].to_numpy()
    results = [np.zeros((len(_FOUND), 0), np.int64)]
    queries = to_matrix(anchors["vector"], dimensions)
    for query, anchor in zip(queries, anchors.drop("vector").to_pylist(), strict=True):
        eligible = ((labels == anchor["label"]) == same_label) & (
            row_ids != anchor["anchor"]
        )
        if eligible.any():
            bands = [(band["low"], band["high"]) for band in anchor["bands"]]
            for band, top in enumerate(
                block.best(query, np.flatnonzero(eligible), bands, places)
            ):
                results.append(
                    np.stack(np.broadcast_arrays(anchor["anchor"], band, *top))
                )
    return pa.table(list(np.concatenate(results, axis=1)), _FOUND)


@dataclass(frozen=True)
class _Index:
    """All rows with their bit codes, plus the number of row blocks and anchor blocks."""

    rows: DataFrame
    dimensions: int
    row_blocks: int
    anchor_blocks: int

    def search(self, anchors: DataFrame, same_label: bool, places: int) -> DataFrame:
        """Return the top rows per ``anchor`` and ``band``, with vec_id, score and ``rank``."""

        def bucket(id_column: str, num_blocks: int) -> Column:
            return F.pmod(F.xxhash64(id_column), F.lit(num_blocks)).cast("int")

        def fan_out(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        keys = ("anchor_block", "row_block")
        num_tiles = self.anchor_blocks * self.row_blocks
        query_df = anchors.withColumns(
            {
                "anchor_block": bucket("anchor", self.anchor_blocks),
                "row_block": fan_out(self.row_blocks),
            }
        )
        corpus_df = self.rows.withColumns(
            {
                "anchor_block": fan_out(self.anchor_blocks),
                "row_block": bucket("serial", self.row_blocks),
            }
        )
        left, right = (
            df.repartition(num_tiles, *keys).groupBy(*keys)
            for df in (query_df, corpus_df)
        )
        search = partial(_search_tile, self.dimensions, same_label, places)
        hits = left.cogroup(right).applyInArrow(
            search, ", ".join(f"{c} long" for c in _FOUND)
        )
        rank_window = Window.partitionBy("anchor", "band").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= places)


def _build_index(embeddings: DataFrame, is_anchor: Column, scale: float) -> _Index:
    spark = embeddings.sparkSession
    ship_package(spark)
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_embedding("embedding")
    )
    num_rows, num_anchors, max_dimensions = collect_single_row(
        valid_df.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("embedding")))
    )
    dimensions = max_dimensions or 1

    def encode(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, dimensions)
        check_overflow(matrix)
        codes = Codes.of(matrix)
        columns = [
            to_list_array(codes.bits.view(np.int64)),
            codes.alignment,
            codes.residual,
        ]
        return pa.StructArray.from_arrays(columns, ["bits", "alignment", "residual"])

    quantized_df = valid_df.select(
        F.monotonically_increasing_id().alias("serial"),
        F.col("vec_id").cast("long"),
        "label",
        is_anchor.alias("is_anchor"),
        quantize("embedding", scale).alias("vector"),
    )
    encoded_df = quantized_df.withColumn("code", F.arrow_udf(encode, _CODE)("vector"))
    anchor_blocks = max(math.ceil(num_anchors / ANCHORS_PER_BLOCK), 1)
    min_row_blocks = spark.sparkContext.defaultParallelism / anchor_blocks
    row_blocks = math.ceil(
        max(num_rows * dimensions / COMPONENTS_PER_BLOCK, min_row_blocks)
    )
    index_df = materialize(encoded_df.select(*quantized_df.columns, "code.*"))
    return _Index(index_df, dimensions, row_blocks, anchor_blocks)


def _with_score_bounds(positive: Column, spec: MiningSpec) -> Column:
    """Add the minimum and maximum integer score allowed for the positive's negatives."""
    one_percent = positive["score"].cast("decimal(19,0)") / 100
    low = F.ceil(one_percent * spec.min_percent)
    high = F.floor(one_percent * spec.max_percent)
    return positive.withField("low", low.cast("long")).withField(
        "high", high.cast("long")
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, spec: MiningSpec = MiningSpec()
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``label`` and ``embedding``, scored by inner product.

    An anchor's positives are the top-scoring other rows with the same label. A positive's negatives
    are the top-scoring rows with a different label within its score band. Ties go to the lower id.
    The result has anchor_id, positive_id, rank (1-based), negative_id, positive_score and
    negative_score. A positive that scores below zero has an empty band and produces no rows.

    Rows with a null id, label or embedding, or a null or non-finite component, are ignored.
    Shorter vectors are zero-padded. Duplicate rows are treated as distinct rows and can match each
    other. No other columns are read, and the result is empty if there are no anchors.
    """
    index = _build_index(embeddings, is_anchor, spec.scale)
    anchors = index.rows.filter("is_anchor").select(
        F.col("serial").alias("anchor"),
        F.col("vec_id").alias("anchor_id"),
        "label",
        "vector",
    )
    unbounded = F.struct(
        F.lit(_ANY_SCORE[0]).alias("low"), F.lit(_ANY_SCORE[1]).alias("high")
    )
    positives = index.search(
        anchors.withColumn("bands", F.array(unbounded)), True, spec.positives
    )
    bands = F.sort_array(
        F.collect_list(_with_score_bounds(F.struct("rank", "vec_id", "score"), spec))
    )
    bands_by_anchor = positives.groupBy("anchor").agg(bands.alias("bands"))
    banded_anchors = materialize(anchors.join(bands_by_anchor, "anchor"))

    negatives = index.search(banded_anchors, False, spec.negatives)
    positive = F.col("bands")[F.col("band")]
    return negatives.join(
        banded_anchors.select("anchor", "anchor_id", "bands"), "anchor"
    ).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
