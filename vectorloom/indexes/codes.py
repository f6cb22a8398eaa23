"""Scalar-quantised vector index: two bits per dimension, 1/16 the size of a float32 vector.

After centring and a random rotation, every coordinate is approximately normally distributed for any embedding model,
so a fixed quantiser works and only the mean has to be fitted. Codes are partitioned into cells like the vectors in
`indexes.cells`. Each query is rotated once and compared only with the codes in its nearest cells.
"""

from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.functions import matrices
from vectorloom.functions.vectors import similarity_between
from vectorloom.indexes.cells import DEFAULT_RECALL, Cells, open_cells, true_neighbours
from vectorloom.operators import blocks, sums, tiles
from vectorloom.operators.blocks import Block
from vectorloom.operators.joins import skew_aware_join, filter_by_keys
from vectorloom.operators.neighbours import (
    find_nearest_neighbours,
    compute_target_ranks,
)
from vectorloom.operators.ranking import ranking_order, first_per_group
from vectorloom.operators.staging import Staged, repartition_if_small, stage
from vectorloom.sources.files import FileTable
from vectorloom.sources.models import load_arrays, new_build_number, save_arrays

# Four-level Lloyd-Max quantiser, which minimises squared error for a standard normal variable (Max, 1960).
THRESHOLDS = np.array([-0.9816, 0.0, 0.9816])
LEVELS = np.array([-1.510, -0.4528, 0.4528, 1.510])

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_BYTE_TO_LEVELS = LEVELS[(np.arange(256)[:, None] >> _SHIFTS) & 3]


@dataclass(frozen=True)
class Quantiser:
    """A two-bit scalar quantiser. Unit vectors are centred on their `mean` and multiplied by `rotation` first."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors: Staged, dimension: int) -> "Quantiser":
        total = sums.total(
            vectors,
            lambda block: matrices.l2_normalize(block["embedding"]).sum(axis=0),
            (dimension,),
        )
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dimension, dimension))
        )
        return cls(total / max(vectors.rows, 1), rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed bytes.

        Only the direction of the residual from the mean is stored; its length is derived when decoding.
        """
        residuals = matrices.l2_normalize(
            matrices.l2_normalize(vectors) - self.mean
        ) * np.sqrt(len(self.mean))
        levels = np.searchsorted(THRESHOLDS, residuals @ self.rotation).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, -len(self.mean) % 4)])
        return np.bitwise_or.reduce(
            levels.reshape(len(vectors), -1, 4) << _SHIFTS, axis=2
        )

    def decode(self, block: Block) -> np.ndarray:
        """Reconstruct unit vectors in the rotated space from the residual direction stored in each `code`."""
        mean = self.mean @ self.rotation
        codes = block["code"]
        directions = matrices.l2_normalize(
            _BYTE_TO_LEVELS[codes].reshape(len(codes), -1)[:, : len(mean)]
        )
        projections = directions @ mean
        residual_norms = (
            np.sqrt(np.maximum(projections**2 + 1 - mean @ mean, 0)) - projections
        )
        return mean + directions * residual_norms[:, None]

    def rotate(self, queries: DataFrame) -> DataFrame:
        """Normalize and rotate each `embedding` so that it can be compared with decoded vectors."""

        def rotate_block(block: Block) -> Block:
            return block | {
                "embedding": (
                    matrices.l2_normalize(block["embedding"]) @ self.rotation
                ).astype(np.float32)
            }

        return blocks.map_blocks(queries, rotate_block, queries.schema)


class CodeIndex:
    """An index of quantised vectors, stored in `folder` with its quantiser and cells.

    A search misses a neighbour if its cell is not probed or its code does not make the shortlist. The miss rate allowed
    by the target recall is split evenly between these two stages, which are calibrated by exact search on a sample.
    """

    def __init__(self, spark: SparkSession, folder: str, key_type: str = "bigint"):
        model = load_arrays(spark, f"{folder}/model")
        self.codes = _code_table(spark, folder, int(model["build"]), key_type)
        self.quantiser = Quantiser(model["mean"], model["rotation"])
        self.cells = Cells(*(model[field.name] for field in fields(Cells)))
        self._code_ranks = model["code_ranks"]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str,
        dimension: int,
        k: int = 3,
        recall: float = DEFAULT_RECALL,
    ) -> "CodeIndex":
        """Build an index of the valid `(id, embedding)` rows, replacing any existing index in `folder`."""
        spark = vectors.sparkSession
        key_type = dict(vectors.dtypes)["id"]
        build_number = new_build_number()
        staged = stage(repartition_if_small(vectors.select("id", "embedding"), "id"))
        quantiser = Quantiser.fit(staged, dimension)
        table = _code_table(spark, folder, build_number, key_type)
        cells, assigned_vectors = Cells.around(staged)

        def encode_block(block: Block) -> Block:
            return block | {"code": quantiser.encode(block["embedding"])}

        codes = stage(
            blocks.map_blocks(assigned_vectors.frame, encode_block, table.schema)
        )
        table.merge(codes.frame, codes.rows)
        neighbours = true_neighbours(assigned_vectors, k, _per_stage_recall(recall))
        cells = cells.calibrated(neighbours)
        rotated_centres = (
            {"centres": cells.centres @ quantiser.rotation} if staged.rows else {}
        )
        metadata = {
            "code_ranks": _code_ranks(neighbours, codes.frame, quantiser),
            "build": build_number,
        }
        save_arrays(
            spark,
            f"{folder}/model",
            asdict(quantiser) | asdict(cells) | rotated_centres | metadata,
        )
        return cls(spark, folder, key_type)

    def short_list(self, k: int, recall: float) -> int:
        """Return the shortlist size per query needed to reach the target `recall`."""
        if recall == 1:
            return max(int(self.cells.sizes.sum()), k)
        return max(
            int(
                np.quantile(
                    self._code_ranks, _per_stage_recall(recall), method="higher"
                )
            ),
            k,
        )

    def search(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        query_key: str,
        k: int,
        recall: float = DEFAULT_RECALL,
        own_id: bool = False,
    ) -> DataFrame:
        """Return the top `k` matches per query, shortlisted by code and reranked by cosine on the full `vectors`.

        The `query_key` column identifies each query. If `own_id` is set, the candidate with that id is excluded.
        Returns the columns of `find_nearest_neighbours` plus `code_bytes`.
        """
        quantiser = self.quantiser
        queries = stage(queries.select(query_key, "embedding"))
        probes = stage(
            self.cells.probe(
                quantiser.rotate(queries.frame), _per_stage_recall(recall), k
            )
        )
        codes = open_cells(
            self.codes, probes.frame.select(F.explode("cell").alias("cell"))
        )
        shortlist = find_nearest_neighbours(
            probes,
            codes.withColumn("code_bytes", F.octet_length("code")),
            self.short_list(k, recall),
            [query_key],
            within="cell",
            unless=(query_key, "id") if own_id else None,
            carry=["code_bytes"],
            decode=quantiser.decode,
            compare=partial(
                tiles.compare, bundles=self.cells.bundles(vectors.sparkSession)
            ),
        )
        # The join key is skewed: the same few duplicates of a boilerplate answer are shortlisted by every similar query.
        shortlist = stage(shortlist.select(query_key, "id", "code_bytes"))
        vectors = vectors.select("id", "embedding")
        if shortlist.is_small:
            pairs = vectors.join(shortlist.join_side, "id")
        else:
            candidate_vectors = filter_by_keys(
                vectors, shortlist.frame.select("id"), shortlist.rows
            )
            pairs = skew_aware_join(
                shortlist.frame, candidate_vectors, ["id"], spread_by=query_key
            )
        pairs = skew_aware_join(
            pairs, queries.view(lambda df: df.toDF(query_key, "asked")), [query_key]
        )
        similarity = similarity_between("asked", "embedding", len(quantiser.mean))
        scored = pairs.select(
            query_key, "id", similarity.alias("similarity"), "code_bytes"
        )
        return first_per_group(scored, [query_key], ranking_order(), k).select(
            query_key, "rank", "id", "similarity", "code_bytes"
        )


def _per_stage_recall(recall: float) -> float:
    return (1 + recall) / 2


def _code_ranks(
    neighbours: Staged, codes: DataFrame, quantiser: Quantiser
) -> np.ndarray:
    """Return the rank of each ground-truth neighbour among all codes for its query."""
    if not neighbours.rows:
        return np.ones(1)

    def score_block(block: Block) -> Block:
        return block | {
            "similarity": matrices.rowwise_dot(
                matrices.l2_normalize(block["embedding"]), quantiser.decode(block)
            )
        }

    pairs = quantiser.rotate(
        codes.select("id", "code").join(neighbours.join_side, "id")
    ).withColumnRenamed("id", "hit")
    scored = blocks.map_blocks(
        pairs,
        score_block,
        blocks.extend_schema(pairs, ["asker", "hit", "embedding"], "similarity double"),
    )
    return (
        compute_target_ranks(scored, codes, ["asker", "hit"], "hit", quantiser.decode)
        .toArrow()["rank"]
        .to_numpy()
    )


def _code_table(
    spark: SparkSession, folder: str, build_number: int, key_type: str
) -> FileTable:
    return FileTable(
        spark,
        f"{folder}/codes-{build_number}",
        ["cell", "id"],
        f"id {key_type}, cell int, code binary",
    )
