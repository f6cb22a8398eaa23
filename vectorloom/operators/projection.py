"""Principal component analysis (PCA) of unit vectors, computed in one pass by summing their outer products."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vectorloom.functions import matrices
from vectorloom.operators import blocks, sums
from vectorloom.operators.blocks import Block
from vectorloom.operators.staging import Staged


@dataclass(frozen=True)
class Projection:
    """A PCA model: the `mean` of the unit vectors, and orthonormal `directions` as rows, by descending variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: Staged, dimension: int, num_components: int) -> "Projection":
        def compute_moments(block: Block) -> np.ndarray:
            unit_vectors = matrices.l2_normalize(block["embedding"])
            return np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])

        moments = sums.total(
            vectors, compute_moments, (dimension + 1, dimension)
        ) / max(vectors.rows, 1)
        mean = moments[-1]
        components = np.linalg.eigh(moments[:-1] - np.outer(mean, mean))[1].T[::-1][
            :num_components
        ]
        # Eigenvector signs are arbitrary. Make the largest-magnitude element positive to keep runs comparable.
        max_loadings = np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
        return cls(mean, components * np.sign(max_loadings))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return each row's `id`, projected `coordinates` and `residual` (the L2 norm of the reconstruction error)."""

        def project(block: Block) -> Block:
            centred = matrices.l2_normalize(block["embedding"]) - self.mean
            coordinates = centred @ self.directions.T
            error = centred - coordinates @ self.directions
            return {
                "id": block["id"],
                "coordinates": coordinates,
                "residual": np.sqrt(matrices.rowwise_dot(error, error)),
            }

        schema = blocks.extend_schema(
            vectors, ["id"], "coordinates array<double>, residual double"
        )
        return blocks.map_blocks(vectors.select("id", "embedding"), project, schema)
