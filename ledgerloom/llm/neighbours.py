"""Find nearest vectors by cosine with randomly rotated one-bit codes.

What tells a unit vector from a nearby centre is rotated at random and only the signs are kept, packed
as bits, with two scalars for each vector: the length of the difference and its product with its own
code. From these, the inner product with a query is estimated with an error bound that holds for
nearly all vectors. Only vectors whose upper bound reaches the k-th best lower bound
are compared exactly. Vectors and queries are dealt out in blocks, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.near_copies import single_groups

BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4000
CENTRES, ROUNDS = 64, 4
CERTAINTY = 1.9
QUERY_BITS = 4


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def find_centres(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few centres by k-means, and the number of each vector's nearest one."""
    centres = units[np.linspace(0, len(units) - 1, min(CENTRES, len(units))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (units @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        members = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(members, sums / np.maximum(members, 1), centres)
    return centres, (units @ centres.T - (centres * centres).sum(1) / 2).argmax(1)


def pack_bits(signs: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(signs, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class BitCodes:
    """Codes the difference of each unit vector from its centre by the signs of its rotated parts."""

    def __init__(self, vectors: np.ndarray):
        """vectors: doubles without zero rows."""
        self.vectors, self.norms = vectors, np.sqrt((vectors * vectors).sum(1))
        units, width = vectors / self.norms[:, None], vectors.shape[1]
        self.turn = rotation(width)
        self.centres, self.centre = find_centres(units)
        turned = (units - self.centres[self.centre]) @ self.turn
        self.bits = pack_bits(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        length = np.sqrt((turned * turned).sum(1))
        match = np.abs(turned).sum(1) / np.sqrt(width)  # the difference times its own code
        self.scale = length**2 / np.maximum(match, 1e-12) / np.sqrt(width)
        spread = np.sqrt(np.maximum(0, length**2 - match**2)) * length / np.maximum(match, 1e-12)
        self.error = CERTAINTY * spread / np.sqrt(max(1, width - 1)) + 1e-6

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Cosines of unit queries (rows) with all vectors (columns). The parts of a rotated query are
        cut to a few bits, so that its product with a code is a sum of counted bits."""
        turned = queries @ self.turn
        low = turned.min(1, keepdims=True)
        step = np.maximum((turned.max(1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        counted = np.zeros((len(queries), len(self.bits)), np.int64)
        for bit in range(QUERY_BITS):
            for word, plane in enumerate(pack_bits(levels >> bit & 1).T):
                counted += np.bitwise_count(plane[:, None] & self.bits[:, word]).astype(np.int64) << bit
        product = 2 * (low * self.ones + step * counted) - turned.sum(1, keepdims=True)
        return (queries @ self.centres.T)[:, self.centre] + product * self.scale

    def worth_comparing(self, estimate: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
        """Those of the ``other`` vectors whose upper bound reaches the count-th best lower bound."""
        low = np.where(other, estimate - self.error, -np.inf)
        cut = np.partition(low, -count)[-count] if len(low) > count else -np.inf
        return np.flatnonzero(other & (estimate + self.error >= cut))

    def nearest(self, query: np.ndarray, estimate: np.ndarray, ids: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact cosines of the nearest, ties to smaller ids."""
        chosen = self.worth_comparing(estimate, ids != own, count)
        norm = np.sqrt((query * query).sum())
        cosines = (self.vectors[chosen] * query).sum(1) / (self.norms[chosen] * norm)
        order = np.lexsort((ids[chosen], -cosines))[:count]
        return ids[chosen][order], cosines[order]


def _search(count: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in single_groups(batches, "cell"):
            asks = block.column("asks").to_numpy(zero_copy_only=False)
            ids = block.column("vec_id").to_numpy()
            values = block.column("embedding").flatten().to_numpy().astype(float).reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            own, once = np.unique(ids[~asks], return_index=True)  # rows with the same id are copies
            codes = BitCodes(values[~asks][once])
            asked, once = np.unique(ids[asks], return_index=True)
            found = []
            for at in range(0, len(asked), 256):
                queries, numbers = values[asks][once[at : at + 256]], asked[at : at + 256]
                estimates = codes.estimate(queries / np.sqrt((queries * queries).sum(1))[:, None])
                for query, number, estimate in zip(queries, numbers, estimates):
                    near, cosines = codes.nearest(query, estimate, own, number, count)
                    found.append((np.full(len(near), number), near, cosines))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The nearest vectors of each query by cosine: query_id, rank from 1, vec_id, score.

    Null or zero vectors, those with null or non-finite parts, and those without an id take no part;
    vectors of different widths aren't compared. A query isn't its own neighbour. Rows with the same
    id count once.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = (
        vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .withColumn("width", F.size("embedding"))
    )
    size, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = -(-size // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    hashed = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, part: Column, turn: Column, asks: bool) -> DataFrame:
        return rows.select("vec_id", "embedding", F.lit(asks).alias("asks"), "width", part.alias("part"), turn.alias("turn")).select(
            F.xxhash64("width", "part", "turn").alias("cell"), "asks", "vec_id", "embedding"
        )

    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    cells = dealt(usable, F.pmod(hashed, F.lit(parts)).cast("int"), each(turns), False).union(
        dealt(usable.where("asks"), each(parts), F.pmod(hashed, F.lit(turns)).cast("int"), True)
    )
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_search(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
