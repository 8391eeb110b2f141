"""Exact nearest vectors by inner product, joined cell by cell.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest pivot. From
each cell's size and radius follow, for the queries of a cell, a score that their k-th best
match reaches for certain, and the best score that another cell can offer. Only cells that can
reach it are sent to the queries. Cells are dealt out in blocks of bounded size, each solved on
its own, and the best of the blocks make the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import text as t
from vitrine.session import checkpoint_root

#: Components become whole multiples of 1 / SCALE.
SCALE = 256
PIVOTS = 16
#: Queries and vectors that meet in one task.
QUERY_BLOCK, VECTOR_BLOCK = 2_000, 20_000
#: Up to this size, sums of products are exact in double precision.
EXACT = 2.0 ** 53


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of doubles; shorter ones are filled with zeros."""
    rows = [np.asarray(row, float) for row in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def widen(rows: np.ndarray, size: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, size - rows.shape[1]))))


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    size = max(queries.shape[1], vectors.shape[1])
    queries, vectors = widen(queries, size), widen(vectors, size)
    if size * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return whole(queries) @ whole(vectors).T


def needed_cells(pivots: np.ndarray, cells: dict[int, tuple[int, float]],
                 asked: dict[int, float], k: int) -> list[tuple[int, int]]:
    """``(cell of queries, cell of vectors)`` that must meet. ``cells``: size and radius;
    ``asked``: radius of the queries in a cell."""
    norms = np.linalg.norm(pivots, axis=1)
    pairs = []
    for i, reach in asked.items():
        centre = {j: float(pivots[i] @ pivots[j]) for j in cells}
        spread = {j: norms[i] * radius + reach * (norms[j] + radius)
                  for j, (_, radius) in cells.items()}
        certain, count = -np.inf, 0
        for j in sorted(cells, key=lambda j: spread[j] - centre[j]):
            count += cells[j][0] - (i == j)  # a query is no match for itself
            if count >= k:
                certain = centre[j] - spread[j]
                break
        slack = 1e-6 * (1 + abs(certain)) if np.isfinite(certain) else 0
        pairs += [(i, j) for j in cells if centre[j] + spread[j] >= certain - slack]
    return pairs


def nearest(vectors: DataFrame, is_query: str, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query of ``vectors(vec_id, embedding)`` with the
    other rows: ``(query_id, rank, vec_id, score)``; ties go to the smaller id.

    Components are scaled and rounded down first. Vectors that are null, or hold a null or a
    non-finite component, take no part. A shorter vector counts as filled with zeros. Rows that
    repeat an id should be equal and count once. Fewer than ``k`` others give fewer rows."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    sound = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
             .select("vec_id", F.expr(is_query).alias("asks"),
                     F.col("embedding").cast("array<double>").alias("v"))
             .dropDuplicates(["vec_id"]))
    chosen = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").toArrow()
    centres = np.unique(np.floor(SCALE * matrix(chosen.column("v").combine_chunks())), axis=0)
    shared = spark.sparkContext.broadcast(centres)

    def place(batch: pa.RecordBatch) -> dict:
        rows = np.floor(SCALE * matrix(batch.column("v")))
        size = max(rows.shape[1], shared.value.shape[1])
        rows, centres = widen(rows, size), widen(shared.value, size)
        gaps = np.array([np.linalg.norm(rows - centre, axis=1) for centre in centres])
        return {"vec_id": batch.column("vec_id"), "asks": batch.column("asks"), "v": list(rows),
                "cell": gaps.argmin(axis=0), "gap": gaps.min(axis=0)}

    placed = t.map_batches(sound, place, "vec_id long, asks boolean, v array<double>, cell int, "
                           "gap double").checkpoint()
    summary = placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("gap").alias("radius"), F.count_if("asks").alias("queries"),
        F.max(F.when(F.col("asks"), F.col("gap"))).alias("reach")).collect()
    cells = {row["cell"]: (row["n"], row["radius"]) for row in summary}
    asked = {row["cell"]: row["reach"] for row in summary if row["queries"]}
    sizes = {row["cell"]: (-(-row["queries"] // QUERY_BLOCK), -(-row["n"] // VECTOR_BLOCK))
             for row in summary}
    # One row for each pair of cells that meet, at most PIVOTS squared.
    meet = spark.createDataFrame(
        [(i, j, sizes[i][0], sizes[j][1]) for i, j in needed_cells(centres, cells, asked, k)],
        "i int, j int, query_blocks long, vector_blocks long")
    block = F.xxhash64("vec_id", F.lit(1))
    own = lambda blocks: F.pmod(block, F.col(blocks))
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    queries = (placed.where("asks").join(F.broadcast(meet), F.col("cell") == F.col("i"))
               .select("i", "j", own("query_blocks").alias("a"), all_of("vector_blocks").alias("b"),
                       "vec_id", "v").toDF("i_", "j_", "a_", "b_", "vec_id_", "v_"))
    others = (placed.join(F.broadcast(meet), F.col("cell") == F.col("j"))
              .select("i", "j", all_of("query_blocks").alias("a"), own("vector_blocks").alias("b"),
                      "vec_id", "v"))

    def solve(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if asking.num_rows and offered.num_rows:
            (asks, a), (ids, b) = (np.unique(x.to_numpy(), return_index=True) for x in
                                   (asking.column("vec_id_"), offered.column("vec_id")))
            offer = matrix(offered.column("v").combine_chunks())[b]
            asker = matrix(asking.column("v_").combine_chunks())[a]
            for at in range(0, len(asks), 200):
                for query, row in zip(asks[at:at + 200], scores(asker[at:at + 200], offer),
                                      strict=True):
                    free = ids != query
                    names, values = ids[free], row[free]
                    if len(values) > k:  # keep what ties with the k-th
                        enough = values >= np.partition(values, len(values) - k)[len(values) - k]
                        names, values = names[enough], values[enough]
                    best = np.lexsort((names, -values))[:k]
                    found["query_id"] += [int(query)] * len(best)
                    found["vec_id"] += names[best].tolist()
                    found["score"] += values[best].tolist()
        return pa.table({name: pa.array(column, pa.int64()) for name, column in found.items()})

    keys = ("i", "j", "a", "b")
    best = queries.groupBy(*[f"{key}_" for key in keys]).cogroup(others.groupBy(*keys)).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 50 = 0", 5)
