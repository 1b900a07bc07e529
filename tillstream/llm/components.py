"""Connected components via distributed union-find, using only built-in Spark functions.

Each iteration merges every node with its smallest neighbour, compresses paths by pointer jumping
and contracts edges to their roots. A component's node count at least halves every two iterations.
Minima are partially aggregated before each shuffle, and every join reads materialized tables, whose
skewed partitions Spark can split. No task therefore holds a whole component or all edges of a node.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstream.llm.frames import store, materialize_with_count
from tillstream.sources.files import Folder

# There are many short stages, so the partition count scales with the edges rather than the corpus.
_ROWS_PER_TASK = 250_000


def find_roots(
    edges: DataFrame, scratch: Folder, known_roots: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has integer columns ``left`` and ``right``. Duplicate edges, self-loops and edges with
    a null endpoint are ignored. Pass a previous result as ``known_roots`` to update it
    incrementally with the new edges.
    """
    roots = known_roots
    materialized = materialize_with_count(
        edges.select("left", "right").dropna(), scratch
    )
    edges = materialized.rows
    max_rows = materialized.count + (0 if known_roots is None else known_roots.count())
    num_partitions = max_rows // _ROWS_PER_TASK + 1
    while True:
        if roots is not None:
            edges = with_root(
                with_root(edges, roots, "left", "left"), roots, "right", "right"
            )
        canonical_edges = edges.where(F.col("left") != F.col("right")).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        remaining = materialize_with_count(
            canonical_edges.distinct().coalesce(num_partitions), scratch
        )
        edges = remaining.rows
        if not remaining.count:
            return edges.toDF("node", "root") if roots is None else roots
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        new_roots = _compress_paths(
            store(parents.coalesce(num_partitions), scratch), num_partitions, scratch
        )
        if roots is not None:
            new_roots = with_root(roots, new_roots, "root", "root").unionByName(
                new_roots
            )
            new_roots = store(new_roots.coalesce(num_partitions), scratch)
        roots = new_roots


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, defaulting to the node itself."""
    lookup = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(lookup, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _compress_paths(
    parents: DataFrame, num_partitions: int, scratch: Folder
) -> DataFrame:
    """Replace parents with grandparents, halving each path, until every node points to a root."""
    while True:
        observation = Observation()
        grandparents = with_root(parents, parents, "root", "ancestor").observe(
            observation, F.count_if(F.col("ancestor") != F.col("root")).alias("moved")
        )
        grandparents = grandparents.select("node", F.col("ancestor").alias("root"))
        parents = store(grandparents.coalesce(num_partitions), scratch)
        if not observation.get["moved"]:
            return parents
