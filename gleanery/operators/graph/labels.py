"""Shared helpers for cross-tile shortest-path searches.

A label holds the best known ``cost`` of a search at a border node. Its ``is_open`` flag stays true until it has been
propagated through the tiles that share that node.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gleanery.operators.ranking import first_per_key


class UnfinishedSearch(RuntimeError):
    """A search did not converge within ``max_passes``. Its paths might not be the shortest, so none are returned."""


def check_max_passes(completed_passes: int, max_passes: int | None) -> None:
    if max_passes is not None and completed_passes >= max_passes:
        raise UnfinishedSearch(
            f"paths were still getting shorter after {max_passes} passes"
        )


def relax_labels(
    labels: DataFrame, candidates: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Close all existing labels and upsert, as an open label, each key's best candidate if new or strictly cheaper.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    closed_labels = labels.withColumn("is_open", lit(False))
    open_labels = candidates.withColumn("is_open", lit(True)).select(labels.columns)
    tiebreak_cols = [
        name for name in labels.columns if name not in (*key_cols, "cost", "is_open")
    ]
    return first_per_key(
        closed_labels.union(open_labels), key_cols, ["cost", "is_open", *tiebreak_cols]
    )
