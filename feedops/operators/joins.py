"""Join tables that both grow with the catalogue, without collecting either to the driver."""

from pyspark.sql import DataFrame


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to one side of a join, so both sides are shuffled and neither is broadcast.

    Names and versions compress so well that Spark underestimates large tables of them and broadcasts them, which
    makes the driver collect them again for each of the many joins in a refresh. A broadcast is only worth that
    cost when it avoids shuffling payloads, so joins involving payloads are not hinted.
    """
    return df.hint("merge")
