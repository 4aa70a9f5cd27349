"""Distribution drift between incoming and historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide

from patronage.sources.scratch import checkpoint


def distribution_drift(
    history: DataFrame,
    feed: DataFrame,
    fields: Sequence[str] = ("currency", "category"),
) -> DataFrame:
    """Return each value's share in both inputs, and its field's total variation distance (0 identical, 1 disjoint)."""
    baseline = history.select(*fields, lit(False).alias("new"))
    incoming = feed.select(*fields, lit(True).alias("new"))
    counts = checkpoint(
        baseline.unionByName(incoming)
        .unpivot("new", list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(
            count_if(~col("new")).alias("history_rows"),
            count_if("new").alias("feed_rows"),
        )
    )
    # Both broadcast tables have one row per field. A window would put all of a field's values in one task.
    totals = counts.groupBy("field").agg(
        F.sum("history_rows").alias("history"), F.sum("feed_rows").alias("feed")
    )
    shares = counts.join(broadcast(totals), "field").select(
        *counts.columns,
        try_divide("history_rows", "history").alias("history_share"),
        try_divide("feed_rows", "feed").alias("feed_share"),
    )
    distance = F.sum(F.abs(col("history_share") - col("feed_share"))) / 2
    return shares.join(
        broadcast(shares.groupBy("field").agg(distance.alias("field_distance"))),
        "field",
    )
