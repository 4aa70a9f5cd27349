"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit


def with_search_position(
    df: DataFrame, output_col: str, array_col: str, value_col: str, max_length: int
) -> DataFrame:
    """Add ``output_col``, the number of elements in the ascending ``array_col`` that are at most ``value_col``.

    Each search step is one projection, so the search benefits from whole-stage codegen, whereas ``filter``
    over the array would be interpreted and scan every element. A null array or value yields 0.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        next_position = f"{output_col} + {2**power}"
        df = df.withColumn(
            output_col,
            expr(
                f"if(get({array_col}, {next_position} - 1) <= {value_col}, {next_position}, {output_col})"
            ),
        )
    # The explode blocks predicate pushdown, which would triple the size of a downstream filter at each step.
    return df.withColumn(output_col, explode(array(output_col)))
