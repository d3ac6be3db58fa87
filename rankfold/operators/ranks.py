"""Where every value of many columns stands in its month, exactly, with built-in functions only.

Rows stay in their blocks. Each block tallies its distinct values, and only the tallies are ranked: on
the spot if the block holds whole months, and otherwise where they meet those of the month's other blocks.
A tie of any size is thus one row per block.

Clipping matters only through the ties it makes, and an interpolated bound ties exactly the same values as
the nearest observation outside it. So no bound is computed, and none can be misjudged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators.blocks import MonthBlocks
from rankfold.operators.joins import broadcast_if_small
from rankfold.operators.quantiles import GroupSizes, with_slices
from rankfold.settings import max_task_values
from rankfold.storage import materialize

# Sorts are quickest if their first key tells most rows apart, and a task has many places but few months.
_CROSS_SECTION_KEY = ["place", "month_end"]
VALUE_COUNT_KEY = ["_block", "month_end", "place", "entry"]


def rank_entries(entries: DataFrame, tail: Fraction, blocks: MonthBlocks) -> DataFrame:
    """Rank dealt rows of one ``entry`` each, NaN for a gap, within their month and their column's ``place``.

    Gives one row per :data:`TALLY_KEY`, in its block's task, with:

    - ``n``, the number of the month's and column's observed values, and ``lone``, the only one if n is 1;
    - ``bounds``, the number of smaller values plus the number of values that are not larger, once both tails
      are clipped. That is twice the average rank, less one. A gap gets the median of this figure.
    """
    # Reading the stock too makes this the very shuffle that the rows take for their lookup, so it runs once.
    copies = F.expr("count(permno) + count_if(permno IS NULL) AS copies")
    tallies = (
        entries.groupBy(VALUE_COUNT_KEY)
        .agg(copies)
        .selectExpr(
            *VALUE_COUNT_KEY,
            "nanvl(entry, NULL) AS value",
            "IF(isnan(entry), 0, copies) AS size",
        )
    )
    clipped = f"({tail.numerator}L * (n - 1) DIV {tail.denominator})"
    landmarks = {
        "lone": "max(value)",
        "low_end": f"max(IF(below <= {clipped}, upto, NULL))",
        "high_start": f"min(IF(upto >= n - {clipped}, below, NULL))",
        "lower_middle": "max(IF(below <= (n - 1) DIV 2, below + upto, NULL))",
        "upper_middle": "max(IF(below <= n DIV 2, below + upto, NULL))",
    }
    if not blocks.splits_months:
        marked = _rank_by_windows(tallies, [*_CROSS_SECTION_KEY, "_block"], landmarks)
    elif blocks.largest_month <= max_task_values(entries.sparkSession):
        marked = _rank_by_windows(tallies, _CROSS_SECTION_KEY, landmarks)
    else:
        marked = _rank_by_slices(materialize(tallies), landmarks)

    def with_tails_tied(bounds: str) -> str:
        return f"""CASE WHEN low_end > high_start THEN n WHEN {bounds} < 2 * low_end THEN low_end
                        WHEN {bounds} > 2 * high_start THEN high_start + n ELSE {bounds} END"""

    own, lower, upper = map(
        with_tails_tied, ("below + upto", "lower_middle", "upper_middle")
    )
    bounds = f"IF(value IS NULL, ({lower} + {upper}) / 2, {own}) AS bounds"
    ranks = marked.selectExpr(
        *VALUE_COUNT_KEY, "n", "IF(n = 1, lone, NULL) AS lone", bounds
    )
    return blocks.gather(ranks) if blocks.splits_months else ranks


def _with_cumulative_counts(tallies: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add how many of the group's values lie ``below`` and ``upto`` each one, and their ``total``."""
    in_order = f"PARTITION BY {', '.join(group)} ORDER BY value"
    return tallies.selectExpr(
        "*",
        f"sum(size) OVER ({in_order}) - sum(size) OVER ({in_order} RANGE CURRENT ROW) AS below",
        f"sum(size) OVER ({in_order}) AS upto",
        f"sum(size) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )


def _rank_by_windows(
    tallies: DataFrame, column: Sequence[str], landmarks: Mapping[str, str]
) -> DataFrame:
    """For months of which one column fits a task."""
    marks = (
        f"{mark} OVER (PARTITION BY {', '.join(column)}) AS {name}"
        for name, mark in landmarks.items()
    )
    return (
        _with_cumulative_counts(tallies, column)
        .withColumnRenamed("total", "n")
        .selectExpr("*", *marks)
    )


def _rank_by_slices(tallies: DataFrame, landmarks: Mapping[str, str]) -> DataFrame:
    """For months of any size: rank within ranges of values, and add the counts of the ranges below."""
    sizes = GroupSizes.measure(tallies, _CROSS_SECTION_KEY)
    in_slice = [*_CROSS_SECTION_KEY, "slice"]
    located, n_slices = with_slices(tallies, _CROSS_SECTION_KEY, sizes)
    in_column = f"PARTITION BY {', '.join(_CROSS_SECTION_KEY)}"
    start = f"sum(size) OVER ({in_column} ORDER BY slice) - size AS start"
    n = f"sum(size) OVER ({in_column}) AS n"
    counts = materialize(
        located.groupBy(in_slice)
        .agg(F.expr("sum(size) AS size"))
        .selectExpr(*in_slice, start, n)
    )
    ranked = materialize(
        _with_cumulative_counts(located, in_slice)
        .join(broadcast_if_small(counts, n_slices), in_slice)
        .selectExpr(
            *VALUE_COUNT_KEY,
            "value",
            "n",
            "start + below AS below",
            "start + upto AS upto",
        )
    )
    marks = ranked.groupBy(_CROSS_SECTION_KEY).agg(
        *(F.expr(f"{mark} AS {name}") for name, mark in landmarks.items())
    )
    return ranked.join(broadcast_if_small(marks, sizes.groups), _CROSS_SECTION_KEY)
