"""Numeric parsing and arithmetic in which a missing value is always null, never NaN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from rankfold.functions.names import quote_identifier

# An ASCII decimal with optional sign, point, exponent and padding. Possessive quantifiers keep the
# match linear on very long fields.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(field.name)}, NULL) AS {quote_identifier(field.name)}"
                if isinstance(field.dataType, DoubleType)
                else quote_identifier(field.name)
            )
            for field in df.schema
        )
    )


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double; ``NA``, ``inf``, ``1,25`` and ``1e999`` become null."""
    return f"nullif(nullif({_try_cast_double(text)}, double('inf')), double('-inf'))"


def parse_decimal_array(texts: str) -> str:
    """Element-wise :func:`parse_decimal`. Inlining dozens of scalar calls would exceed codegen size limits."""
    return f"transform(transform({texts}, text -> {_try_cast_double('text')}), x -> IF(abs(x) < double('inf'), x, NULL))"


def _try_cast_double(text: str) -> str:
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def count_below(thresholds: str, value: str, max_thresholds: int) -> str:
    """Count the thresholds strictly below ``value`` in an array of at most ``max_thresholds`` elements.

    The comparisons are unrolled because a higher-order function would disable whole-stage codegen.
    """
    return (
        "("
        + " + ".join(
            f"IF(get({thresholds}, {i}) < {value}, 1, 0)" for i in range(max_thresholds)
        )
        + ")"
    )


def f_tail_probability(statistic: str, numerator_dof: str, denominator_dof: str) -> str:
    """Compute the upper-tail probability (p-value) of an F statistic with the given degrees of freedom."""
    return (
        "double(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"double(({denominator_dof}) / (({denominator_dof}) + ({numerator_dof}) * ({statistic}))), "
        f"double({denominator_dof}) / 2, double({numerator_dof}) / 2))"
    )
