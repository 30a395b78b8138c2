"""Column expressions used by the operators and models.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from forecourt.functions.dates import day_from_key, day_key
from forecourt.functions.prices import (
    coordinate_from_text,
    exact_mean,
    exact_mean_pounds,
    failed_number_text,
    is_number_text,
    out_of_range,
    pence_to_pounds,
    price_from_text,
)

__all__ = [
    "coordinate_from_text",
    "day_from_key",
    "day_key",
    "exact_mean",
    "exact_mean_pounds",
    "failed_number_text",
    "is_number_text",
    "out_of_range",
    "pence_to_pounds",
    "price_from_text",
]
