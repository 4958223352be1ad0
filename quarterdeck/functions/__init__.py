"""Column functions: dates, bank metrics, bands and JSON field access.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage codegen.
"""

from quarterdeck.functions.dates import (
    compact_date,
    fiscal_quarter,
    iso_date,
    quarter_number,
    us_date,
)
from quarterdeck.functions.metrics import (
    annualized_margin,
    band,
    delta,
    nan_to_null,
    net_interest_income,
    npl_ratio,
    pct_change,
    safe_divide,
)

__all__ = [
    "annualized_margin",
    "band",
    "compact_date",
    "delta",
    "fiscal_quarter",
    "iso_date",
    "nan_to_null",
    "net_interest_income",
    "npl_ratio",
    "pct_change",
    "quarter_number",
    "safe_divide",
    "us_date",
]
