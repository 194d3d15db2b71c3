"""Fail-fast enforcement of verdict columns.

The soak job's checks return every row with a verdict. In strict mode the
job must instead stop at the first failing row. ``assert_true`` raises inside
the task that meets the row; it is placed in a filter, because Catalyst prunes
an unused projected column and the assertion would never run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enforce(df: DataFrame, ok: Column | str, message: str) -> DataFrame:
    """Return ``df`` unchanged, failing the job on the first row whose ``ok`` is not true."""
    ok_col = F.col(ok) if isinstance(ok, str) else ok
    return df.where(F.assert_true(F.coalesce(ok_col, F.lit(False)), F.lit(message)).isNull())
