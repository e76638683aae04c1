"""Per-line revenue and delivery measures as Spark ``Column`` expressions.

All of them are built-in expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplier_mart.functions.schemas import MONEY, RATE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_revenue(price) -> Column:
    """Gross revenue is the extended price as money, decimal(18,2)."""
    return _col(price).cast(MONEY)


def net_revenue(price, discount) -> Column:
    """Price times (1 - discount), exact in decimals; tax never enters.

    Both inputs are cast first (money and rate), giving decimal(30,8);
    NULL when either is NULL.
    """
    return _col(price).cast(MONEY) * (F.lit(1) - _col(discount).cast(RATE))


def on_time_flag(receipt, commit) -> Column:
    """1 when the arrival is on or before the committed date, else 0.

    A NULL date gives 0, so this flag and ``late_flag`` are not complements.
    """
    return F.when(_col(receipt) <= _col(commit), F.lit(1)).otherwise(F.lit(0))


def late_flag(receipt, commit) -> Column:
    """1 when the arrival is after the committed date, else 0 (NULL gives 0)."""
    return F.when(_col(receipt) > _col(commit), F.lit(1)).otherwise(F.lit(0))


def signed_delay_days(receipt, commit) -> Column:
    """Calendar days from commit to receipt; negative when early, NULL if a date is."""
    return F.datediff(_col(receipt), _col(commit))


def delay_days(receipt, commit, signed: bool = False) -> Column:
    """Delivery delay in days.

    Unsigned (the stored mart measure): floored at zero, and 0 when a date is
    NULL, because ``greatest`` skips NULL arguments.  Signed: see
    :func:`signed_delay_days`.
    """
    d = signed_delay_days(receipt, commit)
    return d if signed else F.greatest(d, F.lit(0))


def normalized_text(c) -> Column:
    """Trim, collapse inner white space to one blank and upper-case.

    Used to reconcile spellings such as ``' Rail'``, ``'air'`` and
    ``'EXPRESS  AIR'``.  NULL stays NULL.
    """
    return F.upper(F.regexp_replace(strip_space(c), r"\s+", " "))


def trimmed_upper(c) -> Column:
    """Trim surrounding white space (blanks, tabs, line breaks) and upper-case."""
    return F.upper(strip_space(c))


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def safe_ratio(num, den) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
