"""Column expressions used across the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never call Python per row.  They exist where the plain Spark function means something
slightly different from what the analyses need (empty baskets, leap-day birthdays, exact
half-up rounding of ratios, minutes between two zone-less timestamps).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basket_size(basket: ColumnOrName = "product_ids") -> Column:
    """Number of elements of a basket, repeats counted; NULL for an empty or NULL basket."""
    n = F.array_size(col(basket))
    return F.when(n > 0, n.cast("long"))


def age_years(birth: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    A birthday counts once its month and day are reached, so a 29 February birthday is
    reached on 1 March in other years.
    """
    b, a = col(birth), col(as_of)
    not_yet = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded half up (89 s -> 1, 90 s -> 2).

    The difference of two TIMESTAMP_NTZ values is an exact day-time interval; it is cast
    to decimal seconds, so no session time zone or daylight-saving rule takes part.
    """
    seconds = (col(end) - col(start)).cast("decimal(24,6)")
    return F.round(seconds / F.lit(60), 0).cast("long")


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, scale: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, computed exactly.

    ``num`` is an integer count of units of ``10**-num_scale`` (so a sum of values with two
    decimals is passed as that sum times 100 with ``num_scale=2``); ``den`` is a positive
    integer.  The quotient is taken in integer arithmetic, so no floating-point or
    intermediate decimal rounding can move a tie.  NULL when ``den`` is 0 or NULL.
    """
    n = col(num).cast("long")
    d = col(den).cast("long") * (10 ** num_scale)
    q = F.call_function("div", F.abs(n) * (2 * 10 ** scale) + d, d * 2)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    value = (F.signum(n).cast("long") * q).cast("decimal(28,0)") * unit
    return F.when(d > 0, value.cast(f"decimal({10 if scale <= 3 else 20},{scale})"))


def mean_half_up(values: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate: mean of non-NULL integer values rounded half up to ``scale`` places."""
    v = col(values)
    return ratio_half_up(F.sum(v), F.count(v), scale)


def share_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """``part * 100 / total`` as an unrounded double; NULL when the total is 0."""
    return F.try_divide((col(part) * 100).cast("double"), col(total).cast("double"))


def exact_mean(values: ColumnOrName) -> Column:
    """Aggregate: unrounded mean as a double, from the exact sum (decimals stay exact)."""
    v = col(values)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def iso_weekday(t: ColumnOrName) -> Column:
    """ISO day of the week, Monday = 1 to Sunday = 7."""
    return (F.weekday(col(t)) + 1).cast("int")


def is_weekend(t: ColumnOrName) -> Column:
    return F.weekday(col(t)) >= 5


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ISO text, constant-folded so scans can push it down."""
    return F.lit(text).cast("timestamp_ntz")


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson correlation over rows where both values are present.

    NULL with fewer than two such rows or when either variance is zero, instead of the
    error or NaN that a plain division would give.
    """
    both = col(x).isNotNull() & col(y).isNotNull()
    xx = F.when(both, col(x).cast("double"))
    yy = F.when(both, col(y).cast("double"))
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))


def unordered_pairs(items: ColumnOrName) -> Column:
    """All pairs ``(a, b)`` with ``a`` before ``b`` in a sorted, duplicate-free array.

    Returns an array of structs ``{a, b}``; built with higher-order functions inside the
    row, so a basket's pairs never need a self join.
    """
    arr = col(items)
    return F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.array_size(arr), F.lit(1))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )


def labels(*checks: tuple[Column, str]) -> Column:
    """Array of the labels whose condition holds (for one-row-per-issue reports)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.filter(arr, lambda x: x.isNotNull())


_EPOCH = "1970-01-01 00:00:00"
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def wall_micros(t: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, whatever the session's time zone."""
    return ((col(t) - ntz(_EPOCH)).cast("decimal(24,6)") * 1_000_000).cast("long")


def from_wall_micros(micros: ColumnOrName) -> Column:
    """The zone-less time that ``wall_micros`` turned into ``micros``."""
    return ntz(_EPOCH) + F.make_dt_interval(secs=(col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
