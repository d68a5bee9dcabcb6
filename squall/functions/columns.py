"""Column expressions shared by the operators. All are JVM-side Catalyst
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions import constants as K


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, so it must not
    survive into maxima or sorts."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def masked(value: str | Column, flag: str | Column, good: str = K.GOOD_FLAG) -> Column:
    """The value where its quality flag is exactly the good flag, else NULL."""
    return F.when(col(flag) == F.lit(good), nan_to_null(value))


def clean_state(state: str | Column) -> Column:
    return F.upper(F.trim(col(state)))


def utc_offset_minutes(state: str | Column, offsets: dict[str, int] | None = None) -> Column:
    """Offset of local standard time to UTC for a cleaned state code; NULL
    when the state has none."""
    offsets = K.STATE_UTC_OFFSET_MIN if offsets is None else offsets
    m = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col(state))


def minus_minutes(ts: str | Column, minutes: str | Column) -> Column:
    return F.timestamp_add("MINUTE", -col(minutes), col(ts))


def timestamp_ntz(y, mo, d, h, mi) -> Column:
    """Timestamp without zone from its parts; NULL for impossible dates."""
    return F.try_make_timestamp_ntz(
        col(y).cast("int"), col(mo).cast("int"), col(d).cast("int"),
        col(h).cast("int"), col(mi).cast("int"), F.lit(0).cast("decimal(16,6)"),
    )


def vapour_pressure(t: str | Column) -> Column:
    """Saturation vapour pressure in hPa (Bolton 1980)."""
    t = col(t)
    return F.lit(6.112) * F.exp(F.lit(17.67) * t / (t + F.lit(243.5)))


def relative_humidity(temp: str | Column, dewpoint: str | Column) -> Column:
    """Percent relative humidity from temperature and dew point."""
    return F.lit(100.0) * vapour_pressure(dewpoint) / vapour_pressure(temp)


def direction_change(a: str | Column, b: str | Column) -> Column:
    """Smallest angle between two bearings in degrees, 0 to 180. Adding 0.0
    turns a negative zero into zero."""
    a, b = col(a), col(b)
    return F.least(F.pmod(a - b, F.lit(360.0)), F.pmod(b - a, F.lit(360.0))) + F.lit(0.0)


def wind_u(speed: str | Column, direction: str | Column) -> Column:
    """Eastward wind component from a speed and the direction it blows from."""
    return -col(speed) * F.sin(F.radians(col(direction)))


def wind_v(speed: str | Column, direction: str | Column) -> Column:
    """Northward wind component from a speed and the direction it blows from."""
    return -col(speed) * F.cos(F.radians(col(direction)))


def storm_group(storm_type: str | Column) -> Column:
    t = col(storm_type)
    return (F.when(t.isin(*K.CONVECTIVE_CLASSES), F.lit("convective"))
            .when(t.isin(*K.NON_CONVECTIVE_CLASSES), F.lit("non-convective")))


def season(date: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in K.SEASON_BY_MONTH]), F.month(col(date)))


def class_ordinal(storm_type: str | Column, classes: list[str] | None = None) -> Column:
    classes = K.STORM_CLASSES if classes is None else classes
    m = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i + 1))])
    return F.try_element_at(m, col(storm_type))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or zero."""
    return F.try_divide(col(num), col(den))
