"""Scalar column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physical validity bounds of the logger channels, inclusive (unit in the name).
CHANNEL_BOUNDS = {
    "dc_current": (0.0, 100.0),    # A
    "dc_voltage": (0.0, 1500.0),   # V
    "ac_power": (0.0, 100.0),      # kW
}
CHANNELS = ("dc_current", "dc_voltage", "ac_power")

# A reading stands for five minutes of output: kW * 5 min / 60000 gives MWh.
INTERVAL_MINUTES = 5
MINUTES_PER_MWH_KW = 60000

# Readings before this instant come from loggers whose clock was reset.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def valid_value(c: Column | str, lo: float, hi: float) -> Column:
    """NaN and values outside ``[lo, hi]`` become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi)), F.lit(None).cast("double")).otherwise(c)


def is_nulled(c: Column | str, lo: float, hi: float) -> Column:
    """True when a non-null value is turned NULL by :func:`valid_value`."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi)))


def dc_power_kw(voltage: Column | str = "dc_voltage", current: Column | str = "dc_current") -> Column:
    """DC power in kW from volts and amps."""
    v = F.col(voltage) if isinstance(voltage, str) else voltage
    i = F.col(current) if isinstance(current, str) else current
    return v * i / F.lit(1000.0)


def interval_energy_mwh(power_kw: Column | str, minutes: int = INTERVAL_MINUTES) -> Column:
    """Energy of one reading in MWh, the interval being a constant."""
    p = F.col(power_kw) if isinstance(power_kw, str) else power_kw
    return p * F.lit(minutes) / F.lit(MINUTES_PER_MWH_KW)


def efficiency_ratio(ac: Column | str = "ac_power", dc_kw: Column | None = None,
                     min_dc_kw: float = 0.1) -> Column:
    """AC/DC ratio where DC power is strictly above ``min_dc_kw``, else NULL."""
    a = F.col(ac) if isinstance(ac, str) else ac
    p = dc_power_kw() if dc_kw is None else dc_kw
    return F.when((p > F.lit(min_dc_kw)) & a.isNotNull(), a / p)


def zero_pad(n: Column | str, width: int = 2) -> Column:
    """Integer as text, zero-padded to ``width`` digits (wider numbers in full)."""
    s = (F.col(n) if isinstance(n, str) else n).cast("string")
    # lpad would truncate a longer number, so only pad the short ones.
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def device_label(n: Column | str) -> Column:
    """Short display label such as ``Inv 05``."""
    return F.concat(F.lit("Inv "), zero_pad(n))


def device_name(n: Column | str) -> Column:
    """Long display name such as ``Inverter 05``."""
    return F.concat(F.lit("Inverter "), zero_pad(n))


def channel_prefix(n: Column | str) -> Column:
    """Column-name prefix of an inverter in a wide export, such as ``inv_05_``."""
    return F.concat(F.lit("inv_"), zero_pad(n), F.lit("_"))


def month_label(d: Column | str) -> Column:
    """English month name and year, such as ``March 2024``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "MMMM yyyy")
