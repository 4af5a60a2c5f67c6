"""Tariffs for rating voice and data usage.

Jobs sum seconds and bytes as integers and then rate the totals, so amounts do not depend on
Spark's aggregation order.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.functions.numbers import EXACT_INTEGER_TYPE, zero_if_null

MONEY_TYPE = "decimal(20,2)"


@dataclass(frozen=True)
class Tariff:
    """Per-second and per-byte rates with no minimum charge. Null quantities are treated as zero."""

    zar_per_minute: float = 1.0
    zar_per_gb: float = 49.0
    bytes_per_gb: int = 10**9

    def voice_cost(self, seconds: Column | str) -> Column:
        """Return the unrounded voice cost in ZAR."""
        return zero_if_null(seconds) / 60.0 * self.zar_per_minute

    def data_cost(self, num_bytes: Column | str) -> Column:
        """Return the unrounded data cost in ZAR."""
        return zero_if_null(num_bytes) / float(self.bytes_per_gb) * self.zar_per_gb

    def cost(self, seconds: Column | str, num_bytes: Column | str) -> Column:
        """Return the unrounded total of voice and data costs in ZAR."""
        return self.voice_cost(seconds) + self.data_cost(num_bytes)

    def voice_charge(self, seconds: Column | str) -> Column:
        """Compute the exact voice cost and round it to cents, half away from zero."""
        return _compute_rounded_cost(seconds, self._per_second)

    def data_charge(self, num_bytes: Column | str) -> Column:
        """Compute the exact data cost and round it to cents, half away from zero."""
        return _compute_rounded_cost(num_bytes, self._per_byte)

    def units(self, seconds: Column | str, num_bytes: Column | str) -> Column:
        """Return the cost in integer units of ``1 / units_per_zar`` ZAR, for exact ranking and limits."""
        units_per_second = int(self._per_second * self.units_per_zar)
        units_per_byte = int(self._per_byte * self.units_per_zar)
        return (
            zero_if_null(seconds).cast(EXACT_INTEGER_TYPE) * units_per_second
            + zero_if_null(num_bytes).cast(EXACT_INTEGER_TYPE) * units_per_byte
        )

    def to_zar(self, units: Column) -> Column:
        """Convert an amount from ``units`` back to ZAR."""
        return units.cast("double") / float(self.units_per_zar)

    def units_to_reach(self, zar: float) -> int:
        """Convert ``zar`` to integer units, rounding up."""
        return ceil(Fraction(str(zar)) * self.units_per_zar)

    @property
    def units_per_zar(self) -> int:
        """The smallest scale factor that makes both the per-second and per-byte rates integers."""
        return lcm(self._per_second.denominator, self._per_byte.denominator)

    @property
    def _per_second(self) -> Fraction:
        return Fraction(str(self.zar_per_minute)) / 60

    @property
    def _per_byte(self) -> Fraction:
        return Fraction(str(self.zar_per_gb)) / self.bytes_per_gb


# Bills count a gigabyte as 10^9 bytes; live usage totals count it as 1024^3.
BILLING_TARIFF = Tariff()
LIVE_TARIFF = Tariff(bytes_per_gb=1024**3)


def _compute_rounded_cost(quantity: Column | str, unit_price: Fraction) -> Column:
    # Avoid double rounding: Spark rounds a decimal quotient before round() runs. Subtracting the remainder
    # makes the division exact, and truncating to tenths of a cent cannot cross a half-cent boundary.
    scaled = zero_if_null(quantity).cast(EXACT_INTEGER_TYPE) * (
        unit_price.numerator * 1000
    )
    tenths_of_cents = (
        scaled - scaled % unit_price.denominator
    ) / unit_price.denominator
    return F.round(tenths_of_cents / 1000, 2).cast(MONEY_TYPE)
