"""Tiered thresholds based on the size of the measured value."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from firmwatch.functions.numbers import THRESHOLD

Number = int | float | str | Decimal


def _to_decimal(number: Number) -> Decimal:
    return Decimal(str(number))


@dataclass(frozen=True)
class Bands:
    """Relative change thresholds by size band.

    ``above`` maps each band's exclusive lower bound to its threshold; the highest matching bound
    applies. Sizes that match no band use ``otherwise``, or ``otherwise_falling`` if it is set
    and the change is negative.
    """

    above: Mapping[Number, Number]
    otherwise: Number
    otherwise_falling: Number | None = None

    def __post_init__(self) -> None:
        for value in (
            *self.above.values(),
            self.otherwise,
            self.otherwise_falling or 0,
        ):
            threshold = _to_decimal(value)
            if not 0 <= threshold < 100 or threshold != round(threshold, 2):
                raise ValueError(
                    f"a threshold lies in [0, 100) and has 2 places, unlike {value}"
                )


def band_threshold(bands: Bands, size_col: str, change_col: str) -> Column:
    """Return the threshold that applies to the values in ``size_col`` and ``change_col``.

    The bands are compiled to a CASE expression to avoid a lookup join.
    """
    tiers = sorted(
        (_to_decimal(bound), _to_decimal(value)) for bound, value in bands.above.items()
    )
    branches = [
        f"WHEN `{size_col}` > {bound:f} THEN {value:f}"
        for bound, value in reversed(tiers)
    ]
    if bands.otherwise_falling is not None:
        branches.append(
            f"WHEN `{change_col}` < 0 THEN {_to_decimal(bands.otherwise_falling):f}"
        )
    branches.append(f"WHEN true THEN {_to_decimal(bands.otherwise):f}")
    return expr(f"CAST(CASE {' '.join(branches)} END AS {THRESHOLD})")
