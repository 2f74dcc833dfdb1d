"""The ordinary range of a value, found by removing outliers until none is left."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmwatch.storage.scratch import materialize

# Values are cut into three limbs of ten digits, whose products can be summed in a decimal.
_LIMB = 10**10
_LIMBS = range(3)

_LIMITS_SCHEMA = "observations bigint, kept bigint, rounds int, lower_limit double, upper_limit double"


@dataclass(frozen=True)
class _Moments:
    """Exact sums over a group of whole numbers."""

    count: int
    total: int
    squares: int
    least: int
    greatest: int

    @property
    def _scatter(self) -> int:
        """The sample variance times ``count * (count - 1)``."""
        return self.count * self.squares - self.total**2

    def ordinary(self, deviations: int) -> tuple[int, int]:
        """The least and greatest whole number within so many deviations of the mean."""
        reach = math.isqrt(
            deviations**2 * self.count * self._scatter // max(self.count - 1, 1)
        )
        return -((reach - self.total) // self.count), (self.total + reach) // self.count

    def limits(self, deviations: int, scale: int) -> tuple[float | None, float | None]:
        """The mean minus and plus so many deviations; a single value has none."""
        if self.count == 1:
            return None, None
        mean = self.total / self.count
        reach = deviations * math.sqrt(self._scatter / (self.count * (self.count - 1)))
        return (mean - reach) / 10**scale, (mean + reach) / 10**scale


def _compute_moments(
    histogram: DataFrame, keys: Sequence[str]
) -> dict[tuple, _Moments]:
    limbs = [f"decimal(units % {_LIMB ** (i + 1)} DIV {_LIMB**i})" for i in _LIMBS]
    pairs = [(i, j) for i in _LIMBS for j in _LIMBS]
    products = ", ".join(
        f"sum(decimal_copies * {limbs[i]} * {limbs[j]})" for i, j in pairs
    )
    sums = (
        histogram.withColumn("decimal_copies", col("copies").cast("decimal(15)"))
        .groupBy(struct(*keys).alias("group"))
        .agg(
            expr("sum(copies) AS copies"),
            expr("sum(decimal_copies * units) AS total"),
            expr(f"array({products}) AS products"),
            expr("min(units) AS least"),
            expr("max(units) AS greatest"),
        )
    )
    return {
        tuple(row.group): _Moments(
            row.copies,
            int(row.total),
            sum(
                int(product) * _LIMB ** sum(pair)
                for pair, product in zip(pairs, row.products)
            ),
            int(row.least),
            int(row.greatest),
        )
        for row in sums.collect()
    }


def _create_group_df(
    histogram: DataFrame, keys: Sequence[str], columns: str, rows: list
) -> DataFrame:
    """A few rows of ``keys`` and further ``columns``, through Arrow so their size is known."""
    schema = StructType([*histogram.select(*keys).schema, *StructType.fromDDL(columns)])
    named = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(named, to_arrow_schema(schema))
    return histogram.sparkSession.createDataFrame(table, schema)


def compute_sigma_clipped_limits(
    rows: DataFrame, keys: Sequence[str], value: str, deviations: int = 3
) -> DataFrame:
    """Per group, the mean of a decimal ``value`` plus and minus some deviations, outliers removed.

    Values further than that from the mean are removed for good, again and again, until none is.
    What remains of a group is always a range, so each pass is one filtered aggregation over a
    stored histogram. Its sums are exact: a value right on the limit stays, on any cluster.

    Only a few numbers per group leave the executors, and the groups must be few, such as the
    bands of the rules.
    """
    scale = rows.schema[value].dataType.scale
    units = expr(f"CAST(`{value}` * {10**scale} AS DECIMAL(30)) AS units")
    counted = (
        rows.dropna(subset=value).groupBy(*keys, units).agg(expr("count(*) AS copies"))
    )
    histogram = materialize(counted, "histogram")

    passes: dict[tuple, list[_Moments]] = {}
    unsettled = histogram
    while True:
        ranges = []
        for group, moments in _compute_moments(unsettled, keys).items():
            passes.setdefault(group, []).append(moments)
            low, high = moments.ordinary(deviations)
            if moments.least < low or high < moments.greatest:
                ranges.append(
                    (*group, max(low, moments.least), min(high, moments.greatest))
                )
        if not ranges:
            break
        kept = _create_group_df(
            histogram, keys, "low decimal(30), high decimal(30)", ranges
        )
        kept = kept.select(struct(*keys).alias("group"), "low", "high")
        unsettled = histogram.join(kept, struct(*keys) == col("group"))
        unsettled = unsettled.where("units BETWEEN low AND high")

    limits = [
        (
            *group,
            each[0].count,
            each[-1].count,
            len(each) - 1,
            *each[-1].limits(deviations, scale),
        )
        for group, each in passes.items()
    ]
    return _create_group_df(histogram, keys, _LIMITS_SCHEMA, limits)
