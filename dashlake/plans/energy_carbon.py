"""What renewable claims and fuels say about a zone's carbon.

Claims over longer periods let surplus of one hour cover shortfall of another;
the half-hourly match doesn't.  Fuel factors spread the measured carbon
intensity over the fuels that ran.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashlake.functions.arith import ratio
from dashlake.operators.reshape import unpivot_members
from dashlake.plans import energy

# Claim periods from short to long, with the columns that tell one period from the next.
CLAIM_PERIODS = {"hour": ["year", "month", "day", "hour"], "day": ["year", "month", "day"], "month": ["year", "month"], "year": ["year"]}


def match_by_claim_period(current: DataFrame) -> DataFrame:
    """The match per zone and year when surplus may cover shortfall within each half hour, hour, day, month or year.

    Each period's sums come from those of the next shorter one, so the intervals
    are read once and every further step adds up far fewer rows.
    """
    ts = F.col("interval_start")
    rows = current.select(
        "zone_id", F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        (energy.load_mw() * energy.HALF_HOUR_H).alias("load_mwh"), (energy.renewable_mw() * energy.HALF_HOUR_H).alias("renewable_mwh"),
        (energy.matched_mw() * energy.HALF_HOUR_H).alias("matched_half_hour"))
    matched = {"half_hour": "matched_half_hour"}
    for period, parts in CLAIM_PERIODS.items():
        rows = rows.groupBy("zone_id", *parts).agg(*[F.sum(c).alias(c) for c in ("load_mwh", "renewable_mwh", *matched.values())]).withColumn(
            f"matched_{period}", F.least("load_mwh", "renewable_mwh"))
        matched[period] = f"matched_{period}"
    return unpivot_members(rows, ["zone_id", "year"], [
        {"claim_period": period, "load_mwh": F.col("load_mwh"), "matched_mwh": F.col(c), "match_ratio": ratio(c, "load_mwh"),
         "overstated_pp": 100 * (ratio(c, "load_mwh") - ratio("matched_half_hour", "load_mwh"))} for period, c in matched.items()])


def nonnegative_factors(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The factors x >= 0 with the least squares error, from sums of products of the inputs with each other and the target.

    Starts from zero and lets in the input that lowers the error fastest.  When
    a factor would turn negative, the step ends where it reaches zero and that
    input leaves again.
    """
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
    a, b = products / np.outer(scale, scale), targets / scale
    x, used = np.zeros(len(b)), np.zeros(len(b), bool)
    limit = 1e-12 * max(np.abs(b).max(initial=0), 1e-300)
    for _ in range(30 * len(b)):
        slope = np.where(used, -np.inf, b - a @ x)
        best = int(slope.argmax())
        if slope[best] <= limit:
            break
        used[best] = True
        while True:
            wanted = np.zeros(len(b))
            wanted[used] = np.linalg.lstsq(a[np.ix_(used, used)], b[used], rcond=1e-13)[0]
            negative = used & (wanted <= 0)
            if not negative.any():
                x = wanted
                break
            step = min(1.0, float((x[negative] / (x[negative] - wanted[negative] + 1e-300)).min()))
            x = x + step * (wanted - x)
            gone = used & (x <= 1e-14)
            used &= ~(gone if gone.any() else negative)
            x[~used] = 0
    return x / scale


def fuel_carbon_factors(current: DataFrame) -> DataFrame:
    """How much carbon each fuel adds per kWh in every zone, in constant factors that fit its carbon intensity best.

    Spark adds up the products of all pairs of fuels per zone; the fit needs
    nothing but these 66 sums.
    """
    fuels = energy.FUEL_NAMES
    mw = F.aggregate(F.array(*fuels), F.lit(0.0), lambda total, x: total + x)
    # NULL if any of the values is, so that the sums skip the interval.
    target = F.col("carbon_intensity") * mw
    whole = target.isNotNull()
    pairs = [(i, j) for i in range(len(fuels)) for j in range(i, len(fuels))]
    sums = current.groupBy("zone_id").agg(
        F.count(F.when(whole, 1)).alias("intervals"), F.array(*[F.sum(F.when(whole, F.col(fuels[i]) * F.col(fuels[j]))) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(F.col(f) * target) for f in fuels]).alias("targets"), F.array(*[F.sum(f) * energy.HALF_HOUR_H for f in fuels]).alias("mwh")).where("intervals > 0")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = []
            for products, targets in zip(batch.column("products").to_pylist(), batch.column("targets").to_pylist()):
                matrix = np.zeros((len(fuels), len(fuels)))
                for (i, j), value in zip(pairs, products):
                    matrix[i, j] = matrix[j, i] = value
                factors.append(nonnegative_factors(matrix, np.array(targets)).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("zone_id"), batch.column("mwh"), pa.array(factors, pa.list_(pa.float64()))], ["zone_id", "mwh", "factors"])

    solved = sums.select("zone_id", "products", "targets", "mwh").mapInArrow(solve, "zone_id bigint, mwh array<double>, factors array<double>")
    return unpivot_members(solved, ["zone_id"], [
        {"fuel": f, "factor": F.col("factors")[i], "mwh": F.col("mwh")[i], "tco2": F.col("factors")[i] * F.col("mwh")[i] / 1000} for i, f in enumerate(fuels)])
