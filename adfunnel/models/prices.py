"""Estimates tier thresholds and yearly price growth, for revising the manually maintained price tiers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    log,
    percentile_approx,
    struct,
)

from adfunnel.config import PROPERTY_SEGMENT_RULES, SegmentRules
from adfunnel.functions.frames import create_literal_table
from adfunnel.functions.scalars import map_literal_values
from adfunnel.sources.schemas import JOIN_KEYS

PRICE_CELL_KEYS = JOIN_KEYS["price_tiers"]
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def filter_priced_ads(ads: DataFrame) -> DataFrame:
    """Return listings with a positive, finite price."""
    return ads.filter((col("price") > 0) & (col("price") < float("inf")))


def compute_price_terciles(
    ads: DataFrame, group_cols: Sequence[str] = (*PRICE_CELL_KEYS, "approval_year")
) -> DataFrame:
    """Compute approximate price terciles per group, using mergeable quantile sketches of bounded size."""
    terciles = percentile_approx("price", [1 / 3, 2 / 3], QUANTILE_ACCURACY)
    aggregates = [
        count("*").alias("ads"),
        terciles[0].alias("lower_tercile"),
        terciles[1].alias("upper_tercile"),
    ]
    return filter_priced_ads(ads).groupBy(*group_cols).agg(*aggregates)


def _build_year_equations(ads: DataFrame) -> DataFrame:
    """Build the normal equations for the year effects, after absorbing the cell fixed effects.

    This leaves one small linear system per area, regardless of the number of cells and listings, with a row
    for each year and each `other_year` that shares a cell with it.
    """
    per_year = ads.groupBy(
        "area", *PRICE_CELL_KEYS, col("approval_year").alias("year")
    ).agg(count("*").alias("n"), F.sum(log("price")).alias("log_sum"))
    cells = per_year.groupBy("area", *PRICE_CELL_KEYS).agg(
        collect_list(struct("year", "n", "log_sum")).alias("years"),
        F.sum("n").alias("cell_n"),
        (F.sum("log_sum") / F.sum("n")).alias("cell_mean"),
    )
    return (
        cells.select("*", inline("years"))
        .withColumn("other", explode("years"))
        .groupBy("area", "year", col("other.year").alias("other_year"))
        .agg(
            expr("sum(n) AS ads"),
            expr("sum(n / cell_n * other.n) AS coupling"),
            expr("sum(log_sum - n * cell_mean) AS excess"),
        )
    )


def _solve_year_factors(terms: Sequence[Row], base_year: int) -> dict[int, float]:
    """Solve for the price factors of the years transitively connected to `base_year` through shared cells."""
    connected, expanded = set(), {base_year}
    while expanded != connected:
        connected, expanded = expanded, expanded | {
            term.other_year for term in terms if term.year in expanded
        }
    year_index = {year: i for i, year in enumerate(sorted(connected - {base_year}))}
    matrix = np.zeros((len(year_index), len(year_index)))
    rhs = np.zeros(len(year_index))
    for term in terms:
        if term.year in year_index and term.other_year in year_index:
            row = year_index[term.year]
            column = year_index[term.other_year]
            matrix[row, column] = -term.coupling
            if row == column:
                matrix[row, row] += term.ads
                rhs[row] = term.excess
    return {
        base_year: 1.0,
        **dict(zip(year_index, np.exp(np.linalg.solve(matrix, rhs)).tolist())),
    }


def fit_uplifts(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Estimate each approval year's price `factor` relative to the base year, for eligible listings.

    Log price is regressed on cell and year fixed effects, so a shift in the mix of cities or categories
    isn't mistaken for growth. A city with a city-specific uplift is fitted as a separate `area`.
    The factor is null for a year that isn't connected to the base year through shared cells.
    """
    area_by_city = {
        city: rules.regions.get(city, city)
        for uplift in rules.uplifts
        for city in uplift.city_factors
    }
    valid_ads = filter_priced_ads(ads).dropna(subset=["city_name", *PRICE_CELL_KEYS])
    terms = _build_year_equations(
        valid_ads.withColumn(
            "area", map_literal_values(col("city_name"), area_by_city, "other")
        )
    ).collect()
    factors = {
        area: _solve_year_factors(
            [term for term in terms if term.area == area], rules.base_year
        )
        for area in {term.area for term in terms}
    }
    rows = [
        (t.area, t.year, t.ads, factors[t.area].get(t.year))
        for t in terms
        if t.year == t.other_year
    ]
    return create_literal_table(
        ads.sparkSession,
        rows,
        "area string, approval_year int, ads bigint, factor double",
    )
