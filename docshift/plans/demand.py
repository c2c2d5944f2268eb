"""What each product will sell next, from its order history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import shared_dir


def demand_forecast(products: DataFrame, order_headers: DataFrame, order_details: DataFrame, days: int = 90,
                    spans: Sequence[int] = (2, 4, 8)) -> DataFrame:
    """Per product: the quantity ``sold`` in the last ``days`` days, a ``backtest`` that forecasts it from earlier orders
    alone, the ``forecast`` for the next ``days`` days, and what the stock is short of.

    A forecast is a product's mean quantity over the latest periods of ``days`` days. How many periods, one of ``spans``,
    is the number that would have forecast the two periods before best, over all products. A history shorter than that
    is averaged over the days it has. Orders without a date are left out; without orders all quantities are 0.

    The lines are read once and reduced to one row per product on the map side; only the errors reach the driver.
    """
    first, last = order_headers.agg(F.min("orderDate"), F.max("orderDate")).first()
    history = (last - first).days + 1 if last else 0
    dated = order_headers.select("orderNumber", F.floor(F.datediff(F.lit(last).cast("date"), "orderDate") / days).alias("period"))
    sales = order_details.select("orderNumber", "productCode", "quantityOrdered").join(dated, "orderNumber")

    def quantity(newest: int, oldest: int) -> Column:
        """Sold from period ``oldest`` to ``newest``; 0 is the last one before the end of the history."""
        return F.sum(F.when(F.col("period").between(newest, oldest), F.col("quantityOrdered")))

    sold = [quantity(p, p).alias(f"sold{p}") for p in range(3)]
    means = [(quantity(p + 1, p + span) * days / max(min(span * days, history - (p + 1) * days), 1)).alias(f"mean{p}of{span}")
             for p in range(-1, 3) for span in spans]
    shared_dir(products.sparkSession)
    figures = (products.select("productCode", "quantityInStock")
               .join(sales.groupBy("productCode").agg(*sold, *means), "productCode", "left")
               .na.fill(0, [f"sold{p}" for p in range(3)] + [f"mean{p}of{s}" for p in range(-1, 3) for s in spans]).checkpoint())
    errors = figures.agg(*[F.sum(F.abs(F.col(f"sold{p}") - F.col(f"mean{p}of{s}"))).alias(f"{p}of{s}") for p in range(3) for s in spans]).first()

    def forecast(period: int) -> Column:
        best = min(spans, key=lambda s: (errors[f"{period + 1}of{s}"] or 0) + (errors[f"{period + 2}of{s}"] or 0))
        return F.round(F.col(f"mean{period}of{best}")).cast("bigint")

    return figures.select("productCode", "quantityInStock", F.col("sold0").alias("sold"), forecast(0).alias("backtest"),
                          forecast(-1).alias("forecast"),
                          F.greatest(forecast(-1) - F.coalesce("quantityInStock", F.lit(0)), F.lit(0)).cast("bigint").alias("shortfall"))
