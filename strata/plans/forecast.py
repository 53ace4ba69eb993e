"""Forecasts of monthly sales per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.analytics import attach, dated
from strata.plans.gold import Star


def sales_forecast(star: Star, last_year: int = 2024) -> DataFrame:
    """Sales per category and month in the year after ``last_year``, and in ``last_year`` as a trial.

    Both years are forecast in the same way from the lines of earlier years
    only, so the trial's distance from ``actual_sales`` shows what to expect.
    A few bulk orders move a month's sales a lot but its number of lines only
    a little. So the forecast is made of

    - the category's lines in the year before,
    - times the growth of all lines over the year before that,
    - times the month's share of all earlier lines,
    - times the category's mean sales per line in all earlier years.

    Growth is 1 where there is no year to compare with. A category without
    lines in the year before is forecast at 0.
    """
    lines = dated(star.fact).where(F.year("order_date") <= last_year)
    per_product = lines.groupBy("product_key", F.year("order_date").alias("year"), F.month("order_date").alias("month")
                                ).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
    history = attach(per_product, star.products, "product_key", ["category"]).select(
        "*", F.explode(F.array(F.lit(last_year), F.lit(last_year + 1))).alias("forecast_year"))

    years_ago = F.col("forecast_year") - F.col("year")

    def total(column: str, which):
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0))

    per_category = history.groupBy("category", "forecast_year").agg(
        total("lines", years_ago == 1).alias("last_lines"),
        total("lines", years_ago == 2).alias("earlier_lines"),
        F.try_divide(total("sales", years_ago > 0), total("lines", years_ago > 0)).alias("line_sales"),
        F.array(*[F.struct(F.lit(m).alias("forecast_month"),
                           total("lines", (years_ago > 0) & (F.col("month") == m)).alias("month_lines"),
                           total("sales", (years_ago == 0) & (F.col("month") == m)).alias("actual"))
                  for m in range(1, 13)]).alias("months"))

    # From here on there are twelve rows for each category and year.
    year, month = Window.partitionBy("forecast_year"), Window.partitionBy("forecast_year", "forecast_month")
    growth = F.coalesce(F.try_divide(F.sum("last_lines").over(year), F.sum("earlier_lines").over(year)), F.lit(1.0))
    share = F.try_divide(F.sum("month_lines").over(month), F.sum("month_lines").over(year))
    forecast = F.col("last_lines") * growth * share * F.col("line_sales")
    return per_category.select("*", F.inline("months")).select(
        "category", "forecast_year", "forecast_month",
        F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("forecast_sales"),
        F.when(F.col("forecast_year") == last_year, F.col("actual")).alias("actual_sales"))
