"""Looking ahead: how refunds of a sale month build up, and how many units will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, month_start, pct
from shoplens.operators.buyers import months_between
from shoplens.schemas import MONEY_SUM


def refund_maturity(fact_order_items: DataFrame, fact_refunds: DataFrame) -> DataFrame:
    """Refunded share of each sale month by months since the sale.

    Each sale month has a row for every age up to that of the latest refund of all, so months are
    compared at equal age. A refund dated before its sale month has age 0.
    """
    sold = (fact_order_items.groupBy(month_start("order_date").alias("sale_month"))
            .agg(money_sum("gross_revenue_usd").alias("gross_revenue_usd")))
    refunds = (fact_refunds.groupBy(month_start("order_date").alias("sale_month"),
                                    F.greatest(months_between("order_date", "refund_date"), F.lit(0))
                                    .alias("months_later"))
               .agg(money_sum("refund_amount_usd").alias("refunded"), F.max("refund_date").alias("latest")))
    latest = refunds.agg(F.max("latest")).scalar()
    oldest = F.greatest(months_between("sale_month", latest), F.lit(0))
    to_date = Window.partitionBy("sale_month").orderBy("months_later")
    return (sold.withColumn("months_later", F.explode(F.sequence(F.lit(0), oldest)))
            .join(refunds, ["sale_month", "months_later"], "left")
            .withColumn("refunds_usd", F.coalesce("refunded", F.lit(0)).cast(MONEY_SUM))
            .withColumn("refunds_to_date_usd", F.sum("refunds_usd").over(to_date).cast(MONEY_SUM))
            .select("sale_month", "months_later", "gross_revenue_usd", "refunds_usd", "refunds_to_date_usd",
                    pct("refunds_to_date_usd", "gross_revenue_usd").alias("refunded_pct")))


# Months of sales that a trend is drawn from, and the fewest that allow one.
TREND_MONTHS = 12
FEWEST_FOR_TREND = 6


def seasonal_index(monthly: DataFrame) -> DataFrame:
    """How far each month of the year lies above or below its surroundings, 1 on average.

    ``monthly`` has ``month`` and ``units`` of the whole shop, one row per month. Each month is
    compared with the average of the twelve months around it.
    """
    order = Window.orderBy("month")
    around = [order.rowsBetween(-6, 5), order.rowsBetween(-5, 6)]
    level = sum(F.when(F.count("*").over(w) == 12, F.avg("units").over(w)) for w in around) / 2
    per_month = (monthly.withColumn("ratio", F.try_divide("units", level)).where("ratio is not null")
                 .groupBy(F.month("month").alias("month_number")).agg(F.avg("ratio").alias("season")))
    mean = per_month.agg(F.avg("season")).scalar()
    return per_month.withColumn("season", F.try_divide("season", mean))


def demand_forecast(fact_order_items: DataFrame, products: DataFrame, horizon: int = 12) -> DataFrame:
    """Units of each product expected in each of the next ``horizon`` months.

    Sales by order month, less the shop's seasons, give each product's trend over its last
    twelve months; the trend is carried on and the seasons are put back. Products with less than six
    months of sales keep their average. A last month that isn't over is left out and forecast.
    ``units_year_before`` is what sold in the same month a year earlier, and ``is_peak``
    marks the product's strongest month ahead.
    """
    sold = (fact_order_items.groupBy("product_id", month_start("order_date").alias("month"))
            .agg(F.count("*").alias("units"), F.max("order_date").alias("latest")))
    latest = sold.agg(F.max(F.date_add("latest", 1))).scalar()
    ahead = F.trunc(latest, "month")  # the first month that isn't over
    one_month = F.expr("interval 1 month")
    past = (sold.groupBy("product_id").agg(F.min("month").alias("first")).where(F.col("first") < ahead)
            .select("product_id", F.explode(F.sequence("first", F.add_months(ahead, -1), one_month)).alias("month"))
            .join(sold.drop("latest"), ["product_id", "month"], "left").fillna(0, "units"))
    seasons = seasonal_index(past.groupBy("month").agg(F.sum("units").alias("units")))

    def with_season(df: DataFrame) -> DataFrame:
        return (df.withColumn("month_number", F.month("month")).join(F.broadcast(seasons), "month_number", "left")
                .fillna(1.0, "season").withColumn("t", months_between(ahead, "month")))

    level = F.try_divide("units", "season")
    trends = (with_season(past).where(F.col("t") >= -TREND_MONTHS).groupBy("product_id")
              .agg(F.count("*").alias("n"), F.avg(level).alias("mean"),
                   F.regr_slope(level, F.col("t")).alias("slope"),
                   F.regr_intercept(level, F.col("t")).alias("start")))
    months = F.explode(F.sequence(ahead, F.add_months(ahead, horizon - 1), one_month))
    line = F.when(F.col("n") >= FEWEST_FOR_TREND, F.col("start") + F.col("slope") * F.col("t")).otherwise(F.col("mean"))
    names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    before = sold.select("product_id", F.add_months("month", 12).alias("month"),
                         F.col("units").alias("units_year_before"))
    best = Window.partitionBy("product_id").orderBy(F.desc("forecast_units"), "month")
    return (with_season(trends.withColumn("month", months))
            .withColumn("forecast_units", F.greatest(line, F.lit(0.0)) * F.col("season"))
            .join(before, ["product_id", "month"], "left").join(names, "product_id", "left")
            .select("product_id", "product_name", "month", "forecast_units", "units_year_before",
                    (F.row_number().over(best) == 1).alias("is_peak")))
