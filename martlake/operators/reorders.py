"""How likely customers are to order again, learned from what they did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["pace", "silence"]


def order_history(orders: DataFrame, until: dt.date, horizon_days: int) -> DataFrame:
    """Customers with an order up to ``until``: orders and last order by then, and whether they order in the days after."""
    end = until + dt.timedelta(days=horizon_days)
    past = F.col("order_date") <= F.lit(until)
    return orders.where(F.col("order_date") <= F.lit(end)).groupBy("customer_id").agg(
        F.count_if(past).alias("orders"),
        F.max(F.when(past, F.col("order_date"))).alias("last_order"),
        F.max(~past).alias("ordered_again"),
    ).where("orders > 0")


def _features(history: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """Orders per day since the shop's first one, and weeks without an order, both as logarithms."""
    days = (until - first).days + 1
    return history.withColumn("pace", F.log(F.col("orders") / F.lit(days))).withColumn(
        "silence", F.log1p(F.floor(F.datediff(F.lit(until), "last_order") / 7)))


def _chance(history: DataFrame, horizon_days: int) -> Column:
    """The chance of an order within the horizon, by a logistic regression on ``history``.

    Customers with equal features and outcome are counted first, so the regression
    reads a small table, in one order, and gives the same model at every run.  Without both outcomes
    to learn from, customers are taken to order at their pace so far.
    """
    cases = history.groupBy(*FEATURES, "ordered_again").agg(F.count("*").cast("double").alias("customers"))
    if cases.select("ordered_again").distinct().count() < 2:
        return 1 - F.exp(-F.exp("pace") * horizon_days)
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        cases.withColumn("label", F.col("ordered_again").cast("double")).coalesce(1).sortWithinPartitions("label", *FEATURES))
    model = LogisticRegression(weightCol="customers", regParam=1e-4).fit(table)
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        score += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-score))


def reorder_likelihood(orders: DataFrame, horizon_days: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """Each customer's chance to order within ``horizon_days`` after ``as_of``, beside what happened.

    ``as_of`` is by default so long before the latest order that the outcome is known.
    The model is learned from the same season a year before, or from the horizon that ends
    at ``as_of`` where the orders don't reach back far enough; later orders don't change it.
    Customers whose first order came after ``as_of`` are left out.
    """
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    horizon = dt.timedelta(days=horizon_days)
    until = as_of or (last or dt.date(1970, 1, 1)) - horizon
    first = min(first or until, until)
    history = _features(order_history(orders, until, horizon_days), first, until)
    season = until - max(dt.timedelta(days=365), horizon)
    before = season if season - horizon >= first else until - horizon
    learned = _features(order_history(orders, before, horizon_days), first, max(before, first))
    return history.select("customer_id", "orders", "ordered_again", _chance(learned, horizon_days).alias("probability"))
