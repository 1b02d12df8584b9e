"""Take returned units off the sales they came from."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.functions.predicates import is_cancelled
from clvspark.operators.cleaning import clean_historical


#: Lines that one task sorts; more lines make more tasks, so that no task needs more memory.
TASK_LINES = 250_000


def net_of_returns(lines: DataFrame) -> DataFrame:
    """One row per cleaned sale with the units returned from it and the amount that the customer kept.

    A return is a cancelled line with a negative quantity and a customer. It
    takes its units off that customer's latest earlier sale of the product,
    then off the one before, and so on; what it can't place is ignored. Of
    sales at one time the dearest goes first, then the greater invoice, then
    the greater quantity. A sale at the very time of the return counts as
    earlier.

    Sales of a customer and product are a pile: sales add units on top and
    returns take them from there. A sale keeps those of its units above which
    the pile's height, in all later rows, never falls. The height is a running
    sum less its lowest value below zero so far, so three window functions
    replace any matching of rows, and a long history is sorted, never held in
    memory.
    """
    sales = clean_historical(lines).select("invoice", "stock_code", "quantity", "invoice_ts", "price", "customer_id")
    returns = lines.where(is_cancelled("invoice") & (F.col("quantity") < 0) & F.col("customer_id").isNotNull())
    events = sales.withColumn("sale", F.lit(1)).unionByName(returns.select(*sales.columns).withColumn("sale", F.lit(0)))
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines.count() / TASK_LINES))
    events = events.repartition(tasks, "customer_id", "stock_code")
    pile = Window.partitionBy("customer_id", "stock_code")
    keys = ["invoice_ts", F.desc("sale"), "price", "invoice", "quantity"]
    so_far = pile.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = events.withColumns({"total": F.sum("quantity").over(so_far), "number": F.row_number().over(pile.orderBy(*keys))})
    in_order = pile.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = numbered.withColumn("height", F.col("total") - F.least(F.min("total").over(in_order), F.lit(0.0)))
    from_here = pile.orderBy(F.desc("number")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.greatest(F.col("lowest") - (F.col("height") - F.col("quantity")), F.lit(0.0))
    return heights.withColumn("lowest", F.min("height").over(from_here)).where("sale = 1").select(
        *sales.columns, (F.col("quantity") - kept).alias("returned"), (kept * F.col("price")).alias("net_total")
    )
