"""Controls on deliveries, returns and restated revenue, straight from the sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import as_double, is_present, parse_day_first, round_money
from starloom.plans.raw_reports import raw_amount, raw_quantity
from starloom.sources.landing import parse_landed_lines

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def delivery_backlog_by_day(sales: DataFrame) -> DataFrame:
    """Lines invoiced but not yet delivered at the end of each day, their value, and how many are overdue.

    A line counts from its invoice date until the day before its delivery, and
    as overdue from the day after the promised date.  It adds to the day it
    opens and takes from the day it closes.  These changes are summed per day
    first, so that only one row per day is added up in order.
    """
    nothing = F.lit(0).cast("decimal(18,6)")
    lines = sales.select(
        parse_day_first("invoice_date").alias("opened"),
        parse_day_first("actual_delivery_date").alias("closed"),
        parse_day_first("promised_delivery_date").alias("promised"),
        F.coalesce(raw_amount(), nothing).alias("amount"),
    ).where("opened IS NOT NULL")
    late = F.greatest("opened", F.date_add("promised", 1))
    overdue = F.col("promised").isNotNull() & (F.col("closed").isNull() | (late < F.col("closed")))

    def change(day, lines, overdue, amount):
        return F.struct(day.alias("day"), F.lit(lines).alias("lines"), F.lit(overdue).alias("overdue"), amount.alias("amount"))

    changes = lines.where("closed IS NULL OR closed > opened").select(
        F.inline(
            F.array(
                change(F.col("opened"), 1, 0, F.col("amount")),
                change(F.col("closed"), -1, 0, -F.col("amount")),
                change(F.when(overdue, late), 0, 1, nothing),
                change(F.when(overdue, F.col("closed")), 0, -1, nothing),
            )
        )
    )
    span = lines.agg(F.min("opened").alias("first"), F.max("opened").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed"))
    daily = (
        changes.where("day IS NOT NULL")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "overdue", "amount")), F.bool_or("listed").alias("listed"))
    )
    so_far = Window.orderBy("day").rowsBetween(*_SO_FAR)
    return (
        daily.select(
            "day",
            F.sum("lines").over(so_far).alias("open_lines"),
            F.sum("overdue").over(so_far).alias("overdue_lines"),
            round_money(F.sum("amount").over(so_far)).alias("open_amount"),
            "listed",
        )
        .where("listed")
        .drop("listed")
    )


def unbacked_returns(sales: DataFrame) -> DataFrame:
    """Days on which a customer had returned more units of an item than they had bought until then.

    Lines are summed per customer, item and day before the running balance, so
    the history of one customer and item has a row per day at most.
    """
    returned = F.col("quantity") < 0
    days = (
        sales.select("customer_key", "item_number", parse_day_first("invoice_date").alias("invoice_date"), raw_quantity().alias("quantity"), raw_amount().alias("amount"))
        .where(is_present("customer_key") & is_present("item_number") & F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("customer_key", "item_number", "invoice_date")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.when(returned, -F.col("quantity"))).alias("returned"),
            F.sum(F.when(returned, F.abs("amount"))).alias("amount"),
        )
    )
    history = Window.partitionBy("customer_key", "item_number").orderBy("invoice_date").rowsBetween(*_SO_FAR)
    return (
        days.withColumn("balance", F.sum("quantity").over(history))
        .where("returned IS NOT NULL AND balance < 0")
        .select(
            "customer_key",
            "item_number",
            "invoice_date",
            as_double("returned").alias("units_returned"),
            as_double("balance").alias("balance"),
            round_money("amount").alias("amount_returned"),
        )
    )


def revenue_restatements(landed: DataFrame) -> DataFrame:
    """Revenue of each invoice month as known at the end of every month in which files landed.

    Of each file its latest landing until then counts.  Lines are summed per
    landing and invoice month first.  A landing adds these sums in its month
    and takes them back in the month in which the file lands again; a running
    total gives what was known, and ``change`` how it moved.
    """
    landings = landed.select("file_name", "landed_at", F.trunc(F.col("landed_at").cast("date"), "month").alias("since"))
    by_month = landings.groupBy("file_name", "since").agg(F.max("landed_at").alias("landed_at"))
    counted = by_month.withColumn("until", F.lead("since").over(Window.partitionBy("file_name").orderBy("since")))
    invoiced = parse_day_first("invoice_date")
    sums = (
        parse_landed_lines(landed)
        .select("file_name", "landed_at", F.year(invoiced).alias("year"), F.month(invoiced).alias("month"), raw_amount().alias("amount"))
        .groupBy("file_name", "landed_at", "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("amount").alias("read"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )

    def change(when: str, sign: int):
        return F.struct(F.col(when).alias("since"), *((F.col(c) * sign).alias(c) for c in ("lines", "read", "amount")))

    changes = (
        sums.join(counted, ["file_name", "landed_at"])
        .select("year", "month", F.inline(F.array(change("since", 1), change("until", -1))))
        .where("since IS NOT NULL")
        .groupBy("year", "month", "since")
        .agg(*(F.sum(c).alias(c) for c in ("lines", "read", "amount")))
    )
    months = Window.partitionBy("year", "month").orderBy("since")
    known = changes.select("year", "month", "since", F.lead("since").over(months).alias("until"), *(F.sum(c).over(months.rowsBetween(*_SO_FAR)).alias(c) for c in ("lines", "read", "amount")))
    reports = landings.select("since").distinct()
    last = reports.agg(F.max("since")).scalar()
    held = known.withColumn("since", F.explode(F.sequence("since", F.coalesce(F.add_months("until", -1), last), F.expr("INTERVAL 1 MONTH")))).join(reports, "since", "left_semi")
    total = held.select(F.last_day("since").alias("as_of"), "year", "month", "lines", F.when(F.col("read") > 0, round_money("amount")).alias("total_amount"))
    zero = F.lit(0).cast("decimal(18,2)")
    before = F.lag(F.coalesce("total_amount", zero), 1).over(Window.partitionBy("year", "month").orderBy("as_of"))
    return total.withColumn("change", (F.coalesce("total_amount", zero) - F.coalesce(before, zero)).cast("decimal(18,2)")).where("lines > 0")
