"""Monthly cost statements per employer, with later corrections as adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import utc_date
from carelens.sources.tables import VersionedTable, stash


def employer_monthly_statement(deliveries: DataFrame) -> DataFrame:
    """One row per employer and month: what new screenings cost, and what later deliveries changed.

    ``deliveries`` has ``screening_id``, ``employer_id``, ``cost`` and ``loaded_at``. A screening's
    state at a month's end is its last delivery up to then. Only its changes from month to month are
    summed, so no month's state is ever built again. An employer's rows start with the first month in
    which it has a screening and go on to the last month of the deliveries.
    """
    month = F.trunc(utc_date("loaded_at"), "month")
    states = deliveries.groupBy("screening_id", month.alias("statement_month")).agg(
        F.max_by(F.struct("employer_id", F.coalesce("cost", F.lit(0)).alias("cost")),
                 "loaded_at").alias("now"))
    # a screening has at most one row per month here
    history = Window.partitionBy("screening_id").orderBy("statement_month")
    gained = F.struct(F.col("now.employer_id").alias("employer_id"), F.col("now.cost").alias("change"),
                      F.when(F.col("before").isNull(), F.col("now.cost")).alias("new_cost"))
    lost = F.struct(F.col("before.employer_id").alias("employer_id"),
                    (-F.col("before.cost")).alias("change"),
                    F.lit(None).cast("bigint").alias("new_cost"))
    changes = states.withColumn("before", F.lag("now").over(history)).select(
        "statement_month", F.inline(F.when(F.col("before").isNull(), F.array(gained))
                                    .otherwise(F.array(gained, lost))))
    # a row per employer and month from here on
    sums = stash(deliveries.sparkSession, changes.groupBy("employer_id", "statement_month").agg(
        F.sum("change").alias("change"), F.count("new_cost").alias("new_screenings"),
        F.coalesce(F.sum("new_cost"), F.lit(0)).alias("new_charges")), "statement_changes")
    last = F.lit(sums.agg(F.max("statement_month")).first()[0]).cast("date")
    every = sums.groupBy(F.col("employer_id").alias("_employer")).agg(
        F.min("statement_month").alias("_first")).select("_employer", F.explode(
            F.sequence("_first", last, F.expr("interval 1 month"))).alias("_month"))
    balance = F.sum("change").over(Window.partitionBy("_employer").orderBy("_month"))
    filled = every.join(sums, F.col("_employer").eqNullSafe(F.col("employer_id"))
                        & (F.col("_month") == F.col("statement_month")), "left").fillna(
        0, ["change", "new_screenings", "new_charges"])
    return filled.select(
        F.col("_employer").alias("employer_id"), F.col("_month").alias("statement_month"),
        "new_screenings", "new_charges", (F.col("change") - F.col("new_charges")).alias("adjustments"),
        balance.alias("balance"))


def issue_statements(table: VersionedTable, statements: DataFrame) -> DataFrame:
    """Add months to the stored statements and return them all.

    Months before the last stored one are closed: their rows stay as issued. The last one may have
    been issued before it was over, so it is issued again.
    """
    issued = table.read()
    if issued is not None:
        open_month = issued.agg(F.max("statement_month")).first()[0]
        if open_month is not None:
            statements = issued.where(F.col("statement_month") < F.lit(open_month)).unionByName(
                statements.where(F.col("statement_month") >= F.lit(open_month)))
    return table.read(table.write(statements))
