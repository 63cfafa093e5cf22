"""Headcount over time, based on assignment dates that the employee dimension omits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_key
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources


def department_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute headcount, joiners and leavers per department and month.

    Months run through the latest start or end date. An employee is counted once in each month with
    any active assignment. Assignments that have no start date or end before they start are ignored.
    """
    history = open_sales_sources(spark, source)["emp_history"]
    assignments = history.filter(
        F.col("startdate") <= F.coalesce("enddate", "startdate")
    )
    start_month = F.trunc("startdate", "month")
    end_month = F.trunc("enddate", "month")
    last_month = F.lit(
        assignments.agg(F.max(F.coalesce(end_month, start_month))).first()[0]
    ).cast("date")

    department_window = Window.partitionBy("departmentid").orderBy("month")
    period_end = F.coalesce(
        F.add_months(F.lead("month").over(department_window), -1), last_month
    )
    changes = _compute_headcount_changes(
        assignments, start_month, end_month
    ).withColumns(
        {
            "staying": F.sum(F.col("gained") - F.col("lost")).over(department_window),
            "quiet_months": F.months_between(period_end, "month").cast("int"),
        }
    )

    def zero_fill_gaps(col_name: str) -> Column:
        return F.when(F.col("months_on") == 0, F.col(col_name)).otherwise(0)

    return (
        changes.withColumn("months_on", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            "departmentid",
            month_key(F.add_months("month", "months_on")).alias("month"),
            (F.col("staying") + zero_fill_gaps("lost")).alias("employees"),
            zero_fill_gaps("joined").alias("joined"),
            zero_fill_gaps("departed").alias("departed"),
        )
        .filter(F.col("employees") > 0)
    )


def _compute_headcount_changes(
    assignments: DataFrame, start_month: Column, end_month: Column
) -> DataFrame:
    """Return one row per department and month in which an assignment starts or ends.

    Output size is independent of assignment length. `gained` counts employees who `joined` with no
    assignment carried over from the previous month. `lost` counts those who `departed` with none
    continuing into the next month.
    """
    events = F.array(
        F.struct(start_month.alias("month"), F.lit(1).alias("step")),
        F.struct(end_month.alias("month"), F.lit(-1).alias("step")),
    )
    key_cols = ["departmentid", "businessentityid"]
    delta = F.col("step")
    active_count = F.col("running")
    return (
        assignments.select(*key_cols, F.inline(events))
        .filter(F.isnotnull("month"))
        .groupBy(*key_cols, "month")
        .agg(
            F.sum(delta).alias("net"),
            F.bool_or(delta > 0).alias("came"),
            F.bool_or(delta < 0).alias("went"),
        )
        .withColumn(
            "running", F.sum("net").over(Window.partitionBy(*key_cols).orderBy("month"))
        )
        .groupBy("departmentid", "month")
        .agg(
            F.count_if(active_count == F.col("net")).alias("gained"),
            F.count_if(active_count == 0).alias("lost"),
            F.count_if("came").alias("joined"),
            F.count_if("went").alias("departed"),
        )
    )
