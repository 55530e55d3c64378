"""SQL table functions for the stock and monthly reports, with named and default arguments.

They are defined in SQL over views, so Spark plans each call together with its enclosing query.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions import stock
from tallyard.operators.stock_reports import (
    LOW_STOCK_PERCENT,
    stock_headroom,
    with_outlook,
)
from tallyard.primitives.ordered import add_sequence_numbers
from tallyard.sources.scratch import stage

OUTLOOK_VIEW = "stock_outlook"
USAGE_VIEW = "reported_usage"
NAMES_VIEW = "resource_names"
HEADROOM_VIEW = "ranked_headroom"

_LOW_STOCK_PREDICATE = "stock_level * 100 < threshold * percentage"

# A global window would number the rows in a single task, so positions are precomputed once for all
# percentages. Any percentage selects a prefix of the rows with a positive threshold and a suffix of
# the rest. Positions in that suffix are reduced by the number of rows filtered out.
_LOW_STOCK_REPORT_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION low_stock_report(
        percentage DECIMAL(20,10) DEFAULT {LOW_STOCK_PERCENT}
    ) RETURNS TABLE
    RETURN
        SELECT position - coalesce(passed_over, 0) AS position, {{others}}
        FROM {OUTLOOK_VIEW} LEFT JOIN (
            SELECT explode(array(-1, 0)) AS threshold_sign, count(*) AS passed_over
            FROM {OUTLOOK_VIEW} WHERE NOT {_LOW_STOCK_PREDICATE}
        ) ON sign(threshold) = threshold_sign
        WHERE {_LOW_STOCK_PREDICATE}
"""

_LOW_STOCK_BRIEF_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION low_stock_brief(
        percentage DECIMAL(20,10) DEFAULT {LOW_STOCK_PERCENT}
    ) RETURNS TABLE
    RETURN SELECT res_id, name, stock_level, threshold FROM {OUTLOOK_VIEW} WHERE {_LOW_STOCK_PREDICATE}
"""

_STOCK_HEADROOM_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION stock_headroom() RETURNS TABLE
    RETURN SELECT * FROM {HEADROOM_VIEW}
"""

_MONTH_START_SQL = (
    "make_timestamp_ntz(coalesce(year, {year}), coalesce(month, {month}), 1, 0, 0, 0)"
)

_MONTHLY_REPORT_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION monthly_report(
        month INT DEFAULT NULL, year INT DEFAULT NULL
    ) RETURNS TABLE
    RETURN
        SELECT name, CAST(sum(used) AS DECIMAL(20,2)) AS total_used
        FROM {NAMES_VIEW} JOIN (
            SELECT res_id, sum(quantity_used) AS used FROM {USAGE_VIEW}
            WHERE date_used >= {_MONTH_START_SQL} AND date_used < {_MONTH_START_SQL} + INTERVAL 1 MONTH
            GROUP BY res_id
        ) USING (res_id)
        GROUP BY name
"""


def register_reports(
    resources: DataFrame, suppliers: DataFrame, usage: DataFrame, as_of: datetime
) -> None:
    """Register four table functions in the session, over the current state of the tables.

    ``low_stock_report([percentage])``, ``low_stock_brief([percentage])``, ``stock_headroom()`` and
    ``monthly_report([month[, year]])`` return the same rows as the jobs with those names. An
    omitted or null month or year is taken from ``as_of``.
    """
    spark = resources.sparkSession
    level = F.col("stock_level")
    threshold = F.col("threshold")
    candidates = resources.where((threshold != 0) | (level < 0))
    sort_keys = [
        threshold == 0,
        threshold < 0,
        stock.stock_to_threshold_ratio(level, threshold),
        "res_id",
    ]
    outlook = stage(
        with_outlook(
            add_sequence_numbers(candidates, "position", sort_keys),
            suppliers,
            usage,
            as_of,
        )
    )
    outlook.createOrReplaceTempView(OUTLOOK_VIEW)
    usage.select("res_id", "date_used", "quantity_used").createOrReplaceTempView(
        USAGE_VIEW
    )
    resources.select("res_id", "name").createOrReplaceTempView(NAMES_VIEW)
    stock_headroom(resources).createOrReplaceTempView(HEADROOM_VIEW)
    spark.sql(_LOW_STOCK_REPORT_SQL.format(others=", ".join(outlook.columns[1:])))
    spark.sql(_LOW_STOCK_BRIEF_SQL)
    spark.sql(_STOCK_HEADROOM_SQL)
    spark.sql(_MONTHLY_REPORT_SQL.format(year=as_of.year, month=as_of.month))
