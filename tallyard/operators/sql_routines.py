"""SQL functions that return stock metrics for a resource ID.

The functions are defined in SQL over a single precomputed view. Spark rewrites each call as a join,
so calling them for every resource does not run a separate query per row.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions import stock
from tallyard.functions.dates import timestamp_literal
from tallyard.functions.stock import CheckTexts
from tallyard.operators.metrics import get_half_period_means, with_recent_usage
from tallyard.rules import LOOKBACK_DAYS
from tallyard.sources.scratch import stage

METRICS_VIEW = "stock_metrics"
USAGE_VIEW = "stock_draws"

_STOCK_CHECK_TYPE = "STRUCT<stock: DECIMAL(20,2), threshold: DECIMAL(10,2), short: STRING, enough: STRING>"

# Without the aggregate, Spark would have to check that the scalar subquery returns at most one row,
# which requires a nested loop join when the view is too large to broadcast.
_LOOKUP_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(resource BIGINT) RETURNS {returns}
    RETURN (SELECT max(metrics.{name}) FROM {view} AS metrics WHERE metrics.res_id = resource)
"""

_STOCK_VERDICT_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION stock_verdict(
        held {_STOCK_CHECK_TYPE}, needed DECIMAL(30,10), if_unknown STRING, if_low STRING
    ) RETURNS STRING
    RETURN CASE
        WHEN held IS NULL THEN if_unknown
        WHEN needed > held.stock THEN held.short
        WHEN held.stock - needed < held.threshold THEN if_low
        ELSE held.enough
    END
"""

_CHECK_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(resource BIGINT, needed DECIMAL(30,10))
    RETURNS STRING
    RETURN stock_verdict({name}_facts(resource), needed, '{texts.unknown}', '{texts.low}')
"""

# Cross-multiply the two means, as in the Python formula, so that only the percentage is rounded.
_TREND_OVER_SQL = r"""
    CREATE OR REPLACE TEMPORARY FUNCTION trend_over(resource BIGINT, days_back INT) RETURNS STRING
    RETURN (
        SELECT max(concat_ws(
            ' ',
            CASE
                WHEN base <= 0 THEN 'INSUFFICIENT_DATA'
                WHEN abs(change) <= base * {stable} THEN 'STABLE'
                ELSE if(change > 0, 'INCREASING', 'DECREASING')
            END,
            '(' || regexp_replace(
                string(round((change * 100 div if(base > 0, base, NULL)) * 0.01, 1)),
                r'\.0$|\b0(?=\.[1-9])', ''
            ) || '%)'
        ))
        FROM (
            SELECT coalesce(sum(earlier), 0) * greatest(count(recent), 1) AS base,
                   (coalesce(sum(recent), 0) * greatest(count(earlier), 1) - base) * 100 AS change
            FROM (
                SELECT if(age >= days_back * INTERVAL 12 HOURS, quantity_used, NULL) AS earlier,
                       if(age <= days_back * INTERVAL 12 HOURS, quantity_used, NULL) AS recent
                FROM {view} AS draws
                WHERE draws.res_id = resource AND age <= days_back * INTERVAL 24 HOURS
            )
        )
    )
"""

# For the default lookback period, Spark optimizes this to a lookup of the precomputed label.
_CONSUMPTION_TREND_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION consumption_trend(
        resource BIGINT, days_back INT DEFAULT {LOOKBACK_DAYS}
    ) RETURNS STRING
    RETURN CASE
        WHEN days_back = {LOOKBACK_DAYS} THEN usual_trend(resource)
        WHEN usual_trend(resource) IS NOT NULL THEN trend_over(resource, days_back)
    END
"""


def register_routines(resources: DataFrame, usage: DataFrame, as_of: datetime) -> None:
    """Register the stock metric functions in the session, over the current state of the tables.

    For an unknown ID, ``stockout_days(id)``, ``reorder_quantity(id)`` and
    ``consumption_trend(id[, days_back])`` return null, while ``validate_stock(id, needed)`` and
    ``validate_stock_brief(id, needed)`` return an error message.
    """
    spark = resources.sparkSession
    level = F.col("stock_level")
    threshold = F.col("threshold")
    rate = stock.usage_rate()
    check_messages = {
        "validate_stock": CheckTexts.full(),
        "validate_stock_brief": CheckTexts.brief(),
    }
    lookups = {
        "stockout_days": ("BIGINT", stock.days_until_stockout(level, rate)),
        "reorder_quantity": ("BIGINT", stock.suggested_quantity(threshold, rate)),
        "usual_trend": ("STRING", stock.trend_label(*get_half_period_means())),
    }
    for name, messages in check_messages.items():
        lookups[f"{name}_facts"] = (
            _STOCK_CHECK_TYPE,
            F.struct(level, threshold, messages.short, messages.enough),
        )

    columns = [
        value.cast(return_type).alias(name)
        for name, (return_type, value) in lookups.items()
    ]
    metrics = with_recent_usage(resources, usage, as_of).select("res_id", *columns)
    stage(metrics).createOrReplaceTempView(METRICS_VIEW)
    for name, (return_type, _) in lookups.items():
        spark.sql(
            _LOOKUP_FUNCTION_SQL.format(
                name=name, returns=return_type, view=METRICS_VIEW
            )
        )
    age = (timestamp_literal(as_of) - F.col("date_used")).alias("age")
    usage.select("res_id", "quantity_used", age).createOrReplaceTempView(USAGE_VIEW)
    spark.sql(
        _TREND_OVER_SQL.format(view=USAGE_VIEW, stable=stock.STABLE_TREND_PERCENT)
    )
    spark.sql(_CONSUMPTION_TREND_SQL)
    spark.sql(_STOCK_VERDICT_SQL)
    for name, messages in check_messages.items():
        spark.sql(_CHECK_FUNCTION_SQL.format(name=name, texts=messages))
