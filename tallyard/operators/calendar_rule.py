"""The calendar rule: resources may be modified only on weekend days that are not holidays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules

_SATURDAY = 5


def is_weekday(day: Column) -> Column:
    """Check for Monday to Friday. A null date counts as a weekday, so the rule fails closed."""
    return F.coalesce(F.weekday(day) < _SATURDAY, F.lit(True))


def get_restriction(is_holiday: Column, day: Column) -> Column:
    """Return the restriction that blocks changes on ``day``, or null if changes are allowed."""
    holiday_restriction = F.when(is_holiday, rules.HOLIDAY_RESTRICTION)
    return holiday_restriction.when(is_weekday(day), rules.WEEKDAY_RESTRICTION)


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, day: Column, flag_name: str
) -> DataFrame:
    """Flag rows whose ``day`` is a holiday. Recurring holidays match only on their listed dates."""
    # Safe to broadcast: there is at most one row per date, however large the tables grow.
    holiday_dates = F.broadcast(holidays.select("holiday_date").distinct())
    joined = df.join(holiday_dates, day == F.col("holiday_date"), "left")
    return joined.withColumn(flag_name, F.col("holiday_date").isNotNull()).drop(
        "holiday_date"
    )


def with_restriction(feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``, ``is_weekday`` and ``restriction`` based on the date of ``ts``."""
    day = F.to_date("ts")
    return with_holiday_flag(feed, holidays, day, "is_holiday").withColumns(
        {
            "is_weekday": is_weekday(day),
            "restriction": get_restriction(F.col("is_holiday"), day),
        }
    )


def filter_unrestricted_days(feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the rows whose ``ts`` falls on a day that the calendar rule allows."""
    day = F.to_date("ts")
    weekend_df = with_holiday_flag(
        feed.where(~is_weekday(day)), holidays, day, "is_holiday"
    )
    return weekend_df.where(~F.col("is_holiday")).drop("is_holiday")


def filter_unlisted_holidays(feed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the rows allowed only because a yearly holiday is not listed again for their year."""
    day = F.to_date("ts")
    holiday_date = F.col("holiday_date")
    # Safe to broadcast: there is at most one row per day of the year.
    yearly_holidays = F.broadcast(
        holidays.where(
            (F.col("is_recurring") == "Y") & (F.col("recurrence_type") == "YEARLY")
        )
        .groupBy(F.month(holiday_date).alias("month"), F.day(holiday_date).alias("day"))
        .agg(
            F.min("holiday_name").alias("holiday_name"),
            F.min(holiday_date).alias("first_listed"),
        )
    )
    same_month_day = (F.month(day) == F.col("month")) & (F.day(day) == F.col("day"))
    matched = filter_unrestricted_days(feed, holidays).join(
        yearly_holidays, same_month_day & (day > F.col("first_listed"))
    )
    return matched.select(*feed.columns, "holiday_name")
