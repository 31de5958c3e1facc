"""Service calendars from the restriction day masks.

A restriction carries a validity period and one 32-bit hex word per month.
The weekly calendar takes, per weekday, the majority of the mask; the days on
which mask and weekly pattern disagree become calendar exceptions.  Six
default day-type services cover the whole feed range and get holiday rules.

Sizes: every table here has one row per service, or per service and day, so
it grows with the number of restrictions only (not with trips).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.dates import WEEKDAYS, easter_sunday, mask_bit, mask_words, weekday
from railyard.operators.keep_last import keep_last

# Weekday flags (Monday … Sunday) of the default day-type services.
DEFAULT_SERVICES = [
    ("0", (1, 1, 1, 1, 1, 0, 0)),
    ("1", (1, 1, 1, 1, 1, 1, 0)),
    ("2", (0, 0, 0, 0, 0, 1, 0)),
    ("3", (0, 0, 0, 0, 0, 0, 1)),
    ("4", (0, 0, 0, 0, 0, 1, 1)),
    ("A", (1, 1, 1, 1, 1, 1, 1)),
]

# Public holidays: fixed (month, day) dates, and offsets in days from Easter
# Sunday.  (31 October is a holiday in 2017 only.)
FIXED_HOLIDAYS = [
    (1, 1, "Neujahr"),
    (1, 6, "Heilige Drei Könige"),
    (5, 1, "Tag der Arbeit"),
    (10, 3, "Tag der Deutschen Einheit"),
    (11, 1, "Allerheiligen"),
    (12, 25, "1. Weihnachtstag"),
    (12, 26, "2. Weihnachtstag"),
]
EASTER_HOLIDAYS = [
    (-2, "Karfreitag"),
    (1, "Ostermontag"),
    (39, "Christi Himmelfahrt"),
    (50, "Pfingstmontag"),
    (60, "Fronleichnam"),
]
SINGLE_YEAR_HOLIDAYS = [(2017, 10, 31, "Reformationstag")]

# Exceptions for the default services on a holiday, by the holiday's weekday
# class: on weekdays service 0 stops and 3 and 4 run; on Saturdays 1 stops and
# 3 and 4 run; Sundays need nothing.
HOLIDAY_ACTIONS = [
    ("weekday", "0", 2),
    ("weekday", "3", 1),
    ("weekday", "4", 1),
    ("saturday", "1", 2),
    ("saturday", "3", 1),
    ("saturday", "4", 1),
]

CALENDAR_COLUMNS = ["service_id", *WEEKDAYS, "start_date", "end_date"]


def service_periods(restrictions: DataFrame) -> DataFrame:
    """One period and mask per service id (definition last in load order)."""
    sid = F.when(F.col("kenn") == "I", F.expr("substring(code, 2)")).otherwise(F.col("code"))
    rows = restrictions.withColumn("service_id", sid).filter(F.col("service_id").isNotNull())
    rows = keep_last(rows, ["service_id"], ["file", "line_no"])
    jan1 = F.make_date(F.col("anfjahr").cast("int"), F.lit(1), F.lit(1))
    return rows.select(
        "service_id",
        F.add_months(jan1, F.col("vbt_von").cast("int")).alias("start_date"),
        F.add_months(jan1, F.col("vbt_bis").cast("int")).alias("end_date"),
        "vt",
        F.coalesce(F.size(mask_words(F.col("vt"))), F.lit(0)).cast("int").alias("n_words"),
    )


def feed_range(periods: DataFrame) -> DataFrame:
    return periods.agg(
        F.min("start_date").alias("date_from"),
        F.max("end_date").alias("date_to"),
        F.count("service_id").cast("bigint").alias("n"),
    )


def service_days(periods: DataFrame) -> DataFrame:
    """Every day of every month a mask word covers, with its bit."""
    words = periods.select("service_id", "start_date", F.posexplode(mask_words(F.col("vt"))).alias("k", "word"))
    months = words.withColumn("month_start", F.add_months("start_date", F.col("k")))
    days = months.withColumn(
        "date", F.explode(F.sequence("month_start", F.last_day("month_start"), F.expr("interval 1 day")))
    )
    return days.select("service_id", "date", mask_bit(F.col("word"), F.dayofmonth("date")).alias("active"))


def weekly_pattern(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Majority weekday flags per restriction service."""
    wd = weekday(F.col("date"))
    act = F.col("active").cast("int")
    aggs = []
    for i, name in enumerate(WEEKDAYS):
        aggs.append(F.sum(F.when(wd == i, act)).alias(f"a_{name}"))
        aggs.append(F.count(F.when(wd == i, 1)).alias(f"n_{name}"))
    counts = days.groupBy("service_id").agg(*aggs)
    out = periods.join(counts, "service_id", "left")
    flags = [
        F.when(2 * F.coalesce(F.col(f"a_{n}"), F.lit(0)) > F.coalesce(F.col(f"n_{n}"), F.lit(0)), 1).otherwise(0).alias(n)
        for n in WEEKDAYS
    ]
    return out.select("service_id", *flags, "start_date", "end_date")


def default_services(spark: SparkSession, rng: DataFrame, existing: DataFrame) -> DataFrame:
    """The six day-type services over the feed range, unless the id exists.

    The feed range is a single aggregated row; the services are generated from
    it with ``explode`` over a literal array, so no join is needed.
    """
    services = F.array(
        *[
            F.struct(F.lit(sid).alias("service_id"), *[F.lit(v).alias(d) for d, v in zip(WEEKDAYS, flags)])
            for sid, flags in DEFAULT_SERVICES
        ]
    )
    rows = rng.select(
        F.col("date_from").alias("start_date"), F.col("date_to").alias("end_date"), F.explode(services).alias("s")
    ).select("s.*", "start_date", "end_date")
    return rows.join(existing.select("service_id"), "service_id", "left_anti").select(*CALENDAR_COLUMNS)


def build_calendar(spark: SparkSession, periods: DataFrame, days: DataFrame) -> DataFrame:
    weekly = weekly_pattern(periods, days)
    defaults = default_services(spark, feed_range(periods), periods)
    return weekly.select(*CALENDAR_COLUMNS).unionByName(defaults)


def holiday_dates(spark: SparkSession, rng: DataFrame) -> DataFrame:
    """Holidays of every year from the year of date_from to that of date_to.

    Years come from the one-row feed range; the rule lists are literal arrays
    exploded per year, so the result has a few rows per year.
    """
    years = rng.select(F.explode(F.sequence(F.year("date_from"), F.year("date_to"))).alias("year"))
    fixed = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(d).alias("day"), F.lit(n).alias("name")) for m, d, n in FIXED_HOLIDAYS])
    easter = F.array(*[F.struct(F.lit(o).alias("offset"), F.lit(n).alias("name")) for o, n in EASTER_HOLIDAYS])
    single = F.array(
        *[F.struct(F.lit(y).alias("y"), F.lit(m).alias("month"), F.lit(d).alias("day"), F.lit(n).alias("name")) for y, m, d, n in SINGLE_YEAR_HOLIDAYS]
    )
    f = years.select("year", F.explode(fixed).alias("h")).select(
        F.make_date("year", "h.month", "h.day").alias("date"), F.col("h.name").alias("name")
    )
    e = years.select("year", F.explode(easter).alias("h")).select(
        F.date_add(easter_sunday(F.col("year")), F.col("h.offset")).alias("date"), F.col("h.name").alias("name")
    )
    s = (
        years.select("year", F.explode(single).alias("h"))
        .filter(F.col("h.y") == F.col("year"))
        .select(F.make_date("year", "h.month", "h.day").alias("date"), F.col("h.name").alias("name"))
    )
    allh = f.unionByName(e).unionByName(s)
    return allh.groupBy("date").agg(F.min("name").alias("name"))


def holiday_exceptions(spark: SparkSession, holidays: DataFrame) -> DataFrame:
    """Exception rows of the default services on weekday and Saturday holidays."""
    actions = F.array(
        *[F.struct(F.lit(c).alias("day_class"), F.lit(sid).alias("service_id"), F.lit(t).alias("exception_type")) for c, sid, t in HOLIDAY_ACTIONS]
    )
    wd = weekday(F.col("date"))
    cls = F.when(wd <= 4, F.lit("weekday")).when(wd == 5, F.lit("saturday"))
    h = holidays.select("date", cls.alias("day_class")).filter(F.col("day_class").isNotNull())
    rows = h.select("date", "day_class", F.explode(actions).alias("a")).filter(F.col("a.day_class") == F.col("day_class"))
    return rows.select(F.col("a.service_id").alias("service_id"), "date", F.col("a.exception_type").cast("int").alias("exception_type"))


def mask_exceptions(days: DataFrame, calendar: DataFrame) -> DataFrame:
    flags = F.array(*[F.col(d) for d in WEEKDAYS])
    cal = calendar.select("service_id", flags.alias("flags"))
    j = days.join(cal, "service_id")
    flag = F.get(F.col("flags"), weekday(F.col("date"))) == 1
    return j.filter(F.col("active") != flag).select(
        "service_id", "date", F.when(F.col("active"), 1).otherwise(2).alias("exception_type")
    )


def build_calendar_dates(mask_ex: DataFrame, holiday_ex: DataFrame) -> DataFrame:
    """Mask exceptions plus holiday rows; a holiday row replaces a mask row."""
    both = mask_ex.withColumn("prio", F.lit(0)).unionByName(holiday_ex.withColumn("prio", F.lit(1)))
    return keep_last(both, ["service_id", "date"], ["prio"]).select("service_id", "date", "exception_type")


def reversed_periods(periods: DataFrame) -> DataFrame:
    """Services whose validity ends before it starts; they run on added dates only."""
    return periods.filter("end_date < start_date").select("service_id")


def service_running_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """(service_id, service_date) for every date a service runs."""
    flags = F.array(*[F.col(d) for d in WEEKDAYS])
    cal = calendar.select(
        "service_id",
        flags.alias("flags"),
        F.explode(
            F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", F.greatest("start_date", "end_date"), F.expr("interval 1 day")))
        ).alias("service_date"),
    )
    regular = cal.filter(F.get(F.col("flags"), weekday(F.col("service_date"))) == 1).select("service_id", "service_date")
    removed = calendar_dates.filter(F.col("exception_type") == 2).select("service_id", F.col("date").alias("service_date"))
    added = calendar_dates.filter(F.col("exception_type") == 1).select("service_id", F.col("date").alias("service_date"))
    return regular.join(removed, ["service_id", "service_date"], "left_anti").unionByName(added).distinct()


def representative_service_dates(
    calendar: DataFrame, calendar_dates: DataFrame, as_of: dt.date, since: dt.date
) -> DataFrame:
    """One date per service for planner requests.

    The earliest added date after ``as_of``; else the latest added date
    strictly between ``since`` and ``as_of``; else, among the seven days from
    ``as_of`` on, the date of the first weekday (Monday first) the calendar
    runs on and that is not removed.
    """
    a = F.lit(as_of).cast("date")
    s = F.lit(since).cast("date")
    added = calendar_dates.filter(F.col("exception_type") == 1)
    by_added = added.groupBy("service_id").agg(
        F.min(F.when(F.col("date") > a, F.col("date"))).alias("next_added"),
        F.max(F.when((F.col("date") > s) & (F.col("date") < a), F.col("date"))).alias("prev_added"),
    )
    week = calendar.select(
        "service_id",
        F.array(*[F.col(d) for d in WEEKDAYS]).alias("flags"),
        F.explode(F.sequence(a, F.date_add(a, 6), F.expr("interval 1 day"))).alias("date"),
    )
    week = week.filter(F.get(F.col("flags"), weekday(F.col("date"))) == 1)
    removed = calendar_dates.filter(F.col("exception_type") == 2).select("service_id", "date")
    week = week.join(removed, ["service_id", "date"], "left_anti")
    by_week = week.groupBy("service_id").agg(F.min_by("date", weekday(F.col("date"))).alias("weekday_date"))
    ids = calendar.select("service_id").unionByName(calendar_dates.select("service_id")).distinct()
    out = ids.join(by_added, "service_id", "left").join(by_week, "service_id", "left")
    return out.select(
        "service_id", F.coalesce("next_added", "prev_added", "weekday_date").alias("date")
    ).filter(F.col("date").isNotNull())
