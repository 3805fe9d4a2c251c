"""What users do: campaigns, funnels, cohorts, active users, landing pages, revenue and parameters.

Each job counts an event once, by its first delivery. One user, such as a crawler, may have a large
share of all events, so events are summed up per user and stretch of time before a user's stretches
meet: what then lies in one task is bounded by the calendar, not by the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import event_date, is_json_object
from ..operators.events import first_deliveries
from ..operators.sequences import with_running_max
from ..operators.sessions import sessionize
from ..session import allow_repeated_keys, ensure_utc, read_table, work_dir

#: The events that lead to a purchase, in order.
FUNNEL = ("view_item", "add_to_cart", "begin_checkout", "purchase")
#: Spans of days over which active users are counted.
ACTIVE_DAYS = (1, 7, 28)


def _first(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    ensure_utc(spark)
    return first_deliveries(read_table(spark, tables_dir, "web_events"), *columns)


def url_parameter(url: str | Column, name: str) -> Column:
    """The first value of a URL's parameter as it stands in the query; null if absent or empty."""
    query = F.regexp_extract(F.substring_index(url, "#", 1), r"(?s)\?(.*)", 1)
    found = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith(f"{name}=")), 0)
    return F.nullif(F.substr(found, F.lit(len(name) + 2)), F.lit(""))


def credit_purchases(events: DataFrame, days: int = 30) -> DataFrame:
    """Each purchase of ``events`` with the ``campaign`` that last brought its user to a page.

    ``events`` has user_pseudo_id, event_ts, event_id, event_name, event_value and campaign. The page
    of the purchase itself counts. A campaign more than ``days`` before is forgotten.
    """
    touch = F.when(F.col("user_pseudo_id").isNotNull() & F.col("campaign").isNotNull(), F.struct("event_ts", "event_id", "campaign"))
    rows = events.where((F.col("event_name") == "purchase") | touch.isNotNull())
    known = with_running_max(rows, ["user_pseudo_id"], ["event_ts"], F.date_trunc("hour", "event_ts"), touch, "_touch", with_ties=True)
    fresh = F.col("_touch.event_ts") >= F.col("event_ts") - F.expr(f"INTERVAL {int(days)} DAYS")
    return known.where(F.col("event_name") == "purchase").withColumn("campaign", F.when(fresh, F.col("_touch.campaign"))).drop("_touch")


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per campaign that last brought the buyer; null for those without one."""
    events = _first(spark, tables_dir, "user_pseudo_id", "event_ts", "event_id", "event_name", "event_value", "page_location")
    credited = credit_purchases(events.withColumn("campaign", url_parameter("page_location", "utm_campaign")).drop("page_location"))
    return credited.groupBy("campaign").agg(F.count("*").alias("purchases"), F.sum(F.coalesce("event_value", F.lit(0.0))).alias("revenue"))


def steps_reached(events: DataFrame, steps: tuple[str, str, str, str] = FUNNEL) -> DataFrame:
    """How many of four ``steps`` each user of a property takes in order, other events aside.

    Going in order is possible exactly if the earliest second step after the first first step comes
    before the latest third step before the last fourth step. Each hour's events tell these times as
    far as they lie in that hour, so a user's hours are all that has to meet.
    """
    def at(step: int, when: Column | bool = True) -> Column:
        return F.when((F.col("event_name") == steps[step - 1]) & when, F.col("event_ts"))

    known = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin(*steps))
    user, ts = ["property_id", "user_pseudo_id"], F.col("event_ts")
    in_hour, of_user = Window.partitionBy(*user, "hour"), Window.partitionBy(*user)
    hours = (
        known.withColumn("hour", F.date_trunc("hour", "event_ts"))
        .withColumns({"first": F.min(at(1)).over(in_hour), "last": F.max(at(4)).over(in_hour)})
        .groupBy(*user, "hour").agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.min(at(2)).alias("second"), F.min(at(2, ts >= F.col("first"))).alias("second_after"),
            F.max(at(3)).alias("third"), F.max(at(3, ts <= F.col("last"))).alias("third_before"),
        )
        .withColumns({"_first": F.date_trunc("hour", F.min("first").over(of_user)), "_last": F.date_trunc("hour", F.max("last").over(of_user))})
    )
    hour = F.col("hour")
    times = hours.groupBy(*user).agg(
        F.min("first").alias("first"),
        F.min(F.when(hour == F.col("_first"), F.col("second_after")).when(hour > F.col("_first"), F.col("second"))).alias("second"),
        F.max("third").alias("third"),
        F.max(F.when(hour == F.col("_last"), F.col("third_before")).when(hour < F.col("_last"), F.col("third"))).alias("third_before"),
    )
    reached = F.when(F.col("second") <= F.col("third_before"), 4).when(F.col("second") <= F.col("third"), 3).when(F.col("second").isNotNull(), 2)
    return times.select(*user, reached.when(F.col("first").isNotNull(), 1).otherwise(0).alias("reached"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property, how many users get from viewing an item to each further step, and their share."""
    folder = work_dir(spark, "funnel") + "/events"  # read twice: for the users' steps, and for all properties
    _first(spark, tables_dir, "property_id", "user_pseudo_id", "event_name", "event_ts").write.parquet(folder)
    events = spark.read.parquet(folder)
    counted = steps_reached(events).groupBy("property_id").agg(*[F.count_if(F.col("reached") >= i).alias(f"_{i}") for i in range(1, 5)])
    every = events.select("property_id").distinct().join(counted, "property_id", "left")
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_name"), F.coalesce(f"_{i}", F.lit(0)).alias("users")) for i, name in enumerate(FUNNEL, 1)])
    return every.select("property_id", "_1", F.inline(steps)).select(
        "property_id", "step", "event_name", "users", F.when(F.col("_1") > 0, F.col("users") / F.col("_1")).alias("share"))


def known_zone(zone: str | Column) -> Column:
    """``zone`` if it names a time zone, else 'UTC'. It is tried out on a timestamp."""
    zone = F.col(zone) if isinstance(zone, str) else zone
    works = F.try_to_timestamp(F.concat(F.lit("2024-01-01 00:00:00 "), zone)).isNotNull()
    return F.when((zone != "") & (F.trim(zone) == zone) & works, zone).otherwise("UTC")


def property_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, refunds and revenue per property and calendar day in the property's time zone."""
    sold = _first(spark, tables_dir, "property_id", "event_name", "event_ts", "event_value").where("event_name = 'purchase' and event_value is not null")
    properties = read_table(spark, tables_dir, "properties").select("property_id", "currency", known_zone("time_zone").alias("zone"))
    local = F.to_date(F.from_utc_timestamp("event_ts", F.coalesce("zone", F.lit("UTC"))))
    return sold.join(properties, "property_id", "left").groupBy("property_id", local.alias("local_date")).agg(
        F.first("currency").alias("currency"), F.count_if(F.col("event_value") >= 0).alias("purchases"),
        F.count_if(F.col("event_value") < 0).alias("refunds"), F.sum("event_value").alias("revenue"))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the week they first appeared in, and how many of them are active in each week after."""
    week = F.to_date(F.date_trunc("week", "event_ts")).alias("week")
    active = _first(spark, tables_dir, "user_pseudo_id", "event_ts").where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", week).distinct()
    users = active.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    counted = users.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", after).agg(F.count("*").alias("users"))
    of_cohort = Window.partitionBy("cohort_week")
    return counted.withColumn("cohort_users", F.max(F.when(F.col("weeks_after") == 0, F.col("users"))).over(of_cohort))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property and day, the users active on that day, within 7 and within 28 days.

    An active day counts for the days that follow until the span or the user's next active day ends
    it. So each adds one to a span's users and takes one off later, and running sums do the rest.
    """
    known = _first(spark, tables_dir, "property_id", "user_pseudo_id", "event_ts").where(F.col("user_pseudo_id").isNotNull())
    active = known.select("property_id", "user_pseudo_id", event_date("event_ts").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("property_id", "user_pseudo_id").orderBy("day"))
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(f"users_{n}") for n in ACTIVE_DAYS], F.col("day").alias("seen"))]
    for n in ACTIVE_DAYS:
        end = F.least(F.date_add("day", n), F.col("again"))
        changes.append(F.struct(end.alias("day"), *[F.lit(-int(n == m)).alias(f"users_{m}") for m in ACTIVE_DAYS], F.lit(None).cast("date").alias("seen")))
    counts = [f"users_{n}" for n in ACTIVE_DAYS]
    # One row per property and day from here on.
    daily = active.withColumn("again", again).select("property_id", F.inline(F.array(*changes))).groupBy("property_id", "day").agg(
        *[F.sum(c).alias(c) for c in counts], F.max("seen").alias("seen"))
    so_far = Window.partitionBy("property_id").orderBy("day")
    running = daily.select("property_id", "day", *[F.sum(c).over(so_far).alias(c) for c in counts], F.lead("day").over(so_far).alias("next"), F.max("seen").over(Window.partitionBy()).alias("latest"))
    days = F.sequence("day", F.least(F.date_sub("next", 1), F.col("latest")))
    return running.where("users_28 > 0 and day <= latest").select("property_id", F.explode(days).alias("event_date"), *counts)


def landing_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per page that opened them: how many ended at once, engagement, purchases, revenue."""
    events = _first(spark, tables_dir, "event_id", "property_id", "event_name", "event_ts", "user_pseudo_id", "page_location", "engagement_ms", "event_value")
    bought = F.col("event_name") == "purchase"
    sessions = sessionize(
        events.where(F.col("user_pseudo_id").isNotNull()), ["property_id", "user_pseudo_id"],
        sums={"ms": F.coalesce("engagement_ms", F.lit(0)), "purchases": F.coalesce(bought, F.lit(False)).cast("int"),
              "revenue": F.when(bought, F.coalesce("event_value", F.lit(0.0))).otherwise(0.0)},
        firsts={"landing_page": F.regexp_extract("page_location", r"^[^?#]*", 0)},
    )
    return sessions.groupBy("property_id", "landing_page").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("events") == 1).alias("bounces"), (F.sum("ms") / 1000).alias("engagement_s"),
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))


def event_parameter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameters each event name carries, by type: how often, in which range and since when."""
    allow_repeated_keys(spark)
    events = _first(spark, tables_dir, "event_name", "event_ts", "params")
    held = F.try_variant_get(F.when(is_json_object("params"), F.try_parse_json("params")), "$", "map<string,variant>")
    # An entry without a key stands for the event itself.
    event = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    each = events.select("event_name", "event_ts", F.inline(F.concat(event, F.coalesce(F.map_entries(held), F.array().cast("array<struct<key:string,value:variant>>")))))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).when(kind == "VOID", "null").when(F.col("key").isNotNull(), "number")
    number = F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double"))
    counted = each.withColumn("value_type", named).groupBy("event_name", F.col("key").alias("parameter"), "value_type").agg(
        F.count("*").alias("events"), F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    total = F.max(F.when(F.col("parameter").isNull(), F.col("events"))).over(Window.partitionBy("event_name"))
    return counted.withColumn("share", F.col("events") / total).where(F.col("parameter").isNotNull()).select(
        "event_name", "parameter", "value_type", "events", "share", "min_value", "max_value", "first_ts", "last_ts")
