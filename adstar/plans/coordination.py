"""Groups of users whom one operator seems to drive: they keep turning up together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.config import run_folder
from adstar.functions.time import MICROS_PER_MINUTE, floor_div
from adstar.operators.components import connected_components
from adstar.sources.tables import Tables, catalog


def dense_core(visits: DataFrame, company: int, meetings: int, share: float) -> DataFrame:
    """The largest part of ``visits`` (client, user_id, place, places) that holds itself together.

    In it, every place has at least ``company`` users, and every user at least ``meetings``
    places that are at least ``share`` of all their ``places``. Whoever falls short is peeled
    off, which may leave others short, until nobody is; the order does not matter. Every
    round is written, and only what it kept is read by the next.
    """
    spark, folder, kept, rounds = visits.sparkSession, run_folder(visits.sparkSession, "core"), None, 0
    while True:
        visits.write.parquet(path := f"{folder}/round-{rounds}")
        visits = spark.read.schema(visits.schema).parquet(path)
        left = visits.count()
        if left == kept:
            return visits
        kept, rounds = left, rounds + 1
        places = visits.groupBy("client", "place").agg(F.count("*").alias("n")).filter(F.col("n") >= company)
        visits = visits.join(places.drop("n"), ["client", "place"], "left_semi")
        users = visits.groupBy("client", "user_id").agg(F.count("*").alias("n"), F.first("places").alias("of"))
        users = users.filter((F.col("n") >= meetings) & (F.col("n") >= share * F.col("of")))
        visits = visits.join(users.select("client", "user_id"), ["client", "user_id"], "left_semi")


def coordinated_robot_groups(
    spark: SparkSession, source: str | Tables, company: int = 3, meetings: int = 5, share: float = 0.5, crowd: int = 200
) -> DataFrame:
    """Users who spend most of their visits with the same others, on the same site in the same minute.

    Returns each user's ``robot_group`` (its smallest user id), their ``meetings``, the share of
    their visits these make up, and ``group_users``. A user may be very active without being
    in a group: chance meetings are a small part of their visits. A site's minute with
    more than ``crowd`` users is a crowd, in which meeting says nothing, and counts only as a
    visit. Repeated impressions change nothing; those without user, site or time are left out.
    """
    seen = catalog(spark, source).impression.dropna(subset=["user_id", "site_id_dcm", "event_time"])
    visits = seen.select("client", "user_id", F.struct("site_id_dcm", floor_div("event_time", MICROS_PER_MINUTE).alias("minute")).alias("place")).distinct()
    visits.write.parquet(path := f"{run_folder(spark, 'coordination')}/visits")
    visits = spark.read.schema(visits.schema).parquet(path)
    # Places and users that can never qualify go first, so that little is left to peel.
    met = visits.groupBy("client", "place").agg(F.count("*").alias("n")).filter(F.col("n").between(company, crowd))
    active = visits.groupBy("client", "user_id").agg(F.count("*").alias("places")).filter(F.col("places") >= meetings)
    core = dense_core(
        visits.join(met.drop("n"), ["client", "place"], "left_semi").join(active, ["client", "user_id"]), company, meetings, share
    )
    user = F.struct("client", F.lit(False).alias("is_place"), F.col("user_id").alias("id"))
    place = F.struct("client", F.lit(True).alias("is_place"), F.to_json("place").alias("id"))
    groups = connected_components(core.select(user.alias("a"), place.alias("b"))).filter(~F.col("node.is_place")).select(
        F.col("node.client").alias("client"), F.col("node.id").alias("user_id"), F.col("component.id").alias("robot_group")
    )
    sizes = groups.groupBy("client", "robot_group").agg(F.count("*").alias("group_users"))
    own = core.groupBy("client", "user_id").agg(F.count("*").alias("meetings"), (F.count("*") / F.first("places")).alias("share"))
    return groups.join(sizes, ["client", "robot_group"]).join(own, ["client", "user_id"]).select(
        "client", "robot_group", "user_id", "meetings", "share", "group_users"
    )
