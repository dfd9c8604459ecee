"""Visits attributed to persons through the browsers and logins that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def least_connected(links: DataFrame) -> DataFrame:
    """``a, least``: for every ``a`` of the links ``a, b``, with ``b`` below ``a``, the least id it is connected to.

    Every round points each id to the least one it knows and hands its other links
    on to that one.  Links never grow in number, and long chains shorten by a
    factor each round, until every id has one link, to an id that has none.
    """
    links = cut_lineage(links.distinct())
    while True:
        # all neighbours above an id move to the least id among its neighbours and itself
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.min("b").alias("hub")).select("a", F.least("a", "hub").alias("hub"))
        above = both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        # all neighbours below an id, and the id itself, move to the least of them
        lowest = above.groupBy("a").agg(F.min("b").alias("hub"))
        below = above.join(lowest, "a").select(
            F.when(F.col("b") == F.col("hub"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("hub").alias("b"))
        links = cut_lineage(below.distinct())
        ends = links.select(F.col("b").alias("a")).distinct()
        several = links.groupBy("a").count().where("count > 1").select("a")
        if links.join(ends, "a", "left_semi").select("a").union(several).isEmpty():
            return links.withColumnRenamed("b", "least")


def visit_persons(visit: DataFrame) -> DataFrame:
    """``visit_id, person_login, person_visitor``: the least login and browser of each visit's person.

    Browsers are first reduced to links between the logins used in them, a far
    smaller graph than that of all visits.  Visits without a login take their
    person from the browser, and those with neither have none.
    """
    known = visit.where("visitor_id IS NOT NULL AND user_login_id IS NOT NULL").select("visitor_id", "user_login_id").distinct()
    browsers = cut_lineage(known.groupBy("visitor_id").agg(F.min("user_login_id").alias("login")))
    links = known.join(browsers, "visitor_id").where("user_login_id > login").select(
        F.col("user_login_id").alias("a"), F.col("login").alias("b"))
    persons = least_connected(links).withColumnRenamed("a", "login")

    def person_of(df: DataFrame) -> DataFrame:
        return df.join(persons, "login", "left").withColumn("person_login", F.coalesce("least", "login")).drop("least")

    browser_persons = person_of(browsers)
    first_browser = browser_persons.groupBy("person_login").agg(F.min("visitor_id").alias("person_visitor"))
    logins = visit.where("user_login_id IS NOT NULL").select(F.col("user_login_id").alias("login")).distinct()
    by_login = person_of(logins).join(first_browser, "person_login", "left").withColumnRenamed("login", "user_login_id")
    by_browser = browser_persons.join(first_browser, "person_login").drop("login")

    columns = ["visit_id", "person_login", "person_visitor"]
    anonymous = visit.where("user_login_id IS NULL")
    return (visit.where("user_login_id IS NOT NULL").select("visit_id", "user_login_id").join(by_login, "user_login_id")
            .select(columns)
            .unionByName(anonymous.where("visitor_id IS NOT NULL").select("visit_id", "visitor_id")
                         .join(by_browser, "visitor_id", "left")
                         .withColumn("person_visitor", F.coalesce("person_visitor", "visitor_id")).select(columns))
            .unionByName(anonymous.where("visitor_id IS NULL").select(
                "visit_id", *[F.lit(None).cast("string").alias(c) for c in columns[1:]])))
