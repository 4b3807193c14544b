"""Applications that nobody outside a closed circle of reviewers checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.functions.text import null_if_token, strip
from warden.operators.reviews import null_or_nobody
from warden.session import materialize


def person(name: Column) -> Column:
    """A person's name without surrounding whitespace and in lower case; null for nobody."""
    plain = F.lower(strip(null_if_token(name)))
    return F.when(~null_or_nobody(plain), plain)


def review_circles(log: DataFrame, owners: DataFrame) -> DataFrame:
    """Applications whose owner and reviewers all belong to one circle of mutual checks.

    `owners` has one row per application (app_id, owner). Someone who reviewed any
    entry of an application checks its owner; a circle is a largest set of people
    in which checks lead from each to every other. Applications that only their
    owner reviews are left out. The log shrinks to distinct (application, reviewer)
    pairs before anything is joined.
    """
    reviewers = log.select("app_id", person(F.col("reviewed_by")).alias("reviewer")).filter("reviewer is not null").distinct()
    owned = owners.select("app_id", person(F.col("owner")).alias("owner")).filter("owner is not null")
    reviews = materialize(owned.join(reviewers, "app_id"), "application-reviewers")
    members = closed_circles(reviews.select("reviewer", "owner"))
    sizes = members.groupBy("circle").agg(F.count(F.lit(1)).alias("people"))

    apps = reviews.join(members.withColumnRenamed("person", "reviewer"), "reviewer", "left").groupBy("app_id", "owner").agg(
        F.count(F.lit(1)).alias("reviewers"), F.count("circle").alias("in_circles"), F.min("circle").alias("circle"),
        F.max("circle").alias("last_circle"), F.max(F.col("reviewer") != F.col("owner")).alias("others"))
    closed = apps.filter("others and in_circles = reviewers and circle = last_circle")
    return closed.join(members.withColumnRenamed("person", "owner"), ["owner", "circle"]).join(sizes, "circle").select(
        "app_id", "owner", "circle", "people", "reviewers")


def closed_circles(links: DataFrame) -> DataFrame:
    """(person, circle) for everyone from whom links lead to somebody else and back.

    `links` has two text columns, from whom and to whom; repeated links, links to
    oneself and nulls change nothing. A circle is named by its smallest person.

    Each round finds the smallest person upstream of everyone, and then the
    smallest downstream among those who share it. Whoever has the same one on both
    sides is in that person's circle; the others can only share a circle with people
    who agree with them on both, so all links between different groups go. A round
    takes as many steps as the longest of the shortest chains has links. People and
    links stay in tables throughout; the driver learns only whether any are left.
    """
    links = links.toDF("a", "b").filter("a <> b").distinct()
    found = links.select(F.col("a").alias("person"), F.col("b").alias("circle")).limit(0)
    while True:
        links = _without_ends(links)
        if links.isEmpty():
            return found
        up = _smallest_upstream(links)
        links = _within(links, up)
        down = _smallest_upstream(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = up.join(down.withColumnRenamed("smallest", "down"), "person")
        found = found.unionByName(both.filter("smallest = down").select("person", F.col("smallest").alias("circle")))
        links = _within(links, both.filter("smallest <> down").select("person", F.col("down").alias("smallest")))


def _without_ends(links: DataFrame) -> DataFrame:
    """Drop links from people to whom none leads and to people from whom none leads, while that removes many."""
    links = materialize(links, "checks")
    before, left = None, links.count()
    while left and (before is None or left < 0.9 * before):
        reached = links.select(F.col("b").alias("a")).distinct()
        leading = links.select(F.col("a").alias("b")).distinct()
        links = materialize(links.join(reached, "a", "semi").join(leading, "b", "semi").select("a", "b"), "checks")
        before, left = left, links.count()
    return links


def _smallest_upstream(links: DataFrame) -> DataFrame:
    """(person, smallest): the smallest of the person and all from whom links lead there."""
    people = links.select(F.explode(F.array("a", "b")).alias("person")).distinct()
    people = people.select("person", F.col("person").alias("smallest"), F.lit(True).alias("news"))
    while True:
        told = people.filter("news").join(links, F.col("person") == F.col("a")).groupBy(F.col("b").alias("person")).agg(
            F.min("smallest").alias("told"))
        people = materialize(people.join(told, "person", "left").select(
            "person", F.least("smallest", "told").alias("smallest"),
            F.coalesce(F.col("told") < F.col("smallest"), F.lit(False)).alias("news")), "upstream")
        if people.filter("news").isEmpty():
            return people.drop("news")


def _within(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links between people of the same group."""
    ends = [groups.toDF(end, f"{end}_group") for end in ("a", "b")]
    return materialize(links.join(ends[0], "a").join(ends[1], "b").filter("a_group = b_group").select("a", "b"), "checks")
