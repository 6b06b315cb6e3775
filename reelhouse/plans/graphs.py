"""Link analysis: customer identity clusters and the actor collaboration graph.

Links are never expanded to all pairs inside a group. Patrons sharing an
e-mail or an address are linked to the group's smallest member only (a star),
and actors are linked through their films as a bipartite actor-film graph.
Components and distances are computed by iterated joins (reelhouse.operators.graph).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import email_norm
from reelhouse.operators.graph import connected_components
from reelhouse.session import checkpoint_root


def _star_links(df: DataFrame, member: str, group: str) -> DataFrame:
    """Edges from every member of a group to the group's smallest member."""
    hub = df.groupBy(group).agg(F.min(member).alias("_hub"))
    return df.join(hub, group).select(F.col(member).alias("a"), F.col("_hub").alias("b"))


def customer_identity_clusters(patron: DataFrame) -> DataFrame:
    """Patrons linked through a shared e-mail or address, labelled by the smallest id in each cluster."""
    p = patron.select("customer_id", email_norm(F.col("email")).alias("email_norm"), "address_id")
    links = _star_links(p.where(F.col("email_norm").isNotNull()), "customer_id", "email_norm").unionByName(
        _star_links(p.where(F.col("address_id").isNotNull()), "customer_id", "address_id"))
    labels = connected_components(p.select(F.col("customer_id").alias("id")), links, "id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")


def actor_collaboration_components(film_actor: DataFrame) -> DataFrame:
    """Actors connected through chains of shared films, labelled by the smallest actor id."""
    credits = film_actor.select("actor_id", "film_id").distinct()
    links = _star_links(credits, "actor_id", "film_id")
    labels = connected_components(credits.select(F.col("actor_id").alias("id")), links, "id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("actor_id"), F.col("component").alias("component_id"), "component_size")


def actor_separation_degrees(film_actor: DataFrame, source_actor: int) -> DataFrame:
    """Fewest shared-film steps from one actor to every reachable actor (the source at 0).

    Breadth-first over the bipartite credit graph: each round moves from the
    frontier actors to their films and on to those films' actors.
    """
    checkpoint_root(film_actor.sparkSession)
    credits = film_actor.select("actor_id", "film_id").distinct().checkpoint()
    seen = credits.where(F.col("actor_id") == F.lit(source_actor)).select("actor_id").distinct().select(
        "actor_id", F.lit(0).alias("degree")).checkpoint()
    seen_films = credits.limit(0).select("film_id")
    frontier = seen
    for degree in itertools.count(1):
        films = (frontier.join(credits, "actor_id").select("film_id").distinct()
                 .join(seen_films, "film_id", "left_anti").checkpoint())
        if films.limit(1).count() == 0:
            break
        seen_films = seen_films.unionByName(films).checkpoint()
        step = (films.join(credits, "film_id").select("actor_id").distinct()
                .join(seen.select("actor_id"), "actor_id", "left_anti")
                .select("actor_id", F.lit(degree).alias("degree")).checkpoint())
        if step.limit(1).count() == 0:
            break
        seen = seen.unionByName(step).checkpoint()
        frontier = step
    return seen


# Reference SQL (DuckDB dialect): brute-force closures over small tables, for tests.

ACTOR_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE credit AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
edge AS (SELECT DISTINCT x.actor_id AS a, y.actor_id AS b FROM credit x JOIN credit y ON x.film_id = y.film_id),
reach(a, b) AS (SELECT a, b FROM edge UNION SELECT reach.a, edge.b FROM reach JOIN edge ON reach.b = edge.a)
SELECT a AS actor_id, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a
"""

ACTOR_SEPARATION_DEGREES_SQL = """
WITH RECURSIVE credit AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
edge AS (SELECT DISTINCT x.actor_id AS a, y.actor_id AS b FROM credit x JOIN credit y ON x.film_id = y.film_id
         WHERE x.actor_id <> y.actor_id),
walk(actor_id, degree) AS (
  SELECT min(actor_id), 0 FROM film_actor
  UNION
  SELECT edge.b, walk.degree + 1 FROM walk JOIN edge ON walk.actor_id = edge.a WHERE walk.degree < 64)
SELECT actor_id, CAST(min(degree) AS INT) AS degree FROM walk GROUP BY actor_id
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE p AS (SELECT customer_id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS e,
                            address_id FROM patron),
edge AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM p x JOIN p y
         ON x.customer_id = y.customer_id OR x.e = y.e OR x.address_id = y.address_id),
reach(a, b) AS (SELECT a, b FROM edge UNION SELECT reach.a, edge.b FROM reach JOIN edge ON reach.b = edge.a)
SELECT a AS customer_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
"""
