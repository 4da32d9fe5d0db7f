"""Batch jobs over the trip log tables.

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns a lazy DataFrame; nothing is
collected to the driver.  Jobs that write files use a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tripflow.operators import (calendar, cleaning, feed, frequency, graph, names, pairs, paths,
                                pseudonyms, routes, sketches, trips)
from tripflow.sources import tables

# Passenger looked up by the companion search (the pooled account).
POOLED_ACCOUNT = 4242424


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_teleports(tables.teleports(spark, tables_dir))


def clean_teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_teleports(tables.teleports(spark, tables_dir))


def clean_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_passengers(tables.passengers(spark, tables_dir))


def dedupe_teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_teleports(tables.teleports(spark, tables_dir))


def monthly_teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_teleports(_legs(spark, tables_dir))


def monthly_teleports_first_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_teleports_first_date(_legs(spark, tables_dir))


def monthly_teleports_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_teleports_by_year(_legs(spark, tables_dir))


def monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_active_passengers(_legs(spark, tables_dir))


def trip_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trip_volume_forecast(_legs(spark, tables_dir))


def passenger_teleport_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.passenger_teleport_counts(_legs(spark, tables_dir))


def passenger_names_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.names_first_match(tables.passengers(spark, tables_dir))


def top_passengers_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_passengers_inner(_legs(spark, tables_dir),
                                          tables.passengers(spark, tables_dir))


def top_passengers_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_passengers_unknown(_legs(spark, tables_dir),
                                            tables.passengers(spark, tables_dir))


def top_passengers_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_passengers_distinct(_legs(spark, tables_dir),
                                             tables.passengers(spark, tables_dir))


def top_passengers_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_passengers_with_ties(_legs(spark, tables_dir))


def passengers_without_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.passengers_without_names(_legs(spark, tables_dir),
                                              tables.passengers(spark, tables_dir))


def passengers_with_several_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.passengers_with_several_names(tables.passengers(spark, tables_dir))


def teleport_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.teleport_manifests(_legs(spark, tables_dir))


def raw_companion_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.raw_companion_pairs(_legs(spark, tables_dir))


def companion_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.companion_edges(_legs(spark, tables_dir))


def frequent_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.frequent_companions(_legs(spark, tables_dir))


def companions_no_self_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.companions_no_self_pairs(_legs(spark, tables_dir))


def companions_of_passenger(spark: SparkSession, tables_dir: str,
                            passenger_id: int = POOLED_ACCOUNT) -> DataFrame:
    return pairs.companions_of_passenger(_legs(spark, tables_dir), passenger_id)


def companions_between_dates(spark: SparkSession, tables_dir: str, min_count: int = 3,
                             start: dt.date = dt.date(1997, 1, 1),
                             end: dt.date = dt.date(1997, 12, 31)) -> DataFrame:
    return pairs.companions_between_dates(_legs(spark, tables_dir), min_count, start, end)


def companions_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.companions_per_year(_legs(spark, tables_dir))


def companions_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.companions_with_names(
        pairs.frequent_companions(_legs(spark, tables_dir)),
        frequency.names_first_match(tables.passengers(spark, tables_dir)))


def repeated_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.repeated_boardings(_legs(spark, tables_dir))


def trip_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.trip_size_distribution(_legs(spark, tables_dir))


def inconsistent_teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.inconsistent_teleports(_legs(spark, tables_dir))


def passenger_leg_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.passenger_leg_history(_legs(spark, tables_dir))


def travel_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.travel_paths(_legs(spark, tables_dir))


def longest_run_outside_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.longest_runs(_legs(spark, tables_dir))


def next_destination_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.next_destination_model(_legs(spark, tables_dir))


def passenger_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.passenger_profiles(_legs(spark, tables_dir), tables.passengers(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_counts(_legs(spark, tables_dir))


def country_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_arrivals(_legs(spark, tables_dir))


def top_routes_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_routes_per_year(_legs(spark, tables_dir))


def country_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_values(tables.teleports(spark, tables_dir))


def name_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.name_values(tables.passengers(spark, tables_dir))


def ingest_teleport_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_teleport_feed(tables.teleport_lines(spark, tables_dir))


def ingest_passenger_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_passenger_feed(tables.passenger_lines(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_rejects(tables.teleport_lines(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quality_report(tables.teleport_lines(spark, tables_dir))


def pseudonym_id_map(spark: SparkSession, tables_dir: str,
                     seed: int = pseudonyms.DEFAULT_SEED,
                     id_space: int | None = None) -> DataFrame:
    """Pseudonym ids for all passengers; without an ``id_space`` there is room for each of them."""
    people = tables.passengers(spark, tables_dir)
    return pseudonyms.id_map(people, seed, id_space or pseudonyms.id_space_for(people))


def pseudonym_name_map(spark: SparkSession, tables_dir: str,
                       seed: int = pseudonyms.DEFAULT_SEED) -> DataFrame:
    return pseudonyms.name_map(tables.passengers(spark, tables_dir), seed)


def pseudonym_country_map(spark: SparkSession, tables_dir: str,
                          seed: int = pseudonyms.DEFAULT_SEED) -> DataFrame:
    return pseudonyms.country_map(tables.teleports(spark, tables_dir), seed)


def country_map_json(spark: SparkSession, tables_dir: str,
                     seed: int = pseudonyms.DEFAULT_SEED) -> DataFrame:
    return pseudonyms.map_json(pseudonyms.country_map(tables.teleports(spark, tables_dir), seed))


def apply_saved_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the trip log with the saved id map and the saved country map."""
    return pseudonyms.pseudonymise_teleports(
        tables.teleports(spark, tables_dir), tables.passenger_id_map(spark, tables_dir),
        tables.country_pseudonyms(spark, tables_dir).withColumnRenamed("code", "country"),
        broadcast_countries=False)


def approx_monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_monthly_active_passengers(_legs(spark, tables_dir))


def approx_trip_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_trip_size_quantiles(_legs(spark, tables_dir))


def approx_frequent_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_frequent_passengers(_legs(spark, tables_dir))


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_pairs(_legs(spark, tables_dir))


def _frequent_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Companion graph: frequent pairs of two different passengers.
    return (pairs.frequent_companions(_legs(spark, tables_dir))
            .where(F.col("passenger_id_1") < F.col("passenger_id_2")))


def travel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the frequent-companion graph."""
    comps = graph.connected_components(_frequent_edges(spark, tables_dir),
                                       "passenger_id_1", "passenger_id_2")
    return comps.select(F.col("node").alias("passenger_id"),
                        F.col("component").alias("group_id"), F.col("size"))


def travel_trios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of passengers in which every two are frequent companions."""
    tri = graph.triangles(_frequent_edges(spark, tables_dir), "passenger_id_1", "passenger_id_2")
    return tri.select(F.col("n1").alias("passenger_id_1"), F.col("n2").alias("passenger_id_2"),
                      F.col("n3").alias("passenger_id_3"))


def _route_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_legs(spark, tables_dir)
            .where(F.col("origin").isNotNull() & F.col("destination").isNotNull()
                   & (F.col("origin") != F.col("destination"))))


def route_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs between every ordered pair of countries joined by observed routes."""
    edges = _route_legs(spark, tables_dir).select("origin", "destination").distinct()
    hops = graph.hop_distances(edges, "origin", "destination")
    return hops.select(F.col("from_node").alias("from_country"),
                       F.col("to_node").alias("to_country"), "hops")


def country_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of countries over clean legs; dangling countries spread evenly."""
    legs = _legs(spark, tables_dir)
    nodes = (legs.select(F.explode(F.array("origin", "destination")).alias("node"))
             .where(F.col("node").isNotNull()))
    edges = (_route_legs(spark, tables_dir).groupBy("origin", "destination")
             .agg(F.count(F.lit(1)).alias("weight")))
    ranks = graph.pagerank(edges, "origin", "destination", "weight", nodes=nodes)
    return ranks.select(F.col("node").alias("country"), "rank")


def companion_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of passengers over the companion graph (both directions)."""
    e = (pairs.companion_edges(_legs(spark, tables_dir))
         .where(F.col("passenger_id_1") < F.col("passenger_id_2")))
    one, other = F.col("passenger_id_1"), F.col("passenger_id_2")
    ends = F.array(F.struct(one.alias("src"), other.alias("dst")), F.struct(other.alias("src"), one.alias("dst")))
    both = e.select(F.inline(ends), F.col("teleports").alias("weight"))
    ranks = graph.pagerank(both, "src", "dst", "weight")
    return ranks.select(F.col("node").alias("passenger_id"), "rank")


def trip_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.trip_gap_days(_legs(spark, tables_dir))


def feed_file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_lateness(tables.teleport_lines(spark, tables_dir))


def home_return_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.home_return_days(_legs(spark, tables_dir))


def tours_outside_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.tours_outside_home(_legs(spark, tables_dir))


def companion_pairs_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.companion_pairs_by_route(_legs(spark, tables_dir))


def oversized_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.oversized_trips(trips.conform_trips(_legs(spark, tables_dir)))


def anonymity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.crowd_sizes(_legs(spark, tables_dir))


def feed_names_at_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.names_at_landing(tables.teleport_lines(spark, tables_dir),
                                  tables.passenger_lines(spark, tables_dir),
                                  tables.passengers(spark, tables_dir))


def monthly_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_report_revisions(_legs(spark, tables_dir))


def unlogged_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs = _legs(spark, tables_dir)
    return paths.unlogged_moves(trips.conform_trips(legs), trips.boardings(legs))
