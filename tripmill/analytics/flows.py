"""Origin-destination flow analysis across zones and boroughs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import ratio
from tripmill.functions.times import utc_date
from tripmill.functions.trips import whole_duration_seconds
from tripmill.operators.cleanse import clean_movements
from tripmill.operators.enrich import add_zones
from tripmill.operators.page_rank import page_rank
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.shortest_paths import shortest_paths
from tripmill.schema import (
    DESTINATION,
    DISTANCE,
    DROPOFF_TIME,
    LOCATION,
    ORIGIN,
    PICKUP_TIME,
    ROUTE,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint, materialize


def aggregate_borough_flows(clean_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate trips, share of origin trips, mean distance and mean duration by borough pair."""
    duration = F.when(
        whole_duration_seconds() > 0, whole_duration_seconds().cast("double")
    )
    routes_df = clean_df.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"),
        F.sum(DISTANCE).alias("miles"),
        F.count(duration).alias("timed_trips"),
        F.sum(duration).alias("seconds"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("trips", "miles", "timed_trips", "seconds")
    ]
    flows_df = (
        add_zones(routes_df, zones_df).groupBy("PUBorough", "DOBorough").agg(*sum_exprs)
    )
    trip_count = F.col("trips")
    return flows_df.select(
        "PUBorough",
        "DOBorough",
        trip_count.alias("trip_count"),
        (trip_count / F.sum(trip_count).over(Window.partitionBy("PUBorough"))).alias(
            "share"
        ),
        (F.col("miles") / trip_count).alias("mean_distance"),
        ratio(F.col("seconds"), F.col("timed_trips")).alias("mean_duration_seconds"),
    )


def find_busiest_routes(
    clean_df: DataFrame, zones_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each pickup borough's top routes by trip count, breaking ties by lower location ID."""
    routes_df = clean_df.groupBy(*ROUTE).agg(F.count("*").alias("trip_count"))
    rank_window = Window.partitionBy("PUBorough").orderBy(F.desc("trip_count"), *ROUTE)
    return (
        add_zones(routes_df, zones_df)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select("PUBorough", "route_rank", *ROUTE, "PUZone", "DOZone", "trip_count")
    )


def compute_net_flows(clean_df: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow per location and date."""

    def build_event(location_col: str, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(location_col).alias(LOCATION),
            utc_date(time_col).alias("flow_date"),
            F.lit(is_arrival).alias("arrives"),
        )

    events = F.array(
        build_event(ORIGIN, PICKUP_TIME, False),
        build_event(DESTINATION, DROPOFF_TIME, True),
    )
    cumulative_window = Window.partitionBy(LOCATION).orderBy("flow_date")
    return (
        clean_df.select(F.inline(events))
        .groupBy(LOCATION, "flow_date")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net").over(cumulative_window))
    )


def compute_location_pagerank(clean_df: DataFrame) -> DataFrame:
    """Compute each location's departures and PageRank in the trip-weighted route graph."""
    edges_df = clean_df.groupBy(*ROUTE).count().toDF("source", "target", "weight")
    return page_rank(edges_df).toDF(LOCATION, "departures", "score")


def find_fastest_paths(clean_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all connected locations in the route graph.

    An edge is a route between different locations with at least ``min_trips`` trips of positive
    duration. Its cost is their lower median duration, which is always an observed value.
    """
    timed_df = clean_df.filter(
        (F.col(ORIGIN) != F.col(DESTINATION)) & (whole_duration_seconds() > 0)
    )
    durations_df = materialize(
        timed_df.select(*ROUTE, whole_duration_seconds().alias("seconds"))
    )
    medians_df = exact_quantiles(
        durations_df, ROUTE, "seconds", {"median": 0.5}, interpolate=False
    )
    frequent_df = medians_df.filter(F.col("value_count") >= min_trips)
    edges_df = checkpoint(
        frequent_df.select(*ROUTE, "median").toDF("source", "target", "cost")
    )
    direct_df = edges_df.withColumnRenamed("cost", "direct_seconds")
    paths_df = shortest_paths(edges_df).join(direct_df, ["source", "target"], "left")
    return paths_df.toDF(
        "from_location", "to_location", "travel_seconds", "legs", "direct_seconds"
    )


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the borough-level origin-destination matrix from clean trips."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return aggregate_borough_flows(clean_df, read_table(spark, tables_dir, "zones"))


def top_routes_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten busiest routes per pickup borough from clean trips."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return find_busiest_routes(clean_df, read_table(spark, tables_dir, "zones"))


def zone_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily net flow of clean trips per zone to show vehicle surplus or shortage."""
    return compute_net_flows(clean_movements(read_table(spark, tables_dir, "trips")))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality from clean trips."""
    return compute_location_pagerank(
        clean_movements(read_table(spark, tables_dir, "trips"))
    )


def zone_fastest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the zone-to-zone shortest travel time matrix from clean trips."""
    return find_fastest_paths(clean_movements(read_table(spark, tables_dir, "trips")))
