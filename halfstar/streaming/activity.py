"""Streaming aggregations of rating activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.weeks import SECONDS_PER_HALF_WEEK, review_week
from halfstar.operators.deliveries import get_valid_events
from halfstar.operators.ordering import top_with_ties
from halfstar.sources.incremental import UpsertTable, VersionedTable
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.runner import FileStream, cache_for_join


def maintain_weekly_ratings(stream: FileStream) -> DataFrame:
    """Upsert the rating count and mean per review week into ``weeks``.

    Late events update the week of their event time. ``n_late`` counts the events received after
    their week ended.
    """
    weekly_table = UpsertTable(
        stream.output / "weeks",
        "review_week BIGINT, n_ratings BIGINT, mean_rating DOUBLE, n_late BIGINT",
        ["review_week"],
    )
    week_end_ts = F.try_add("review_week", F.lit(SECONDS_PER_HALF_WEEK))
    weekly_stats_df = (
        get_valid_events(stream.read(FEED_SCHEMA))
        .withColumn("review_week", review_week("ts"))
        .groupBy("review_week")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(F.col("received_ts") >= week_end_ts).alias("n_late"),
        )
    )
    stream.run(weekly_stats_df, weekly_table.write, mode="update")
    return weekly_table.read()


def maintain_top_titles(
    stream: FileStream, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Maintain the ``top_n`` most-rated titles, including ties, in ``chart``.

    Counts never decrease, so each ranking needs only the previous one and the titles updated in
    the current micro-batch.
    """
    ranking_table = VersionedTable(
        stream.output / "chart", "title STRING, n_ratings BIGINT, rank INT"
    )

    def write_batch(batch_id: int, updates_df: DataFrame) -> None:
        candidates = (
            ranking_table.read().drop("rank").unionByName(updates_df).groupBy("title")
        )
        counts_df = candidates.agg(F.max("n_ratings").alias("n_ratings"))
        ranking_table.write(batch_id, top_with_ties(counts_df, "n_ratings", top_n))

    with cache_for_join(movies.select("movie_id", "title"), "movie_id") as titles_df:
        events_df = get_valid_events(stream.read(FEED_SCHEMA)).join(
            titles_df, "movie_id", "left"
        )
        stream.run(
            events_df.groupBy("title").agg(F.count("*").alias("n_ratings")),
            write_batch,
            "update",
        )
    return ranking_table.read().orderBy("rank", "title")
