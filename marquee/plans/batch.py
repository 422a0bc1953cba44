"""Batch jobs over the user, movie and ratings files and the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators import approx, catalogue, paging, quality, stats, titles
from marquee.operators.also_rated import also_rated
from marquee.operators.audience import audience, monthly_summaries
from marquee.operators.close_titles import close_titles
from marquee.operators.records import history_documents, null_profile, observed_nulls, to_messages
from marquee.operators.triples import split_parts
from marquee.plans.common import JSON_RECORDS, records, table, triples, write_json, write_parquet
from marquee.streaming.store import AppendTable
from marquee.workspace import run_dir

# --- records ---------------------------------------------------------------


def etl_denormalised_ratings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Join ratings, users and movies into 28-field records and write them as gzipped JSON.

    The records go to ``records`` below ``folder`` (by default a new one). Nulls per
    column are counted while they are written, and stored beside them as ``null_counts``.
    """
    folder = folder or run_dir(spark, "etl_denormalised_ratings")
    recs, nulls = observed_nulls(records(spark, data_dir))
    recs.write.options(**JSON_RECORDS).json(f"{folder}/records")
    counts = spark.createDataFrame(list(nulls.get.items()), "column string, nulls long")
    counts.coalesce(1).write.json(f"{folder}/null_counts")
    return spark.read.schema(schemas.RECORD).json(f"{folder}/records")


def etl_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the denormalised records (28 rows)."""
    return null_profile(records(spark, data_dir))


def replay_records_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as one JSON message (all 28 keys, nulls written), sent once.

    The messages go to the topic's stored form (UTF-8 ``value`` bytes) in a
    single pass; the returned frame holds their text.
    """
    msgs = to_messages(records(spark, data_dir))
    out = write_parquet(msgs.select(F.col("value").cast("binary").alias("value")), spark, "rating_topic")
    return out.select(F.col("value").cast("string").alias("value"))


def shuffle_records(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Records in a repeatable shuffled order: shuffle_rank 1..n by a seeded hash.

    The rank follows (hash of all fields and the seed, then the fields), so it
    depends on the content only, not on partitioning or input order; equal
    records are interchangeable. Written as JSON records.

    Hashes are even, so their leading bits deal the records to small ranges. The ranges are
    counted first; then records are ranked within theirs as they are written, and stored only once.
    """
    fields = [F.col(c) for c in schemas.RECORD_FIELDS]
    keyed = records(spark, data_dir).withColumn("_h", F.xxhash64(*fields, F.lit(seed)))
    keyed = keyed.withColumn("_range", F.shiftright("_h", 48))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = write_parquet(keyed.groupBy("_range").agg(F.count("*").alias("_n")), spark, "shuffle_ranges")
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in schemas.RECORD_FIELDS]
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = keyed.repartitionByRange("_range").withColumn("_place", place)
    ranked = placed.join(F.broadcast(starts), "_range").select(
        *schemas.RECORD_FIELDS, (F.col("_start") + F.col("_place")).alias("shuffle_rank")
    )
    schema = T.StructType(schemas.RECORD.fields + [T.StructField("shuffle_rank", T.LongType())])
    return write_json(ranked, spark, "shuffled_records", schema)


# --- catalogue and quality --------------------------------------------------


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie table (release date as date, genre list), written as Parquet."""
    return write_parquet(catalogue.clean_films(table(spark, data_dir, "films")), spark, "movies")


def unparsable_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.unparsable_release_dates(table(spark, data_dir, "films"))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.duplicate_titles(table(spark, data_dir, "films"))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.unrated_films(table(spark, data_dir, "films"), table(spark, data_dir, "film_ratings"))


def validate_ratings_file(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Check every rating row; passing rows go to the table ``clean_ratings``, failing ones are returned.

    The rows are checked once and stored by ``reason``, so each of both reads only its own
    part. ``clean_ratings`` lies below ``folder`` (by default a new one).
    """
    folder = folder or run_dir(spark, "validated_ratings")
    checked = quality.check_ratings(
        table(spark, data_dir, "film_ratings"), table(spark, data_dir, "viewers"), table(spark, data_dir, "films")
    )
    out = write_parquet(checked, spark, "checked_ratings", partitionBy=["reason"])
    columns = ["userId", "movieId", "rating", "timestamp"]
    out.where(F.col("reason").isNull()).select(*columns).write.parquet(f"{folder}/clean_ratings")
    return out.where(F.col("reason").isNotNull()).select(*columns, "reason")


def duplicate_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rating_pairs(table(spark, data_dir, "film_ratings"))


def incomplete_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incomplete_demographics(table(spark, data_dir, "viewers"))


def unknown_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_occupations(table(spark, data_dir, "viewers"), table(spark, data_dir, "occupation_names"))


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rating set, written as Parquet."""
    kept = quality.active_user_ratings(
        table(spark, data_dir, "film_ratings"), table(spark, data_dir, "viewers"), table(spark, data_dir, "films")
    )
    return write_parquet(kept, spark, "active_user_ratings")


# --- triples and statistics -------------------------------------------------


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current triples, written as the model's training table."""
    return write_parquet(triples(spark, data_dir), spark, "training_triples")


def split_train_test(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/20 seeded hash split of the triples; both parts written (partitioned by part)."""
    parts = split_parts(triples(spark, data_dir), 0.2, seed)
    out = write_parquet(parts, spark, "triples_split", partitionBy=["part"])
    return out.select("userId", "movieId", "rating", "part")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.baseline_rmse(triples(spark, data_dir))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.dataset_totals(
        table(spark, data_dir, "viewers"), table(spark, data_dir, "films"), table(spark, data_dir, "film_ratings")
    )


def ratings_per_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ratings_per_user(table(spark, data_dir, "film_ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_rating_stats(triples(spark, data_dir), table(spark, data_dir, "films"))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_rating_histogram(triples(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_rated_movies(triples(spark, data_dir), table(spark, data_dir, "films"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_rated_movies(triples(spark, data_dir), table(spark, data_dir, "films"))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = stats.movie_genres(table(spark, data_dir, "films"), table(spark, data_dir, "genre_names"))
    return stats.genre_rating_summary(triples(spark, data_dir), genres)


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = stats.movie_genres(table(spark, data_dir, "films"), table(spark, data_dir, "genre_names"))
    return stats.user_genre_preferences(triples(spark, data_dir), genres)


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_rating_volume(table(spark, data_dir, "film_ratings"))


# --- approximate profiles ---------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_raters_per_movie(table(spark, data_dir, "film_ratings"))


def approx_dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.dataset_totals(table(spark, data_dir, "film_ratings"))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.popular_movies(table(spark, data_dir, "film_ratings"))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.user_activity_quantiles(table(spark, data_dir, "film_ratings"))


# --- lookups and pages ------------------------------------------------------


def ratings_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = paging.requested_ids(table(spark, data_dir, "lookup_requests"), "user")
    return paging.records_of(records(spark, data_dir), ids, "userId")


def user_rating_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating record of each requested user as a JSON document with UTC times."""
    return history_documents(ratings_of_user(spark, data_dir))


def genre_flags_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each movie's genre list and its flags say the same."""
    return catalogue.genre_round_trip(table(spark, data_dir, "films"))


def ratings_of_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = paging.requested_ids(table(spark, data_dir, "lookup_requests"), "movie")
    return paging.records_of(records(spark, data_dir), ids, "movieId")


def paginate_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with page and position, written sorted by position."""
    paged = paging.paginate(records(spark, data_dir)).sortWithinPartitions("position")
    return write_parquet(paged, spark, "paged_records")


def ratings_page(spark: SparkSession, data_dir: str) -> DataFrame:
    paged = paging.paginate(records(spark, data_dir))
    return paging.requested_pages(paged, table(spark, data_dir, "lookup_requests"))


def ratings_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.page_count(records(spark, data_dir))


def lookup_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.request_status(table(spark, data_dir, "lookup_requests"), records(spark, data_dir))


# --- title requests ---------------------------------------------------------


def title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_details(table(spark, data_dir, "title_requests"), table(spark, data_dir, "films"))


def title_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_raters(
        table(spark, data_dir, "title_requests"), table(spark, data_dir, "films"), table(spark, data_dir, "film_ratings")
    )


def title_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_matches(table(spark, data_dir, "title_requests"), table(spark, data_dir, "films"))


def suggest_close_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three movies at most three typing errors away from each requested title that finds none."""
    return close_titles(table(spark, data_dir, "title_requests"), table(spark, data_dir, "films"))


def also_rated_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies whose raters overlap most with each movie's, written as a table; needs no trained model."""
    return write_parquet(also_rated(triples(spark, data_dir).select("userId", "movieId")), spark, "also_rated")


def audience_by_period(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated raters per month, trailing year and to date, from one stored summary per month.

    With a ``folder`` used before, only months after the last one stored there are read from the ratings.
    """
    summaries = AppendTable(spark, f"{folder or run_dir(spark, 'audience')}/months", T.StructType.fromDDL("month date, users binary"))
    summaries.create()
    stored = summaries.read()
    summaries.append(monthly_summaries(table(spark, data_dir, "film_ratings"), stored), stored.count())
    return audience(summaries.read())
