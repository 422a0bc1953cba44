"""marquee: rating data and recommendations on Apache Spark.

The package reads user, movie and rating exports and a topic of live rating
messages, cleans and joins them, keeps streaming tables current, trains and
tunes ALS factor models and answers lookup, paging and recommendation
requests, all as DataFrame jobs that Catalyst plans and Spark distributes.

Layout:
    sources/    readers for the tables, delimited/JSON files and message streams
    functions/  column expressions (genre lists, strict dates, UTC text, JSON)
    operators/  DataFrame -> DataFrame building blocks
    streaming/  Structured Streaming jobs (ingest, upserts, replay, live counts)
    plans/      end-to-end jobs, each taking (spark, data_dir)
"""

__version__ = "0.1.0"
