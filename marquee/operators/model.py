"""ALS factor models: fit, evaluate, tune, recommend, export.

Spark MLlib's blocked ALS fits the factors (alternating least squares over user and
item blocks). Recommendations come from an exact search that leaves out movies which
can't enter a user's list, so no user x item pairs are ever produced by a cross join here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import dmy_text, film_genres, parse_dmy_date
from marquee.operators.topk import ranked, top_unseen
from marquee.operators.triples import add_folds

#: Session setting: user and item blocks of a fit, which is how many tasks it has. By default it follows the data.
BLOCKS = "spark.marquee.als.blocks"

#: Ratings for which a fit gets one more block. Each vector is sent to every block that needs it, so with
#: small blocks the shuffle would grow faster than the ratings.
BLOCK_RATINGS = 20_000_000


@dataclass(frozen=True)
class AlsSettings:
    """Explicit-feedback ALS settings; ``blocks`` None takes the session setting ``BLOCKS``, or else follows the number of ratings."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.01
    seed: int = 42
    blocks: int | None = None

    def estimator(self, ratings: int = 0) -> ALS:
        als = ALS(
            userCol="userId",
            itemCol="movieId",
            ratingCol="rating",
            rank=self.rank,
            maxIter=self.max_iter,
            regParam=self.reg_param,
            seed=self.seed,
            implicitPrefs=False,
            coldStartStrategy="drop",
        )
        blocks = self.blocks or int(SparkSession.active().conf.get(BLOCKS, "0")) or max(10, ratings // BLOCK_RATINGS)
        return als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)


def als_input(triples: DataFrame) -> DataFrame:
    """Triples with 32-bit ids and a double rating, as ALS takes them."""
    return triples.select(
        F.col("userId").cast("int").alias("userId"),
        F.col("movieId").cast("int").alias("movieId"),
        F.col("rating").cast("float").alias("rating"),
    )


def fit(train: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    data = als_input(train).persist()  # counted, then fitted
    try:
        return settings.estimator(data.count()).fit(data)
    finally:
        data.unpersist()


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (userId, movieId, rating) pairs; pairs with an unknown user or movie are dropped."""
    scored = model.transform(als_input(pairs))
    return scored.select(
        "userId", "movieId", F.col("rating").cast("int").alias("rating"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def predict_known(model: ALSModel, pairs: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the model's score as ``name``; null for an unknown user or movie."""
    users = model.userFactors.select(F.col("id").alias("userId"), F.col("features").alias("_u"))
    items = model.itemFactors.select(F.col("id").alias("movieId"), F.col("features").alias("_i"))
    both = pairs.join(users, "userId", "left").join(items, "movieId", "left")
    product = F.aggregate(F.zip_with("_u", "_i", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, x: a + x)
    return both.select(*pairs.columns, product.cast("float").alias(name))


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: rmse = sqrt(mean((rating - prediction)²))."""
    err = F.col("rating") - F.col("prediction")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def user_mean_rmse(train: DataFrame, scored: DataFrame) -> DataFrame:
    """RMSE of predicting each scored row by its user's mean training rating."""
    means = train.groupBy("userId").agg(F.avg("rating").alias("prediction"))
    return rmse(scored.select("userId", "rating").join(means, "userId"))


def tune(
    train: DataFrame,
    ranks=(10, 20, 30),
    max_iters=(5, 10, 15),
    reg_params=(0.01, 0.1, 1.0),
    folds: int = 5,
    seed: int = 42,
    parallelism: int = 4,
):
    """k-fold cross-validation over the grid; returns (per-setting table, best model).

    Folds come from a seeded hash of (userId, movieId), so they do not depend on
    the partitioning; ``parallelism`` settings are fitted at once. The best
    setting is refitted on the whole training part.
    """
    data = add_folds(als_input(train), folds, seed).persist()
    als = AlsSettings(seed=seed).estimator(data.count())
    grid = (
        ParamGridBuilder()
        .addGrid(als.rank, list(ranks))
        .addGrid(als.maxIter, list(max_iters))
        .addGrid(als.regParam, list(reg_params))
        .build()
    )
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    cv = CrossValidator(
        estimator=als,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        foldCol="fold",
        seed=seed,
        parallelism=parallelism,
    )
    cv_model = cv.fit(data)
    data.unpersist()
    metrics = list(cv_model.avgMetrics)
    best_i = min(range(len(metrics)), key=lambda i: metrics[i])
    rows = [
        (
            int(pm[als.rank]), int(pm[als.maxIter]), float(pm[als.regParam]),
            float(metrics[i]), i == best_i,
        )
        for i, pm in enumerate(grid)
    ]
    spark = train.sparkSession
    table = spark.createDataFrame(
        rows, "rank int, max_iter int, reg_param double, avg_rmse double, best boolean"
    )
    return table, cv_model.bestModel


def recommend_all(model: ALSModel, k: int = 10) -> DataFrame:
    """(userId, rank, movieId, score): the ``k`` best movies of every known user, rank from 1."""
    return ranked(top_unseen(model.userFactors, model.itemFactors, None, k))


def recommend_subset(model: ALSModel, users: DataFrame, k: int = 5) -> DataFrame:
    """Top-k for the given users (column ``userId``); repeats collapse, unknown ids give nothing."""
    ids = users.select(F.col("userId").try_cast("int").alias("id"))
    return ranked(top_unseen(model.userFactors.join(ids, "id", "left_semi"), model.itemFactors, None, k))


def recommend_unseen(
    model: ALSModel, seen: DataFrame, k: int = 10, first_pass: int | None = None
) -> DataFrame:
    """Top-k per known user among known movies the user has not rated; exact.

    With ``first_pass``, only the ``k + first_pass`` movies of the longest vectors are compared
    at first, and the others only for users whose list they can still enter.
    """
    first_block = None if first_pass is None else k + first_pass
    return ranked(top_unseen(model.userFactors, model.itemFactors, seen, k, first_block=first_block))


def factor_table(model: ALSModel) -> DataFrame:
    """kind ('user' / 'item'), id, features for every known user and movie."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items).select(
        "kind", F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features")
    )


def recommend_by_title(
    model: ALSModel,
    title_movies: DataFrame,
    ratings: DataFrame,
    films: DataFrame,
    max_raters: int = 10,
    per_rater: int = 5,
    max_results: int = 10,
) -> DataFrame:
    """For each matched title: its ``max_raters`` smallest known raters, their top
    ``per_rater`` movies, and the ``max_results`` candidates most often picked
    (ties: best score, then smaller movieId), with movie titles.

    ``title_movies`` holds (title, movieId) for each movie carrying a title.
    The rater cut is ``row_number() <= n``, which Spark plans with a partial
    WindowGroupLimit before the shuffle, so a blockbuster title sends at most n
    rows per task; recommendations are computed once per distinct rater.
    """
    known = model.userFactors.select(F.col("id").cast("long").alias("userId"))
    raters = (
        title_movies.join(ratings.select("movieId", "userId"), "movieId")
        .join(known, "userId", "left_semi")
        .select("title", "userId")
        .distinct()
    )
    by_id = Window.partitionBy("title").orderBy("userId")
    chosen = raters.withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= max_raters).drop("_r")
    picks = recommend_subset(model, chosen.select("userId").distinct(), per_rater)
    cand = (
        chosen.join(picks.select(F.col("userId").cast("long").alias("userId"), "movieId", "score"), "userId")
        .groupBy("title", "movieId")
        .agg(F.count("*").alias("_pickers"), F.max("score").alias("_best"))
    )
    rank_w = Window.partitionBy("title").orderBy(F.desc("_pickers"), F.desc("_best"), F.asc("movieId"))
    top = cand.withColumn("rank", F.row_number().over(rank_w).cast("int")).where(F.col("rank") <= max_results)
    return top.join(
        films.select(F.col("movieId").cast("int").alias("movieId"), "movie_title"), "movieId"
    ).select("title", "rank", F.col("movieId").cast("long").alias("movieId"), "movie_title")


def title_response(recommended: DataFrame, title_movies: DataFrame, films: DataFrame) -> DataFrame:
    """One row per recommended-for title: the asked movie and the ranked recommendations.

    ``recommended`` is the output of :func:`recommend_by_title`. Each movie is
    described by movieId, movie_title, genre (list), genres (the list as
    ``', '``-joined text for display) and release_date (``dd-MM-yyyy``). The
    asked movie is the title's movie with the smallest movieId. The list per
    title holds at most the recommender's result limit, so ``collect_list`` is
    bounded.
    """
    details = films.select(
        "movieId",
        F.struct(
            "movieId",
            "movie_title",
            film_genres().alias("genre"),
            F.array_join(film_genres(), ", ").alias("genres"),
            dmy_text(parse_dmy_date("release_date")).alias("release_date"),
        ).alias("movie"),
    )
    asked = (
        title_movies.join(details, "movieId")
        .groupBy("title")
        .agg(F.min(F.struct("movieId", "movie")).alias("_a"))
        .select("title", F.col("_a.movie").alias("asked"))
    )
    recs = (
        recommended.select("title", "rank", "movieId")
        .join(details, "movieId")
        .groupBy("title")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "movie"))).alias("_r"))
        .select("title", F.transform("_r", lambda x: x.getField("movie")).alias("recommendations"))
    )
    return asked.join(recs, "title").select("title", "asked", "recommendations")
