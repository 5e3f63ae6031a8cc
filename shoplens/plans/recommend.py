"""Product recommendation: popularity lists, factor models and similar products.

Inputs are the ratings log ``(user_id, product_id, score, ts)`` (``ts`` in
epoch seconds) and the product catalog.  Every ratings row counts unless a job
says otherwise; a re-rating is a new row.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n, top_n_per_group
from shoplens.operators.similarity import cosine_pairs, top_k_dot, usable_vectors
from shoplens.session import new_work_dir, store_rows
from shoplens.sources.feed import read_feed, write_feed
from shoplens.sources.tables import read_table
from shoplens.streaming.store import PartStore, hash_part, replace_table

WS = r"^\s+|\s+$"
#: Groups in which ids are numbered.
ID_GROUPS = 1024
#: Items in a document of a stored list.
LIST_PAGE = 5_000
#: Products with the same tags in a group.
TAG_GROUP = 1_000


def trim_ws(c):
    """Remove outer white space (spaces, tabs, line breaks), keeping inner text."""
    return F.regexp_replace(c, WS, "")


def catalog(products: DataFrame) -> DataFrame:
    """One row per product id (repeated catalog rows are equal), name trimmed."""
    return (products.dropDuplicates(["product_id"])
            .withColumn("name", trim_ws(F.col("name"))))


# popularity -----------------------------------------------------------------

def most_rated(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("product_id")))


def most_rated_by_month(ratings: DataFrame) -> DataFrame:
    ym = F.date_format(F.timestamp_seconds("ts"), "yyyyMM").cast("int")
    return (ratings.groupBy(ym.alias("yearmonth"), "product_id")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("yearmonth"), F.desc("count"), F.asc("product_id")))


def average_rating(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("product_id").agg(F.avg("score").cast("double").alias("avg"))


def monthly_running_total(ratings: DataFrame) -> DataFrame:
    """Ratings per user and month ('yyyy-MM') and the user's cumulative total."""
    month = F.date_format(F.timestamp_seconds("ts"), "yyyy-MM")
    monthly = ratings.groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("monthly"))
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("monthly").over(w))


def prediction_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE of predicting every rating by its product's mean score.

    Per product the squared error around the mean is ``sum(s^2) - sum(s)^2 / n``,
    so the whole error is two aggregates and no join back to the rows; a hot
    product costs one partial aggregate row per task.
    """
    per = ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"),
        F.sum(F.col("score") * F.col("score")).alias("ss"))
    sse = F.greatest(F.col("ss") - F.col("s") * F.col("s") / F.col("n"), F.lit(0.0))
    return per.agg(F.sum("n").cast("long").alias("n"),
                   F.sqrt(F.sum(sse) / F.sum("n")).alias("rmse"))


def prediction_error(observed: DataFrame, predicted: DataFrame,
                     keys=("user_id", "product_id")) -> DataFrame:
    """RMSE between observed ``score`` and ``prediction`` matched on ``keys``."""
    j = observed.join(predicted, list(keys))
    err = F.col("score") - F.col("prediction")
    return j.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


SCORES = "user_id bigint, product_id bigint, score double, ts bigint, ratings bigint"


def score_store(spark: SparkSession, path: str, parts: int = 16) -> PartStore:
    """Where the latest score of every user and product is kept, divided by a hash of the user."""
    return PartStore(spark, path, SCORES, hash_part(parts, "user_id"))


def _latest(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", "product_id").agg(
        F.max_by("score", F.struct("ts", "score")).alias("score"),
        F.max("ts").alias("ts"), F.sum("ratings").alias("ratings"))


def upsert_latest_scores(ratings: DataFrame, store: PartStore, version: int) -> None:
    """Add a batch of ratings to the store; an older rating than the stored one only counts in ``ratings``.

    A batch that runs again under its ``version`` changes nothing.
    """
    new = _latest(ratings.withColumn("ratings", F.lit(1).cast("long")))
    before = store.read(version, store.parts_of(ratings))
    store.replace(_latest(before.unionByName(new)), version)


def rating_history(latest: DataFrame, keep: int = 40) -> DataFrame:
    """Each user's ``keep`` most recently rated products, from the latest score per user and product."""
    ranked = top_n_per_group(latest, ["user_id"], [F.desc("ts"), F.asc("product_id")], keep)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score",
                         F.timestamp_seconds("ts").alias("ts"), "ratings")


def recommendation_cards(ratings: DataFrame, products: DataFrame, n: int = 20,
                         name_filter: str | None = None) -> DataFrame:
    """Cards for the ``n`` most-rated products: name, image and mean score."""
    per = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"),
                                            F.avg("score").alias("avg_score"))
    top = top_n(per, [F.desc("_c"), F.asc("product_id")], n, rank_col="position")
    # the list has at most n rows, so broadcasting it is safe
    cat = catalog(products).join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    cards = top.join(cat.select("product_id", "name", "image_url"), "product_id", "left")
    out = cards.select(F.col("position").cast("int"), "product_id", "name", "image_url",
                       F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"))
    if name_filter is not None:
        out = out.where(F.col("name").rlike(name_filter))
    return out


# catalog load ---------------------------------------------------------------

def load_catalog(spark: SparkSession, products: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Replace the product and rating collections and the product search index.

    Collections are JSON documents (nested lists kept); products are written
    ordered by id and ratings bucketed by user and product so lookups by those
    keys read few files.  The search index maps each lower-cased name word to
    the products whose names hold it.
    """
    docs = catalog(products).select("product_id", "name", "image_url", "categories", "tags")
    docs.repartitionByRange("product_id").sortWithinPartitions("product_id") \
        .write.mode("overwrite").json(f"{path}/products")
    ratings.repartition("user_id").sortWithinPartitions("user_id", "product_id") \
        .write.mode("overwrite").json(f"{path}/ratings")
    words = docs.select("product_id", F.explode(F.split(F.lower("name"), r"\s+")).alias("word")) \
        .where(F.col("word") != "")
    index = words.groupBy("word").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    index.write.mode("overwrite").json(f"{path}/search_index")
    schema = "product_id bigint, name string, image_url string, categories array<string>, tags array<string>"
    return spark.read.schema(schema).json(f"{path}/products")


# factor model ---------------------------------------------------------------

def train_als(ratings: DataFrame, rank: int = 5, iters: int = 10, reg: float = 0.01, seed: int = 7):
    als = ALS(rank=rank, maxIter=iters, regParam=reg, userCol="user_id", itemCol="product_id",
              ratingCol="score", coldStartStrategy="drop", seed=seed)
    return als.fit(ratings.select(F.col("user_id").cast("int"), F.col("product_id").cast("int"),
                                  F.col("score").cast("float")))


def id_numbers(rows: DataFrame, column: str) -> DataFrame:
    """(column, number): a different int for each id, as factor models take no longer ones.

    Ids from 0 that fit keep their value, and all others get numbers below 0.
    Those are counted within groups by the ids' hash, so many tasks share the work.
    """
    fits, group = F.col(column).between(0, (1 << 31) - 1), F.pmod(F.xxhash64(column), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy(fits, group).orderBy(column))
    number = F.when(fits, F.col(column)).otherwise(group - place * ID_GROUPS)
    return rows.select(column).distinct().select(column, number.cast("int").alias("number"))


def with_int_ids(ratings: DataFrame) -> DataFrame:
    """Users, products and scores of all ratings, with numbers in place of ids."""
    for column in ("user_id", "product_id"):
        ratings = ratings.join(id_numbers(ratings, column), column).drop(column).withColumnRenamed("number", column)
    return ratings.select("user_id", "product_id", "score")


def trained_factors(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, features) of the users and of the products, from a model of all ratings."""
    model = train_als(with_int_ids(ratings))

    def named(factors: DataFrame, column: str) -> DataFrame:
        return factors.join(id_numbers(ratings, column), F.col("id") == F.col("number")).select(F.col(column).alias("id"), "features")

    return named(model.userFactors, "user_id"), named(model.itemFactors, "product_id")


def als_recommend(ratings: DataFrame, n: int = 20, model=None) -> DataFrame:
    """Each user's top ``n`` products by positive predicted score (rated ones included).

    Scores are dot products of the factor vectors, computed block by block
    (no cross join of users and products).
    """
    user_factors, item_factors = (model.userFactors, model.itemFactors) if model else trained_factors(ratings)
    # users are those with factors; the products are those that occur in the ratings
    users = user_factors.join(ratings.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    items = item_factors.join(ratings.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi")
    best = top_k_dot(users, items, "id", "features", n)
    flat = best.select(F.col("a").alias("user_id"), F.col("b").alias("product_id"), "score") \
        .where(F.col("score") > 0)
    ranked = top_n_per_group(flat, ["user_id"], [F.desc("score"), F.asc("product_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score")


def als_item_similarity(ratings: DataFrame, min_score: float = 0.4, model=None) -> DataFrame:
    """Similar products from the cosine of their factor vectors, best first per product."""
    factors = usable_vectors(model.itemFactors if model else trained_factors(ratings)[1], "features")
    pairs = cosine_pairs(factors, "id", "features", min_score)
    return pairs.select(F.col("a").alias("product_id"), F.col("b").alias("other_id"),
                        F.least(F.col("score"), F.lit(1.0)).alias("score"))


def als_tune(ratings: DataFrame, ranks=(5, 10, 20, 50), regs=(1.0, 0.1, 0.01),
             iters: int = 10, seed: int = 11, parallelism: int = 4) -> DataFrame:
    """RMSE on a held-out fifth for each rank and regularization; the best is chosen.

    Models are trained on the 80% training part only and scored on the rest;
    test rows whose user or product is unseen in training are dropped.  The
    grid is fitted ``parallelism`` models at a time.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    spark = ratings.sparkSession
    data = with_int_ids(ratings).withColumn("score", F.col("score").cast("float"))
    als = ALS(maxIter=iters, userCol="user_id", itemCol="product_id", ratingCol="score",
              coldStartStrategy="drop", seed=7)
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs)).build()
    tvs = TrainValidationSplit(estimator=als, estimatorParamMaps=grid, trainRatio=0.8, seed=seed,
                               evaluator=RegressionEvaluator(metricName="rmse", labelCol="score"),
                               parallelism=parallelism)
    model = tvs.fit(data)
    rows = [(int(p[als.rank]), float(p[als.regParam]), float(m)) for p, m in zip(grid, model.validationMetrics)]
    best = min(rows, key=lambda r: r[2])
    schema = "rank int, reg double, rmse double, chosen boolean"
    return spark.createDataFrame([(r[0], r[1], r[2], r == best) for r in rows], schema)


# content similarity ---------------------------------------------------------

def tag_tfidf(products: DataFrame) -> DataFrame:
    """TF-IDF weights of lower-cased tag words per product: ``tf * ln((N+1)/(df+1))``."""
    prods = products.dropDuplicates(["product_id"]).select("product_id", "tags")
    n_products = prods.count()
    words = prods.select("product_id", F.explode(F.flatten(F.transform(
        F.coalesce("tags", F.array().cast("array<string>")),
        lambda t: F.split(F.lower(F.trim(F.regexp_replace(t, r"\s+", " "))), " ")))).alias("term")) \
        .where(F.col("term") != "")
    tf = words.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df, "term")
            .withColumn("w", F.col("tf") * F.log((F.lit(n_products) + 1) / (F.col("df") + 1))))


def same_tags(products: DataFrame) -> DataFrame:
    """(group, products, v): the products whose tags give the same TF-IDF vector, in groups of about a thousand at most.

    Terms are numbered, and each product's weights become a dense vector over the
    term vocabulary.  Products whose vector is zero are left out.  A group is called
    by its least product.
    """
    w = tag_tfidf(products).where(F.col("w") != 0)
    vocab = w.select("term").distinct()
    terms = vocab.withColumn("_i", F.row_number().over(Window.orderBy("term")) - 1)
    n_terms = terms.count()
    idx = w.join(terms, "term")
    vec = idx.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("_i", "w"))).alias("m"))
    dense = vec.select("product_id", F.transform(F.sequence(F.lit(0), F.lit(n_terms - 1)),
                                                  lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("v"))
    parts = dense.groupBy("v").agg(F.ceil(F.count(F.lit(1)) / TAG_GROUP).alias("parts"))
    return dense.join(parts, "v").groupBy("v", F.pmod(F.xxhash64("product_id"), F.col("parts")).alias("part")).agg(
        F.min("product_id").alias("group"), F.collect_list("product_id").alias("products")).select("group", "products", "v")


def similar_groups(groups: DataFrame, min_score: float) -> DataFrame:
    """(group, other_group, score): pairs of groups above ``min_score``, each with itself too, as its products are alike."""
    pairs = cosine_pairs(groups, "group", "v", min_score)
    return pairs.select(F.col("a").alias("group"), F.col("b").alias("other_group"), F.least("score", F.lit(1.0)).alias("score")).union(
        groups.select("group", "group", F.lit(1.0)))


def _products_of(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of products that pairs of groups stand for."""
    ours = groups.select("group", F.col("products").alias("_a"))
    theirs = groups.select(F.col("group").alias("other_group"), F.col("products").alias("_b"))
    return pairs.join(ours, "group").join(theirs, "other_group").select(F.explode("_a").alias("product_id"), "_b", "score").select(
        "product_id", F.explode("_b").alias("other_id"), "score").where("product_id <> other_id")


def content_similarity(products: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Cosine similarity of products' tag TF-IDF vectors, pairs above ``min_score``.

    Products with the same vector are compared as one.
    """
    groups = same_tags(products)
    return _products_of(similar_groups(groups, min_score), groups)


def store_similar_by_tags(products: DataFrame, path: str, min_score: float = 0.4) -> DataFrame:
    """Store the similar products of each product, best first, and return them as rows (product_id, other_id, score).

    Products with the same vector have the same list, which is stored once, under
    their group in ``<path>/lists``; its items are groups as well.  ``<path>/groups``
    holds the products of each.  There are far more pairs of products than of
    groups, so they are only made as the result is read.
    """
    groups = replace_table(same_tags(products), f"{path}/groups")
    return _products_of(store_lists(similar_groups(groups, min_score), "group", "other_group", f"{path}/lists"), groups)


def item_similarity(embeddings: DataFrame, min_score: float = 0.4) -> DataFrame:
    """All ordered pairs of distinct vectors of equal length with cosine above ``min_score``."""
    vecs = usable_vectors(embeddings, "embedding")
    pairs = cosine_pairs(vecs, "vec_id", "embedding", min_score)
    return pairs.select(F.col("a").alias("vec_id"), F.col("b").alias("other_id"),
                        F.least(F.col("score"), F.lit(1.0)).alias("score"))


def store_lists(scored: DataFrame, key: str, other: str, path: str, page: int = LIST_PAGE) -> DataFrame:
    """Store each ``key`` with its list of scored items, best first, in place of the previous ones.

    A list of more than ``page`` items goes into several documents, numbered by
    ``page`` from 0, so no task has to hold a whole one.  Returns the stored lists
    as rows (key, other, score).
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), F.asc(other)))
    lists = scored.select(key, other, "score", F.floor((place - 1) / page).cast("int").alias("page")).groupBy(key, "page").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col(other).alias("id")))).alias("_l"))
    documents = lists.select(key, "page", F.transform("_l", lambda s: F.struct(
        s["id"].alias(other), (-s["neg"]).alias("score"))).alias("items"))
    return replace_table(documents, path).select(key, F.inline("items"))


# online re-scoring ------------------------------------------------------------

def unit_vectors(factors: DataFrame) -> DataFrame:
    """(id, features) with vectors of length 1, so that their dot product is the cosine."""
    v = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    return usable_vectors(factors, "features").select("id", F.transform(v, lambda x: x / length).alias("features"))


def near_unrated(events: DataFrame, ratings: DataFrame, units: DataFrame, k: int, min_sim: float) -> DataFrame:
    """(line_no, cand): the ``k`` products most similar to the one rated in each event that its user has not rated.

    A user who rated r products finds ``k`` others among the ``k + r + 1`` nearest,
    so each product's list goes as deep as the users who just rated it need.
    """
    rated = ratings.select("user_id", F.col("product_id").alias("cand")).distinct()
    depth = F.coalesce("_r", F.lit(0)) + k + 1
    ev = events.join(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_r")), "user_id", "left").select(
        "line_no", "user_id", "rated", depth.alias("_depth"))
    deepest = ev.groupBy(F.col("rated").alias("id")).agg(F.max("_depth").alias("depth"))
    near = top_k_dot(units.join(deepest, "id"), units, "id", "features", "depth").where(
        (F.col("a") != F.col("b")) & (F.col("score") > min_sim))
    cand = ev.join(near.select(F.col("a").alias("rated"), F.col("b").alias("cand"), F.col("score").alias("_near")), "rated")
    return top_n_per_group(cand.join(rated, ["user_id", "cand"], "left_anti"), ["line_no"],
                           [F.desc("_near"), F.asc("cand")], k).select("line_no", "cand")


def online_recommend(events: DataFrame, ratings: DataFrame, factors: DataFrame, k: int = 20,
                     recent: int = 20, min_sim: float = 0.4) -> DataFrame:
    """Re-score a user's recommendations on each new rating event.

    Products are similar by the cosine of their ``factors`` (id, features).
    Candidates are the ``k`` products most similar to the one just rated that
    the user has not rated.  Each candidate is scored over the user's
    ``recent`` latest ratings whose similarity to it exceeds ``min_sim``:
    mean(sim * score) + log10(max(#scores > 3, 1)) - log10(max(#scores <= 3, 1)).
    Candidates without such a rating are dropped.  Only similarities that an
    event needs are computed, at most ``k * recent`` per event besides its candidates.
    """
    units = unit_vectors(factors)
    ev = events.select("line_no", "user_id", F.col("product_id").alias("rated"), F.col("ts").alias("event_ts"))
    cand = near_unrated(ev, ratings, units, k, min_sim).join(ev, "line_no")
    latest = top_n_per_group(ratings.select("user_id", "product_id", "score", "ts"), ["user_id"],
                             [F.desc("ts"), F.asc("product_id")], recent, rank_col="_r")
    rec = latest.join(ev.select("user_id").distinct(), "user_id", "left_semi").join(
        units.select(F.col("id").alias("product_id"), F.col("features").alias("_rv")), "product_id").select(
        "user_id", F.col("product_id").alias("rp"), F.col("score").alias("rs"), "_rv")
    cosine = F.aggregate(F.zip_with("_cv", "_rv", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    j = (cand.join(units.select(F.col("id").alias("cand"), F.col("features").alias("_cv")), "cand").join(rec, "user_id")
         .withColumn("sim", F.least(cosine, F.lit(1.0))).where((F.col("sim") > min_sim) & (F.col("cand") != F.col("rp"))))
    g = j.groupBy("line_no", "user_id", "event_ts", "cand").agg(
        F.avg(F.col("sim") * F.col("rs")).alias("_base"),
        F.count_if(F.col("rs") > 3).alias("_hi"), F.count_if(F.col("rs") <= 3).alias("_lo"))
    score = (F.col("_base") + F.log10(F.greatest(F.col("_hi"), F.lit(1)))
             - F.log10(F.greatest(F.col("_lo"), F.lit(1))))
    out = g.select("line_no", "user_id", "event_ts", F.col("cand").alias("product_id"), score.alias("score"))
    w = Window.partitionBy("line_no").orderBy(F.desc("score"), F.asc("product_id"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_stream_recommendations(rescored: DataFrame) -> DataFrame:
    """Each user's current list: the one from their latest rating event (the upsert target)."""
    last = rescored.groupBy("user_id").agg(F.max_by("line_no", F.struct("event_ts", "line_no")).alias("line_no"))
    return rescored.join(last, ["user_id", "line_no"], "left_semi")


# jobs ----------------------------------------------------------------------

def _ratings(spark, folder):
    return read_table(spark, folder, "ratings")


def run_most_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Products by number of ratings, from the stored result."""
    stored = replace_table(most_rated(_ratings(spark, folder)), new_work_dir(spark, "most_rated"))
    return stored.orderBy(F.desc("count"), "product_id")


def run_most_rated_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Products by number of ratings in each month, from the stored result."""
    stored = replace_table(most_rated_by_month(_ratings(spark, folder)), new_work_dir(spark, "most_rated_by_month"))
    return stored.orderBy(F.desc("yearmonth"), F.desc("count"), "product_id")


def run_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per product, from the stored result."""
    return replace_table(average_rating(_ratings(spark, folder)), new_work_dir(spark, "average_rating"))


def run_monthly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_running_total(_ratings(spark, folder))


def run_prediction_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_rmse(_ratings(spark, folder))


def run_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest scores in a store and list each user's most recent ones."""
    store = score_store(spark, new_work_dir(spark, "latest_scores"))
    upsert_latest_scores(_ratings(spark, folder), store, 0)
    return rating_history(store.read())


def run_recommendation_cards(spark: SparkSession, folder: str) -> DataFrame:
    return recommendation_cards(_ratings(spark, folder), read_table(spark, folder, "products"))


def run_catalog_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as text files for partners, read back from them."""
    path = f"{new_work_dir(spark, 'catalog_feed')}/feed"
    columns = read_table(spark, folder, "products").dropDuplicates(["product_id"]).select(
        "product_id", "name", "image_url", "categories", "tags")
    write_feed(columns, path)
    return read_feed(spark, path, columns.schema)


CATALOG_FEED_EXPORT_SQL = "SELECT DISTINCT ON (product_id) product_id, name, image_url, categories, tags FROM products"


def run_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_catalog(spark, read_table(spark, folder, "products"), _ratings(spark, folder),
                        new_work_dir(spark, "catalog"))


def run_online_recommend(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.plans.weblogs import rating_log_extract
    ratings = _ratings(spark, folder)
    events = rating_log_extract(read_table(spark, folder, "log_lines"))
    # the factors are read several times
    factors = store_rows(trained_factors(ratings)[1], f"{new_work_dir(spark, 'product_factors')}/factors")
    return online_recommend(events, ratings, factors)


def run_als_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's recommended products, from the stored lists."""
    stored = store_lists(als_recommend(_ratings(spark, folder)), "user_id", "product_id", new_work_dir(spark, "user_lists"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return stored.select("user_id", F.row_number().over(order).alias("rank"), "product_id", "score")


def run_als_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similar products by their factors, from the stored lists."""
    return store_lists(als_item_similarity(_ratings(spark, folder)), "product_id", "other_id",
                       new_work_dir(spark, "similar_by_factors"))


def run_als_tune(spark: SparkSession, folder: str) -> DataFrame:
    return als_tune(_ratings(spark, folder))


def run_content_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similar products by their tags, from the stored lists."""
    return store_similar_by_tags(read_table(spark, folder, "products"), new_work_dir(spark, "similar_by_tags"))


def run_item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(read_table(spark, folder, "embeddings"))


MOST_RATED_SQL = "SELECT product_id, count(*) AS count FROM ratings GROUP BY 1"

MOST_RATED_BY_MONTH_SQL = """
SELECT CAST(strftime(make_timestamp(ts * 1000000), '%Y%m') AS INT) AS yearmonth, product_id, count(*) AS count
FROM ratings GROUP BY 1, 2
"""

AVERAGE_RATING_SQL = "SELECT product_id, avg(score) AS avg FROM ratings GROUP BY 1"

MONTHLY_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT user_id, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS monthly
           FROM ratings GROUP BY 1, 2)
SELECT user_id, month, monthly,
       sum(monthly) OVER (PARTITION BY user_id ORDER BY month ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative
FROM m
"""

PREDICTION_RMSE_SQL = """
WITH p AS (SELECT product_id, avg(score) AS prediction FROM ratings GROUP BY 1)
SELECT count(*) AS n, sqrt(avg((score - prediction) * (score - prediction))) AS rmse
FROM ratings JOIN p USING (product_id)
"""

RATING_HISTORY_SQL = """
WITH l AS (SELECT user_id, product_id, arg_max(score, (ts, score)) AS score, max(ts) AS ts,
                  count(*) AS ratings FROM ratings GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, product_id) AS rank FROM l)
SELECT user_id, rank::INT AS rank, product_id, score, make_timestamp(ts * 1000000) AS ts, ratings
FROM r WHERE rank <= 40
"""

RECOMMENDATION_CARDS_SQL = """
WITH c AS (SELECT product_id, count(*) AS c, avg(score) AS a FROM ratings GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY c DESC, product_id) AS position FROM c),
p AS (SELECT DISTINCT ON (product_id) product_id,
             regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, image_url FROM products)
SELECT position::INT AS position, t.product_id, p.name, p.image_url, coalesce(t.a, 0.0) AS avg_score
FROM t LEFT JOIN p USING (product_id) WHERE position <= 20
"""

CATALOG_LOAD_SQL = """
SELECT DISTINCT ON (product_id) product_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       image_url, categories, tags
FROM products
"""

ITEM_SIMILARITY_SQL = """
WITH v AS (SELECT vec_id, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0
             AND NOT list_contains(list_transform(embedding, lambda x: x IS NULL), true)
             AND list_contains(list_transform(embedding, lambda x: x <> 0), true)),
s AS (SELECT a.vec_id, b.vec_id AS other_id,
             list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS score
      FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.embedding) = len(b.embedding))
SELECT vec_id, other_id, least(score, 1.0) AS score FROM s WHERE score > 0.4
"""

CONTENT_SIMILARITY_SQL = """
WITH p AS (SELECT DISTINCT ON (product_id) product_id, tags FROM products),
n AS (SELECT count(*) AS n FROM p),
t AS (SELECT product_id, unnest(string_split(lower(trim(regexp_replace(tag, '\\s+', ' ', 'g'))), ' ')) AS term
      FROM (SELECT product_id, unnest(tags) AS tag FROM p)),
tf AS (SELECT product_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
w AS (SELECT product_id, term, tf * ln((n + 1.0) / (df + 1.0)) AS w FROM tf JOIN df USING (term), n),
nrm AS (SELECT product_id, sqrt(sum(w * w)) AS nr FROM w GROUP BY 1 HAVING sum(w * w) > 0),
dot AS (SELECT a.product_id, b.product_id AS other_id, sum(a.w * b.w) AS d
        FROM w a JOIN w b ON a.term = b.term AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT dot.product_id, other_id, least(d / (na.nr * nb.nr), 1.0) AS score
FROM dot JOIN nrm na ON na.product_id = dot.product_id JOIN nrm nb ON nb.product_id = dot.other_id
WHERE d / (na.nr * nb.nr) > 0.4
"""
