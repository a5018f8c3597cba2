"""Models over the feeds.

* Station clusters: each station's mean temperature per calendar month (a
  12-value seasonal profile) is clustered with k-means. The profile table has
  one row per station, so training cost grows with stations, not readings.
* Genre suggestions: a multinomial naive Bayes model learns genre tags from
  title words on records whose genres are known, and suggests the most
  probable tags for held-out records and for those without genres. The split is by a hash of the record,
  so repeated copies of a record never straddle training and evaluation.
* Genre rules: which genres usually come with others, from frequent sets of tags.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.operators.joins import join_small
from feedline.plans import movies, temperatures
from feedline.session import checkpoint_root
from feedline.sources.landing import read_landing

MONTHS = list(range(1, 13))
# Readings outside this range (sentinels such as +9999) are left out of profiles.
PLAUSIBLE_CELSIUS = (-90, 60)


def station_profiles(lines: DataFrame) -> DataFrame:
    """``station, n, mean_temperature, m1..m12`` from ISO-dated plausible readings.

    A month without readings takes the station's overall mean.
    """
    lo, hi = PLAUSIBLE_CELSIUS
    readings = (
        temperatures.usable_readings(lines)
        .where(F.col("date").rlike(temperatures.ISO_DATE) & F.col("temperature").between(lo, hi))
        .withColumn("month", F.substring("date", 6, 2).cast("int"))
        .where(F.col("month").between(1, 12))
    )
    mean = F.avg("temperature")
    return readings.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        mean.alias("mean_temperature"),
        *[F.coalesce(F.avg(F.when(F.col("month") == m, F.col("temperature"))), mean).alias(f"m{m}") for m in MONTHS],
    )


def cluster_stations(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``station, cluster, n, mean_temperature, profile`` with k-means clusters."""
    checkpoint_root(lines.sparkSession)
    profiles = station_profiles(lines).checkpoint(eager=True)
    n_stations = profiles.count()
    assembler = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features")
    features = assembler.transform(profiles)
    if n_stations == 0:
        clustered = features.withColumn("prediction", F.lit(0))
    else:
        model = KMeans(k=max(1, min(k, n_stations)), seed=seed, featuresCol="features").fit(features)
        clustered = model.transform(features)
    return clustered.select(
        "station",
        F.col("prediction").cast("int").alias("cluster"),
        "n",
        "mean_temperature",
        F.array(*[F.col(f"m{m}") for m in MONTHS]).alias("profile"),
    )


def titled_records(lines: DataFrame) -> DataFrame:
    """``title, record, tags, words, known, held_out`` of records with a genres field.

    ``known`` records have at least one tag; a fifth of all records, by a hash
    of the record, is held out.
    """
    recs = movies.tagged_movies(lines).select(
        "title",
        fx.joined_fields("fields").alias("record"),
        F.array_sort("tags").alias("tags"),
        F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda word: word != "").alias("words"),
    )
    held_out = F.pmod(F.xxhash64("record"), F.lit(5)) == 0
    return recs.withColumn("known", F.size("tags") > 0).withColumn("held_out", held_out)


def _best(scores: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "tag")
    return scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _rarer_tags(titles: DataFrame, by_word: DataFrame, by_tag: DataFrame, by_length: DataFrame) -> DataFrame:
    """``title, tag, score`` of the tags seen with a word of a title and of the best for its length."""
    with_words = (
        titles.select("title", "length", F.explode("words").alias("word"))
        .join(by_word, "word")
        .groupBy("title", "length", "tag")
        .agg(F.sum(F.log(F.col("n") + 1)).alias("gain"))
        .join(by_tag, "tag")
        .select("title", "tag", F.expr("prior - length * weight + gain").alias("score"))
    )
    scores = with_words.unionByName(titles.join(by_length, "length").select("title", "tag", "score"))
    return scores.groupBy("title", "tag").agg(F.max("score").alias("score"))


def suggest_genres(lines: DataFrame, suggestions: int = 3, common_tags: int = 64) -> DataFrame:
    """``title, tags, suggested, hit`` for held-out records and those without genres.

    Multinomial naive Bayes over all tags, kept as sparse counts of word and tag.
    A tag's score for a title is a part that depends on the title's length only,
    and one for each word that the tag has been seen with. The ``common_tags`` most
    frequent tags are scored for every title. The many others are scored only for
    titles where one could be among the best: where the best of them for the length,
    with the most that any of them gains from each word, would reach the last place.
    ``hit`` tells whether a suggested tag is right; it is NULL for records
    without genres. Without any known genres there are no rows.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    data = titled_records(lines).checkpoint(eager=True)
    seen = data.where("known and not held_out").select("words", F.explode("tags").alias("tag"))
    by_word = seen.select("tag", F.explode("words").alias("word")).groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    by_word = by_word.checkpoint(eager=True)
    n_words = by_word.select("word").distinct().count()
    by_tag = seen.groupBy("tag").agg(
        F.log(F.count(F.lit(1))).alias("prior"), F.log(F.sum(F.size("words")) + n_words + 1).alias("weight")
    ).checkpoint(eager=True)
    common = by_tag.orderBy(F.desc("prior"), "tag").limit(common_tags).collect()
    if not common:
        return spark.createDataFrame([], "title STRING, tags STRING, suggested STRING, hit BOOLEAN")
    names = [row["tag"] for row in common]
    asked = data.where("held_out or not known")
    titles = asked.select("title", "words", F.size("words").alias("length")).distinct()

    rarer = by_tag.where(~F.col("tag").isin(names))
    longest = titles.agg(F.max("length")).first()[0] or 0
    any_length = rarer.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("length"))
    by_length = _best(any_length.withColumn("score", F.expr("prior - length * weight")), "length", suggestions).checkpoint()

    gain = F.log(F.col("n") + 1)
    gains = by_word.groupBy("word").agg(
        *[F.sum(F.when(F.col("tag") == name, gain)).alias(f"gain{i}") for i, name in enumerate(names)],
        F.max(F.when(~F.col("tag").isin(names), gain)).alias("rarer_gain"),
    )
    words = titles.select("title", "words", "length", F.explode_outer("words").alias("word"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    totals = join_small(words, gains, "word", "left").groupBy("title", "words", "length").agg(
        *[total(f"gain{i}") for i in range(len(names))], total("rarer_gain")
    )
    # Negated, so that the best come first and equal ones in the order of their tags.
    scores = F.array(*[
        F.struct((F.col("length") * row["weight"] - row["prior"] - F.col(f"gain{i}")).alias("loss"), F.lit(row["tag"]).alias("tag"))
        for i, row in enumerate(common)
    ])
    best = totals.select("title", "words", "length", "rarer_gain", F.slice(F.sort_array(scores), 1, suggestions).alias("best"))
    reach = by_length.where("place = 1").select("length", F.col("score").alias("reach"))
    best = best.join(F.broadcast(reach), "length", "left").checkpoint()

    last = -F.get("best", F.lit(suggestions - 1))["loss"]
    # Sums in another order can differ in their last digits.
    open_places = F.col("reach").isNotNull() & F.coalesce(F.col("reach") + F.col("rarer_gain") >= last - 1e-6, F.lit(True))
    contested = best.where(open_places)
    candidates = contested.select("title", F.inline("best")).select("title", "tag", (-F.col("loss")).alias("score"))
    others = _rarer_tags(contested, by_word.where(~F.col("tag").isin(names)), rarer, by_length)
    places = _best(candidates.unionByName(others), "title", suggestions)
    settled = places.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("place", "tag"))).alias("best"))
    suggested = best.where(~open_places).select("title", F.col("best.tag").alias("suggested")).unionByName(
        settled.select("title", F.col("best.tag").alias("suggested"))
    )
    return asked.join(suggested, "title").select(
        "title",
        F.array_join("tags", "|").alias("tags"),
        F.array_join("suggested", "|").alias("suggested"),
        F.when(F.col("known"), F.arrays_overlap("tags", "suggested")).alias("hit"),
    )


def rules_of_tags(films: DataFrame, min_support: float = 0.001, min_confidence: float = 0.3) -> DataFrame:
    """``if_tags, then_tag, n, support, confidence, lift``: which tags usually come with a set of others.

    ``films`` has ``genres``, an array of different tags. Frequent sets are found by
    parallel FP-growth. Every part of a frequent set is frequent too, so the counts that
    a rule needs are all among them.
    """
    checkpoint_root(films.sparkSession)
    tagged = films.select("genres").where(F.size("genres") > 0).checkpoint()
    total = tagged.count()
    if not total:
        return films.sparkSession.createDataFrame([], "if_tags STRING, then_tag STRING, n BIGINT, support DOUBLE, confidence DOUBLE, lift DOUBLE")
    # A little below the bound, which is then applied to the exact share.
    found = FPGrowth(itemsCol="genres", minSupport=min_support * 0.999).fit(tagged).freqItemsets
    sets = found.select(F.array_sort("items").alias("tags"), F.col("freq").alias("n")).checkpoint()
    rules = sets.where(F.size("tags") > 1).select("tags", "n", F.explode("tags").alias("then_tag"))
    rules = rules.withColumn("rest", F.array_remove("tags", F.col("then_tag")))
    whole = sets.select(F.col("tags").alias("rest"), F.col("n").alias("n_if"))
    single = sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("then_tag"), F.col("n").alias("n_then"))
    measured = rules.join(whole, "rest").join(single, "then_tag").select(
        F.array_join("rest", "|").alias("if_tags"),
        "then_tag",
        "n",
        (F.col("n") / total).alias("support"),
        (F.col("n") / F.col("n_if")).alias("confidence"),
        (F.col("n") / F.col("n_if") / (F.col("n_then") / total)).alias("lift"),
    )
    return measured.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def genre_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which genres films with certain others usually have too."""
    return rules_of_tags(movies.newest_movies(read_landing(spark, root, "raw_movies")))


def station_temperature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """``station, cluster, n, mean_temperature, profile``: k-means clusters of seasonal profiles."""
    return cluster_stations(read_landing(spark, root, "raw_temperatures").select("line"))


def genre_from_title_model(spark: SparkSession, root: str) -> DataFrame:
    """``title, tags, suggested, hit`` for records scored by the title-word model."""
    return suggest_genres(read_landing(spark, root, "raw_movies").select("line"))
