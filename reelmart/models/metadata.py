"""Models that impute missing film metadata from the other fields."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from reelmart.functions.values import positive_or_null
from reelmart.models.genre_model import GenreModel
from reelmart.operators.combine import union_all
from reelmart.plans.lists import COMPANIES, COUNTRIES, GENRES, LANGUAGES, FilmList
from reelmart.plans.movies import deduplicate_movies, typed_movies
from reelmart.plans.posters import TEST, TEST_SPLIT_MODULUS, TRAINING
from reelmart.sources.exports import Exports
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Output, Warehouse

_WORD_BUCKETS = 1 << 15
# L2 regularization, roughly equivalent to adding this many films in which the feature has no effect.
_FEATURE_DAMPING = 25


def _assign_split(has_label: Column, fallback: str) -> Column:
    """Hold out every fifth movie ID for testing; unlabelled films get the prediction-only ``fallback`` split."""
    return (
        when(~has_label, fallback)
        .when(col("movie_id") % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAINING)
    )


def overview_features(films: DataFrame) -> DataFrame:
    """Replace ``overview`` with ``features``, a hashed binary bag-of-words vector of the full text."""
    tokens = regexp_extract_all(lower("overview"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    hashing_tf = HashingTF(
        inputCol="overview",
        outputCol="features",
        numFeatures=_WORD_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(films.withColumn("overview", tokens)).drop("overview")


def overview_genre_model(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Predict a genre for every film with an overview using naive Bayes, and save the model as ``OverviewGenreModel``.

    ``hit`` indicates whether the prediction is one of the film's genres, and is null for unlabelled films.
    """
    exports = Exports(spark, data_dir)
    films = deduplicate_movies(exports["movies_metadata"], "overview").filter(
        isnotnull("overview")
    )
    films = films.join(GENRES.per_movie(exports), "movie_id", "left")
    films = materialize(
        overview_features(
            films.withColumn("split", _assign_split(isnotnull("genres"), "unlabelled"))
        )
    )
    examples = films.filter(col("split") == TRAINING).select(
        "features", explode("genres").alias("genre")
    )
    model = GenreModel.fit(examples, NaiveBayes(smoothing=0.1))
    model.save(Warehouse.at(spark, output).path("OverviewGenreModel"))
    is_correct = when(
        isnotnull("genres"),
        array_contains("genres", col("predicted_genre")).eqNullSafe(True),
    )
    return model.predict(films).select(
        "movie_id", "split", "predicted_genre", is_correct.alias("hit")
    )


def _thermometer_encode(name: str, scaled_value: Column) -> Column:
    """Emit one feature per integer from zero to the rounded value, so that nearby values share most features."""
    levels = sequence(lit(0), F.round(scaled_value).cast("int"))
    return coalesce(
        transform(levels, lambda level: concat(lit(f"{name}:"), level)),
        lit([f"no {name}"]),
    )


def _build_revenue_features(exports: Exports) -> DataFrame:
    """Return each film's ``split``, ``log_revenue`` and ``traits`` (categorical and thermometer-encoded features)."""

    def extract_categories(film_list: FilmList) -> DataFrame:
        feature = concat(lit(f"{film_list.kind}:"), film_list.kind)
        return film_list.links(exports).select("movie_id", feature.alias("trait"))

    categories = union_all(
        map(extract_categories, (GENRES, LANGUAGES, COMPANIES, COUNTRIES))
    )
    per_film = categories.groupBy("movie_id").agg(collect_set("trait").alias("names"))
    year = F.year("release_date")
    features = concat(
        coalesce("names", array()),
        _thermometer_encode(
            "popularity", 4 * log(positive_or_null(col("popularity")) + 0.1)
        ),
        _thermometer_encode("runtime", 4 * log((col("runtime") + 1) / 100)),
        # Out-of-range years are data entry errors, so treat them as missing.
        _thermometer_encode("year", when(year.between(1870, 2100), (year - 2000) / 5)),
    )
    films = typed_movies(exports["movies_metadata"]).join(per_film, "movie_id", "left")
    split = _assign_split(isnotnull("revenue"), "unknown").alias("split")
    return films.select(
        "movie_id", split, log("revenue").alias("log_revenue"), features.alias("traits")
    )


def revenue_model(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    trait_buckets: int = 1 << 17,
) -> DataFrame:
    """Predict each film's log revenue from its other metadata with a ridge regression, saved as ``RevenueModel``.

    Features are hashed into ``trait_buckets`` buckets with no minimum frequency. Training labels are clipped to their
    2nd and 98th percentiles, since outliers such as a revenue entered in millions would distort the fit.
    """
    films = materialize(_build_revenue_features(Exports(spark, data_dir)))
    train_df = films.filter(col("split") == TRAINING)
    count, clip_bounds = train_df.agg(
        F.count("*"), percentile_approx("log_revenue", [0.02, 0.98])
    ).first()
    if not count:
        predictions = films.withColumn("prediction", lit(None).cast("double"))
    else:
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=trait_buckets,
                binary=True,
            ),
            LinearRegression(
                regParam=_FEATURE_DAMPING / count,
                standardization=False,
                solver="l-bfgs",
                maxIter=40,
            ),
        ]
        label = least(greatest("log_revenue", lit(clip_bounds[0])), lit(clip_bounds[1]))
        model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))
        model.write().overwrite().save(Warehouse.at(spark, output).path("RevenueModel"))
        predictions = model.transform(films)
    return predictions.select(
        "movie_id",
        "split",
        "log_revenue",
        col("prediction").alias("predicted_log_revenue"),
    )
