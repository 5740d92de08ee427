"""Unsupervised clustering of papers into research themes by title and keywords."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.stemming import ENGLISH
from citeloom.operators.ranking import top_per_group
from citeloom.sources.scratch import broadcast_if_small, materialize

# The baseline word weight without title/keyword co-occurrence, and the smoothing term for lift.
BASE_WEIGHT = 0.1
SMOOTHING = 0.25

_LETTER = r"\p{L}"


def discover_themes(
    papers: DataFrame,
    themes: int = 40,
    num_top_words: int = 8,
    num_buckets: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Return one row per paper with its ``theme_id`` and the theme's size and top words.

    Themes are spherical k-means clusters (Dhillon and Modha, 2001) of weighted word vectors. Every
    word that contains a letter and appears in at least two papers is hashed into one of
    ``num_buckets`` features, so each paper with such a word gets a theme regardless of vocabulary
    size.
    """
    tokenized = materialize(
        papers.select(
            "paper_id",
            ENGLISH.content_words(F.concat_ws(" ", "title")).alias("title"),
            ENGLISH.content_words(F.concat_ws(" ", "keywords")).alias("keywords"),
        )
    ).withColumn("words", F.array_union("title", "keywords"))
    hashed = tokenized.withColumn(
        "slots", F.transform("words", lambda word: _hash_bucket(word, num_buckets))
    )
    assignments = materialize(
        _assign_clusters(
            hashed, _compute_bucket_weights(tokenized, num_buckets), themes, seed
        )
    )
    return (
        tokenized.select("paper_id")
        .join(assignments.drop("words"), "paper_id", "left")
        .join(
            broadcast_if_small(_summarize_themes(assignments, num_top_words)),
            "theme_id",
            "left",
        )
        .select("paper_id", "theme_id", "theme_size", "theme_words")
    )


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(num_buckets)).cast("string")


def _compute_bucket_weights(tokenized: DataFrame, num_buckets: int) -> dict[str, float]:
    """Compute IDF weights per hash bucket, scaled by title/keyword co-occurrence lift.

    Lift favors topical words over generic phrasing: they appear in both a paper's title and its
    keywords more often than expected by chance. Words in the same bucket share their mean weight,
    so there are at most ``num_buckets`` weights.
    """
    num_papers = tokenized.count()
    word = F.col("word")
    word_counts = (
        tokenized.selectExpr("""stack(3, 'title', title, 'keywords', keywords,
                'both', array_intersect(title, keywords)) AS (field, words)""")
        .select("field", F.explode("words").alias("word"))
        .groupBy(word)
        .agg(
            *(
                F.count_if(F.col("field") == f).alias(f)
                for f in ("title", "keywords", "both")
            )
        )
        .withColumn("papers", F.expr("title + keywords - both"))
    )
    expected_count = F.try_divide("title", F.lit(num_papers)) * F.col("keywords")
    lift = F.when(
        expected_count > 0, (F.col("both") + SMOOTHING) / (expected_count + SMOOTHING)
    )
    weight = F.log1p(num_papers / F.col("papers")) * (
        BASE_WEIGHT + F.log1p(F.zeroifnull(lift))
    )
    vocabulary = word_counts.filter((F.col("papers") > 1) & word.rlike(_LETTER))
    mean_weight = F.round(F.sum(weight * F.col("papers")) / F.sum("papers"), 9)
    return dict(
        sorted(
            vocabulary.groupBy(_hash_bucket(word, num_buckets))
            .agg(mean_weight)
            .collect()
        )
    )


def _assign_clusters(
    papers: DataFrame, weights: dict[str, float], themes: int, seed: int
) -> DataFrame:
    papers = papers.select("paper_id", "words", "slots")
    if not weights:
        return papers.withColumn("theme_id", F.lit(0)).limit(0)
    vectorizer = CountVectorizerModel.from_vocabulary(list(weights), "slots", "counts")
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(list(weights.values())),
        inputCol="counts",
        outputCol="features",
    )
    vectors = materialize(
        scaler.transform(vectorizer.transform(papers)).drop("slots", "counts")
    )
    vectors = vectors.filter(F.size(F.unwrap_udt("features")["values"]) > 0)
    kmeans = KMeans(
        k=themes,
        distanceMeasure="cosine",
        maxIter=15,
        seed=seed,
        predictionCol="theme_id",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _summarize_themes(assignments: DataFrame, num_top_words: int) -> DataFrame:
    """Return each theme's size and top words, ranked by frequency and specificity to the theme."""
    word_count = F.col("count")
    word_weights = (
        assignments.select("theme_id", F.explode("words").alias("word"))
        .groupBy("theme_id", "word")
        .count()
        .filter(F.col("word").rlike(_LETTER))
        .withColumn(
            "weight",
            word_count
            / F.sum(word_count).over(Window.partitionBy("word"))
            * word_count,
        )
    )
    top_words = (
        top_per_group(
            word_weights, ["theme_id"], [F.desc("weight"), "word"], num_top_words
        )
        .groupBy("theme_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "theme_words"
            )
        )
    )
    theme_sizes = assignments.groupBy("theme_id").agg(F.count("*").alias("theme_size"))
    return theme_sizes.join(top_words, "theme_id")
