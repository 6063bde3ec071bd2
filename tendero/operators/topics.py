"""Themes of the reviews: a topic model over their words, and how common each theme is per label."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.operators import text as tx
from tendero.sources.sinks import stored

TOPICS = 8
TOP_WORDS = 8
MAX_WORDS = 2000
ITERATIONS = 60
SEED = 42


def review_topics(reviews: DataFrame, topics: int = TOPICS, language: str = "spanish") -> tuple[DataFrame, DataFrame]:
    """The main topic of each review, and the words of each topic.

    ``(review_id, sentiment, topic, share)`` has one row per review; ``share`` is the
    part of the review that its main topic explains. Reviews without any word of the
    vocabulary have neither. ``(topic, words)`` has the likeliest words of each topic,
    likeliest first. Function words of the language and numbers carry no topic.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    telling = F.filter("tokens", lambda word: ~word.isin(stop_words) & ~word.rlike("^[0-9]+$"))
    words = stored(tx.tokenised(reviews).select("review_id", telling.alias("words")), "topic-words")
    labels = reviews.select("review_id", "sentiment")
    if words.where(F.size("words") > 0).isEmpty():
        unknown = labels.select("*", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"))
        return unknown, reviews.sparkSession.createDataFrame([], "topic int, words array<string>")
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=MAX_WORDS).fit(words)
    counted = stored(counter.transform(words).where(F.size("words") > 0).select("review_id", "features"), "topic-counts")
    model = LDA(k=topics, maxIter=ITERATIONS, seed=SEED, optimizer="online", subsamplingRate=0.2).fit(counted)

    shares = F.transform(vector_to_array("topicDistribution"), lambda s, i: F.struct(s.alias("share"), (-i).alias("i")))
    main = model.transform(counted).select("review_id", F.array_max(shares).alias("main"))
    main = main.select("review_id", (-F.col("main.i")).alias("topic"), "main.share").where("share > 0")
    vocabulary = F.array(*map(F.lit, counter.vocabulary))
    named = model.describeTopics(TOP_WORDS).select(
        "topic", F.transform("termIndices", lambda i: F.get(vocabulary, i)).alias("words")
    )
    return labels.join(main, "review_id", "left"), named


def topic_shares(assigned: DataFrame, named: DataFrame) -> DataFrame:
    """How common each topic is among the reviews of each label.

    ``(topic, words, sentiment, reviews, share_pct)``: reviews with this main topic and
    label, and their percentage of all reviews with this label. Reviews without words
    are counted under a null topic, unlabelled ones under a null label.
    """
    counts = assigned.groupBy("topic", "sentiment").agg(F.count("*").alias("reviews"))
    share = 100 * F.col("reviews") / F.sum("reviews").over(Window.partitionBy("sentiment"))
    spelled = named.select("topic", F.array_join("words", ", ").alias("words"))
    return counts.withColumn("share_pct", share).join(F.broadcast(spelled), "topic", "left").select(
        "topic", "words", "sentiment", "reviews", "share_pct"
    )
