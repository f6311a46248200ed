"""What customers write about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.words import distinct_words


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Words that a greater share of the bad reviews has than of the good ones.

    Scores 1 and 2 are bad, 4 and 5 good.  A word counts once for each distinct review with it.
    """
    scored = reviews.where(F.col("review_score").isin(1, 2, 4, 5)).distinct()
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    worded = scored.select((F.col("review_score") < 3).alias("bad"), distinct_words(text).alias("words")).where(F.size("words") > 0)
    # The row without a word counts the reviews themselves.
    counts = (
        worded.select("bad", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    )
    total = F.broadcast(counts.where("word IS NULL").select(F.col("bad_reviews").alias("bad"), F.col("good_reviews").alias("good")))
    share = lambda some, every: F.coalesce(F.try_divide(F.col(some), F.col(every)), F.lit(0.0))
    return (
        counts.where("word IS NOT NULL")
        .join(total)
        .select("word", "bad_reviews", "good_reviews", share("bad_reviews", "bad").alias("bad_share"), share("good_reviews", "good").alias("good_share"))
        .where("bad_share > good_share")
    )
