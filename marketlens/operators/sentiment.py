"""Tell a review's satisfaction class from its comment.

Comments become word counts in a fixed number of hashed columns, from which a
naive Bayes model (Spark ML) predicts the class. Orders are split into folds,
and each fold is predicted by a model of the others, so predictions show how
well comments are read that the model has not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.reviews import BAD, EXCELLENT, GOOD, review_class
from marketlens.functions.text import words
from marketlens.operators.text import commented_reviews

CLASSES = (EXCELLENT, GOOD, BAD)
COLUMNS = 2**16


def predict_review_classes(reviews: DataFrame, folds: int = 3) -> DataFrame:
    """Every commented review with ``predicted_class``, read from the comment alone.

    Models learn from reviews with a score. Where the other folds have none,
    the class is the best one, which most reviews have.
    """
    comments = commented_reviews(reviews).withColumns(
        {
            "words": words("review_comment_message"),
            "fold": F.pmod(F.xxhash64("order_id"), F.lit(folds)),
            "class": review_class("review_score"),
        }
    )
    counted = HashingTF(numFeatures=COLUMNS, inputCol="words", outputCol="features").transform(comments)
    parts = []
    for fold in range(folds):
        known = counted.where((F.col("fold") != fold) & F.col("review_score").isNotNull())
        unseen = counted.where(F.col("fold") == fold)
        # Models number the classes that they have seen, so each fold has its own list.
        found = {row["class"] for row in known.select("class").distinct().collect()}
        names = F.array(*[F.lit(name) for name in CLASSES if name in found])
        if len(found) < 2:
            parts.append(unseen.withColumn("predicted_class", F.lit(next(iter(found), EXCELLENT))))
            continue
        label = (F.array_position(names, F.col("class")) - 1).cast("double").alias("label")
        model = NaiveBayes().fit(known.select("features", label))
        parts.append(model.transform(unseen).withColumn("predicted_class", F.get(names, F.col("prediction").cast("int"))))
    columns = "review_id", "order_id", "review_score", "predicted_class"
    return reduce(DataFrame.unionAll, [part.select(*columns) for part in parts])
