"""Question models that take the output of :func:`linemill.operators.posts.summarize_threads`."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from linemill.learning.linear import fit_classifier, save_model, score, signed_log
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.outputs import cached, write_table
from linemill.sinks.workspace import Workspace

_SOLVED_FEATURES = {
    "tag": "tag",
    "log_score": signed_log("score"),
    "log_answers": signed_log("answers"),
    "log_best_score": signed_log("best_score"),
    "log_mean_score": signed_log("mean_score"),
}

_CLUSTER_FEATURES = ("score", "answers", "best_score")


def fit_solved(threads: DataFrame, model: str) -> None:
    """Train an accepted-answer classifier on answered questions and save it to path ``model``."""
    save_model(
        fit_classifier(
            _get_answered_features(threads), "solved", list(_SOLVED_FEATURES)
        ),
        model,
    )


def score_solved(threads: DataFrame, model: str) -> DataFrame:
    """Return ``id, solved, probability`` for each answered question."""
    return score(model, _get_answered_features(threads), "probability").select(
        "id", "solved", "probability"
    )


def cluster_questions(
    threads: DataFrame, centroids_path: str, k: int = 8, seed: int = 1
) -> DataFrame:
    """Group questions into ``k`` clusters by log-scaled score, answer count and best answer score.

    K-means runs on the distinct points, weighted by question count. Each ``cluster``'s ``size``
    and ``centre`` are written as a table to ``centroids_path``.
    """
    workspace = Workspace(threads.sparkSession, "question-kinds")
    questions = workspace.save(threads.select("id", *_CLUSTER_FEATURES).fillna(0))
    point = array(*(expr(signed_log(name)) for name in _CLUSTER_FEATURES))
    with cached(
        questions.groupBy(*_CLUSTER_FEATURES).count().withColumn("point", point)
    ) as points:
        if points.isEmpty():
            assignments = points.withColumn("cluster", lit(0))
        else:
            vectors = points.withColumn("features", array_to_vector("point"))
            kmeans = KMeans(
                k=k, seed=seed, weightCol="count", predictionCol="cluster", tol=0.01
            )
            assignments = workspace.save(
                kmeans.fit(vectors).transform(vectors).drop("features")
            )
    means = (
        expr(f"sum(point[{i}] * count) / sum(count)")
        for i in range(len(_CLUSTER_FEATURES))
    )
    summary = assignments.groupBy("cluster").agg(
        F.sum("count").alias("size"), array(*means).alias("centre")
    )
    write_table(summary, centroids_path)
    hot_keys = find_hot_keys(assignments, _CLUSTER_FEATURES, "count")
    return salted_join(
        questions, assignments, _CLUSTER_FEATURES, spread_by="id", hot=hot_keys
    ).select("id", *_CLUSTER_FEATURES, "cluster")


def _get_answered_features(threads: DataFrame) -> DataFrame:
    features = (f"{sql} AS {name}" for name, sql in _SOLVED_FEATURES.items())
    return threads.filter("answers > 0").selectExpr(
        "id", "accepted AS solved", *features
    )
