"""Telling a track's genre from its audio features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.operators.forest import train_test_split
from trackscope.operators.layers import complete_cases, filter_present
from trackscope.schema import FEATURES
from trackscope.sources.materialize import materialize

PREDICTIONS_SCHEMA = "id string, track_genre string, predicted_genre string"


class GenreModel(NamedTuple):
    model: PipelineModel
    features: list[str]
    predictions: DataFrame


def fit_genre_model(
    tracks: DataFrame, features: Sequence[str] = FEATURES, num_trees: int = 40, max_depth: int = 10, seed: int = 42
) -> GenreModel | None:
    """Train a forest on four fifths of the labelled complete tracks and predict all others.

    ``predictions`` has ``id, track_genre, predicted_genre`` for each test track
    and each track without a genre (NULL or empty).  None without training tracks.
    """
    features = list(features)
    rows = complete_cases(tracks, features).select("id", "track_genre", *features)
    rows = materialize(train_test_split(rows, 0.2, seed), "genre-rows")
    labelled = filter_present(rows, "track_genre")
    train = labelled.where("split = 'train'")
    if train.isEmpty():
        return None
    labels = StringIndexer(inputCol="track_genre", outputCol="label").fit(train)
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, maxMemoryInMB=1024),
        IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels.labels),
    ]
    model = Pipeline(stages=stages).fit(labels.transform(train))
    unlabelled = rows.where("track_genre is null or track_genre = ''")
    asked = labelled.where("split = 'test'").union(unlabelled)
    return GenreModel(model, features, model.transform(asked).select("id", "track_genre", "predicted_genre"))


def genre_scores(predictions: DataFrame) -> DataFrame:
    """``genre, test_tracks, precision, recall`` over the labelled predictions; the row of NULL genre has the accuracy.

    A genre that was never predicted has no precision, one without test tracks no recall.
    """
    tested = filter_present(predictions, "track_genre")
    pairs = tested.groupBy("track_genre", "predicted_genre").agg(F.count("*").alias("n"))
    right = F.sum(F.when(F.col("track_genre") == F.col("predicted_genre"), F.col("n")).otherwise(0))
    actual = pairs.groupBy(F.col("track_genre").alias("genre")).agg(F.sum("n").alias("test_tracks"), right.alias("right"))
    guessed = pairs.groupBy(F.col("predicted_genre").alias("genre")).agg(F.sum("n").alias("guesses"), right.alias("hits"))
    by_genre = actual.join(guessed, "genre", "full").select(
        "genre",
        F.coalesce("test_tracks", F.lit(0)).alias("test_tracks"),
        (F.col("hits") / F.col("guesses")).alias("precision"),
        (F.col("right") / F.col("test_tracks")).alias("recall"),
    )
    share = F.try_divide(right, F.sum("n"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), share.alias("share"))
    return by_genre.union(total.select(F.lit(None).cast("string"), "n", "share", "share"))
