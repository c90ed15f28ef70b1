"""Jobs that apply models to tracks outside the table they were fitted on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import forest, genres
from trackscope.operators.drift import column_drift
from trackscope.operators.layers import complete_cases, fill_missing, latest_per_key
from trackscope.operators.neighbors import knn
from trackscope.operators.standardize import scale_stats, standardize
from trackscope.plans.catalog import load_bronze, load_silver
from trackscope.plans.models import popularity_fit, save_model
from trackscope.schema import FEATURES
from trackscope.session import job_root
from trackscope.sources.csv_lines import parse_csv_lines
from trackscope.sources.materialize import materialize
from trackscope.sources.tables import read_track_csv_lines
from trackscope.sources.versions import new_version, replace_table

# Columns that an export is compared on: by the order of their values, and by exact value.
ORDERED_COLUMNS = ["popularity", "duration_ms", "key", "mode", "time_signature", *FEATURES]
LABEL_COLUMNS = ["explicit", "track_genre"]


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """A pipeline saved by ``save_model`` and the names of its predictors, in their order."""
    rows = spark.read.parquet(path + "/features").orderBy("position").collect()
    return PipelineModel.load(path + "/model"), [row["feature"] for row in rows]


def exported_tracks(rows: DataFrame) -> DataFrame:
    """Parsed export rows with a track id, the last row of each track by number, file and line."""
    placed = rows.where("track_id is not null").withColumn("place", F.struct("src_pos", "file_name", "line_no"))
    return latest_per_key(placed.drop("file_name", "line_no"), "track_id", "place", repeats=True)


def new_tracks(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The exported tracks that ``catalog`` lacks."""
    return exported_tracks(rows).join(catalog.select("track_id").distinct(), "track_id", "left_anti").withColumn("id", F.col("track_id"))


def nearest_ids(new: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """``id, similar_ids``: for each complete new track its ``k`` nearest complete catalog tracks, nearest first.

    Both sides are scaled by the statistics of the complete catalog tracks.
    """
    known = materialize(complete_cases(catalog, FEATURES).select("id", *FEATURES), "known-features")
    asked = complete_cases(new, FEATURES).select("id", *FEATURES)
    stats = scale_stats(known, FEATURES)
    pairs = knn(standardize(asked, FEATURES, stats)[0], standardize(known, FEATURES, stats)[0], FEATURES, k=k)
    listed = pairs.groupBy(F.col("query_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor_id"))).alias("found"))
    similar = F.coalesce(F.col("found.neighbor_id"), F.array().cast("array<string>"))
    return asked.select("id").join(listed, "id", "left").select("id", similar.alias("similar_ids"))


def new_release_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """For the tracks that a new export brings: predicted popularity and the most similar catalog tracks.

    Lines that do not parse go to a quarantine table.  The popularity model is
    fitted on the catalog alone, saved with its predictors, and scores the new
    tracks as it is loaded again.
    """
    root = job_root(spark, "new_release_scoring")
    scan = parse_csv_lines(read_track_csv_lines(spark, folder))
    replace_table(scan.quarantine, root + "/quarantine")
    silver = load_silver(spark, folder)
    new = materialize(new_tracks(scan.rows, silver), "new-tracks")

    fitted = popularity_fit(spark, folder)
    path = new_version(root + "/popularity_predictor")
    save_model(spark, fitted.model, path, fitted.predictors)
    model, predictors = load_model(spark, path)
    predictions = forest.predict(model, fill_missing(new.select("id", "popularity", *predictors), predictors))
    return predictions.join(nearest_ids(new, silver), "id", "left").select("id", "popularity", "prediction", "similar_ids")


def genre_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Genres told from audio features, for the test tracks and for tracks without one.

    Saves the model with its features, and writes accuracy, precision and recall as a table.
    """
    root = job_root(spark, "genre_classifier")
    tracks = load_bronze(spark, folder).withColumn("id", F.col("track_id"))
    fitted = genres.fit_genre_model(tracks)
    if fitted is None:
        return spark.createDataFrame([], genres.PREDICTIONS_SCHEMA)
    save_model(spark, fitted.model, new_version(root + "/genre_model"), fitted.features)
    predictions, _ = replace_table(fitted.predictions, root + "/predictions")
    replace_table(genres.genre_scores(predictions), root + "/scores")
    return predictions


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of a new export lies from the catalog, before the export is ingested.

    Lines that do not parse go to a quarantine table.
    """
    scan = parse_csv_lines(read_track_csv_lines(spark, folder))
    replace_table(scan.quarantine, job_root(spark, "export_drift") + "/quarantine")
    return column_drift(load_bronze(spark, folder), exported_tracks(scan.rows), ORDERED_COLUMNS, LABEL_COLUMNS)
