"""Structured Streaming jobs over games reports that arrive as files.

Every job reads a folder of Parquet files with the declared games schema,
processes whatever files are new since its last run (``availableNow``) and
records its progress in a checkpoint folder.  Stopping a job at any point
and starting it again with the same checkpoint resumes where it stopped:

* ``stream_complete_games`` and ``stream_scored_games`` append to a Parquet
  file sink, whose commit log makes every micro-batch land exactly once;
* ``stream_season_home_wins`` keeps one state entry per game id (the first
  arrival wins) in the state store, and writes the per-season counts as a
  new version of a small table after every micro-batch, so a replayed
  batch rewrites its own version instead of adding to it.

Late rows are never dropped: no watermark is set, because a report of an
old game is as valid as a new one.  The per-game state therefore grows with
the number of distinct games, which is bounded by the league's schedule
(about 1,300 games a season), not by the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.effects import EffectsFit, attach_effects, stage_prediction
from effectlab.operators.prepare import prepare_games
from effectlab.session import path_exists
from effectlab.sources.schemas import GAMES

TARGET = "PTS_spread"


def read_games_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Games reports as a stream; each micro-batch takes up to ``files_per_batch`` new files."""
    return (spark.readStream.schema(GAMES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _run_until_caught_up(writer) -> None:
    """Process every file present now, then stop (a restartable batch-style run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_complete_games(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Append every complete games row, with its six spreads, to the Parquet table ``table``.

    Returns the table as it stands after all arrived files are processed.
    """
    complete = prepare_games(read_games_stream(spark, source, files_per_batch))
    _run_until_caught_up(complete.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.schema(complete.schema).parquet(table)


def counted_games(stream: DataFrame) -> DataFrame:
    """Final reports with a result, each game id kept once (its first arrival)."""
    return (stream.where((F.col("GAME_STATUS_TEXT") == "Final") & F.col("HOME_TEAM_WINS").isNotNull())
            .select("GAME_ID", "SEASON", "HOME_TEAM_WINS")
            .dropDuplicates(["GAME_ID"]))


def season_counts(games: DataFrame) -> DataFrame:
    return games.groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("HOME_TEAM_WINS") == 1).alias("home_wins"))


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or ``None`` if there is none."""
    if not path_exists(spark, table):
        return None
    # Batches without final reports leave no file to infer a schema from.
    stored = spark.read.schema("SEASON long, games long, home_wins long, version long").parquet(table)
    newest = stored.agg(F.max("version")).first()[0]  # one row
    if newest is None:
        return None
    return stored.where(F.col("version") == newest).drop("version")


def stream_season_home_wins(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Running games and home wins per season, each game counted once across restarts.

    ``table`` is partitioned by ``version`` (the micro-batch id); the newest
    version holds the whole per-season table.
    """
    counts = season_counts(counted_games(read_games_stream(spark, source, files_per_batch)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The whole table is small (one row per season); writing it under the
        # batch id makes a replay of the same batch idempotent.
        (batch.withColumn("version", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(table))

    _run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish)
                         .option("checkpointLocation", checkpoint))
    out = latest_version(spark, table)
    if out is None:
        return spark.createDataFrame([], "SEASON long, games long, home_wins long")
    return out.select("SEASON", F.col("games").cast("long"), F.col("home_wins").cast("long"))


def score_stream(stream: DataFrame, fit: EffectsFit, stages: range | list[int] = range(6)) -> DataFrame:
    """Complete games of a stream scored by a fitted effects model (stream-static lookups)."""
    complete = prepare_games(stream)
    attached = attach_effects(complete, fit, stages)
    pred, _ = stage_prediction(fit, stages, 0, "mean")
    return attached.select("GAME_ID", TARGET, pred.alias("prediction"))


def stream_scored_games(spark: SparkSession, source: str, fit: EffectsFit, table: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Append the score of every arriving complete game to ``table``, exactly once."""
    scored = score_stream(read_games_stream(spark, source, files_per_batch), fit)
    _run_until_caught_up(scored.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.schema(scored.schema).parquet(table)
