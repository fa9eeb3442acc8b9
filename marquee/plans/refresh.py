"""The run after a delivery: take in landed files, rebuild the features, refresh both stores.

Every run that finds new files writes their lines as one part of the intake, together with the
files' names. A part counts once its write is complete, so the rows of a file and the note that
it was taken in become visible at the same moment, and a run that stops midway leaves nothing
behind that a later run could count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.store import FeatureStore
from marquee.session import fresh_dir
from marquee.sources import landing, tables
from marquee.store import fs, kv
from marquee.store.versioned import VersionedTable

INTAKE = ("kind string, file string, line_no bigint, userId bigint, movieId bigint, rating double, timestamp bigint, "
          "title string, genres string, reason string, line string")


class DeliveryStore:
    """The rating log, the catalogue and both feature stores below one root folder. `ratings`,
    `movies` and `online` are the tables as they stood before the first delivery."""

    def __init__(self, spark: SparkSession, root: str, ratings: DataFrame, movies: DataFrame, online: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.first_ratings, self.first_movies, self.first_online = ratings, movies, online
        self.features = FeatureStore(spark, f"{self.root}/features")
        self.refreshed = VersionedTable(spark, f"{self.root}/refreshed")  # parts that the features cover

    def parts(self) -> list[str]:
        """Complete parts of the intake, oldest first."""
        folder = f"{self.root}/intake"
        return [name for name in sorted(fs.child_names(self.spark, folder))
                if fs.exists(self.spark, f"{folder}/{name}/_SUCCESS")]

    def intake(self) -> DataFrame:
        """All lines taken in, with the `part` they came in. `kind` is `rating` or `movie` for valid
        lines, `quarantine` for the others and `file` for the note that a file was taken in."""
        paths = [f"{self.root}/intake/{name}" for name in self.parts()]
        if not paths:
            return self.spark.createDataFrame([], INTAKE).withColumn("part", F.lit(""))
        return self.spark.read.schema(INTAKE).parquet(*paths).withColumn(
            "part", F.regexp_extract(F.input_file_name(), r"/intake/(part-[0-9]+)/", 1))

    def take_in(self, lines: DataFrame) -> bool:
        """Take in the files of the landing folder that no earlier run has; False if there are none."""
        known = self.intake().where("kind = 'file'").select("file").distinct()
        own = F.col("file").startswith(landing.RATINGS.prefix) | F.col("file").startswith(landing.MOVIES.prefix)
        new = lines.where(own).join(known, "file", "left_anti")
        if new.isEmpty():
            return False
        status = F.when(F.col("valid"), F.lit("rating")).otherwise("quarantine")
        ratings = landing.parse_rating_lines(new).withColumn("kind", status)
        status = F.when(F.col("valid"), F.lit("movie")).otherwise("quarantine")
        movies = landing.parse_movie_lines(new).withColumn("kind", status)
        files = new.select("file").distinct().withColumn("kind", F.lit("file"))
        rows = ratings.drop("valid").unionByName(movies.drop("valid"), True).unionByName(files, True)
        begun = fs.child_names(self.spark, f"{self.root}/intake")
        number = max((int(name.removeprefix("part-")) for name in begun), default=0) + 1
        (rows.select(*self.spark.createDataFrame([], INTAKE).columns)
         .write.mode("errorifexists").parquet(f"{self.root}/intake/part-{number:08d}"))
        return True

    def ratings(self) -> DataFrame:
        """The rating log: every valid line adds a row, even if an equal one exists."""
        columns = ("userId", "movieId", "rating", "timestamp")
        return self.first_ratings.select(*columns).unionByName(self.intake().where("kind = 'rating'").select(*columns))

    def movies(self) -> DataFrame:
        """The catalogue: the last valid line that names an id replaces all rows of that id."""
        last = Window.partitionBy("movieId").orderBy(F.desc("part"), F.desc("file"), F.desc("line_no"))
        updates = (self.intake().where("kind = 'movie'").withColumn("place", F.row_number().over(last))
                   .where("place = 1").select("movieId", "title", "genres"))
        return self.first_movies.select("movieId", "title", "genres").join(
            updates, "movieId", "left_anti").unionByName(updates)

    def quarantine(self) -> DataFrame:
        """Invalid lines: `file`, `line_no`, `line` and `reason`."""
        return self.intake().where("kind = 'quarantine'").select("file", "line_no", "line", "reason")

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Take in new files of the landing folder and rebuild all features; returns the online
        store. A run that finds nothing new after a complete one leaves everything as it is."""
        self.take_in(lines)
        parts = self.parts()
        if not self.refreshed.exists() or self.refreshed.read().first().parts != len(parts):
            self.features.materialize(self.ratings(), self.movies(), seed=self.first_online)
            # Written last, so that a run stopped before this point is made up for by the next.
            self.refreshed.replace(self.spark.createDataFrame([(len(parts),)], "parts int"))
        return self.features.online()


def refresh_from_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landing folder, refresh both stores and read back every record."""
    store = DeliveryStore(spark, fresh_dir(spark, "deliveries"), tables.ratings(spark, data_dir),
                          tables.movies(spark, data_dir), tables.feature_kv(spark, data_dir))
    return kv.rating_summaries(store.refresh(tables.csv_lines(spark, data_dir)))
