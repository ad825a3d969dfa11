"""Continuous, exactly-once ingest of landed feed files.

Feed lines (``file_id``, ``line_no`` and the 50 fields as text) land as Parquet files in a
landing folder, and their manifest rows (``feed_files``) in a manifest folder.  For each
micro-batch of a Structured Streaming file source

* lines of files with a correct header that convert cleanly join the typed table, unless
  an earlier delivery has brought them already;
* failing fields go to the quarantine;
* lines without a manifest row wait for it;
* weekly sale counts grow by what the batch adds, late lines in their own past week.

Every batch writes these four results into a folder of its own and then publishes them
together by creating one pointer file (see ``sources.store``).  A batch that stops
anywhere before leaves an unpublished folder that nobody reads.  When it is replayed it goes
on there after the last finished table; if it stopped while a table was being written, it
starts over in a new folder.  A batch that is replayed after it was published is skipped.
The stream's checkpoint keeps the progress.

Each batch looks up what earlier ones brought.  Eight folders of typed lines are folded into
one, eight of these into the next, so a batch opens few folders however many came before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion_spark import contracts as C
from medallion_spark.sources import feed as FD
from medallion_spark.sources.store import LayerStore

FEED_ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(n, T.StringType(), True) for n in C.LISTING_COLUMNS]
)
MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("byte_size", T.LongType(), False),
    T.StructField("header", T.StringType(), True),
    T.StructField("declared_rows", T.LongType(), True),
    T.StructField("scraper_version", T.StringType(), True),
])
TYPED_SCHEMA = T.StructType(FEED_ROW_SCHEMA.fields[:2] + C.LISTING_SCHEMA.fields)
#: Folders of typed lines that are folded into one.
FOLD = 8
_COUNT_SCHEMA = "region string, week_start date, lines bigint, listings bigint"


def week_start(date_col: str = "date_scraped") -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.col(date_col)).cast("date")


class FeedIngest:
    """One ingest from its landing and manifest folders to the tables under ``out_dir``.

    ``on_step`` is called with the name of each step of a batch as it starts.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, manifest_dir: str, out_dir: str,
                 on_step: Callable[[str], None] = lambda step: None):
        self.spark, self.landing_dir, self.manifest_dir, self.on_step = spark, landing_dir, manifest_dir, on_step
        self.checkpoint_dir = f"{out_dir}/_checkpoint"
        self.store = LayerStore(spark, out_dir, "feed")

    # -- reading ---------------------------------------------------------------------
    def _read(self, table: str, schema: T.StructType | str, latest_only: bool = False) -> DataFrame:
        versions = [version for _, version in self.store.published()][-1 if latest_only else 0:]
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.store.table_path(v, table) for v in versions])

    def _runs(self) -> list[tuple[int, str]]:
        """The published folders of typed lines, each with how often its lines were folded."""
        version = self.store.current()
        lines = self.store.noted(version, "typed_folders") if version else []
        return [(int(level), folder) for level, _, folder in (line.partition(" ") for line in lines)]

    def _typed(self, runs: list[tuple[int, str]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], TYPED_SCHEMA)
        return self.spark.read.schema(TYPED_SCHEMA).parquet(*[folder for _, folder in runs])

    def _fold(self, version: str, runs: list[tuple[int, str]]) -> list[tuple[int, str]]:
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= FOLD:
            level += 1
            folder = self.store.write(version, f"typed_level{level}", self._typed(full).hint("rebalance"))
            runs = [run for run in runs if run not in full] + [(level, folder)]
        return runs

    def manifest(self) -> DataFrame:
        """The manifest rows that have landed by now."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.manifest_dir)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_dir)

    def ingested(self) -> DataFrame:
        """The typed table: one row per good distinct line."""
        return self._typed(self._runs())

    def quarantined(self) -> DataFrame:
        """One row per failing field, however often its line was delivered."""
        fields = self._read("quarantine", "file_id bigint, line_no bigint, column_name string, raw_value string")
        return fields.dropDuplicates([*FD.LINE_KEY, "column_name"])

    def waiting(self) -> DataFrame:
        """Lines whose manifest row has not been seen."""
        return self._read("waiting", FEED_ROW_SCHEMA, latest_only=True)

    def weekly_counts(self) -> DataFrame:
        """Sale lines and distinct listings per region and week, from one small row per
        region, week and batch."""
        return self._read("weekly", _COUNT_SCHEMA).groupBy("region", "week_start").agg(
            F.sum("lines").alias("lines"), F.sum("listings").alias("listings"))

    # -- the work of a batch -----------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch{batch_id}"
        if not any(version.split("_")[0] == name for _, version in self.store.published()):
            self._ingest(batch, name)

    def settle(self) -> None:
        """Takes in the waiting lines whose manifest row has arrived since."""
        if not self.waiting().join(self.manifest(), "file_id", "left_semi").isEmpty():
            self._ingest(self.spark.createDataFrame([], FEED_ROW_SCHEMA), "settled")

    def _version(self, name: str, manifest: DataFrame) -> str:
        """The folder of a batch.  A replay brings the same lines; if the published tables and the
        manifest files are the same as well, it gets the same folder, unless that has a
        half-written table."""
        seen = "\n".join([self.store.current() or "", *sorted(manifest.inputFiles())])
        versions = (f"{name}_{uuid.uuid5(uuid.NAMESPACE_OID, f'{number} {seen}').hex}" for number in count())
        return next(version for version in versions if all(self.store.steps(version).values()))

    def _ingest(self, arrived: DataFrame, name: str) -> None:
        runs = self._runs()
        before = self._typed(runs)
        manifest = self.manifest()  # lists the folder once, so that all steps see the same files
        lines = arrived.unionByName(self.waiting())
        version = self._version(name, manifest)
        finished = self.store.steps(version)

        def once(step: str, work: Callable[[], object]) -> None:
            if step not in finished:
                self.store.begin(version, step)
                work()
                self.store.finish(version, step)

        def write(table: str, rows: DataFrame) -> None:
            self.on_step(f"{name}:{table}")
            once(table, lambda: self.store.write(version, table, rows))

        # The dearest table comes last, so a batch that stops before it has little to repeat.
        write("waiting", lines.join(manifest, "file_id", "left_anti"))
        write("quarantine", FD.quarantine(lines.join(manifest, "file_id", "left_semi")))
        fresh = FD.clean_lines(lines, manifest)
        if runs:
            # Only lines of the files at hand leave the scan of earlier ones.
            known = before.select(*FD.LINE_KEY).join(F.broadcast(lines.select("file_id").distinct()), "file_id", "left_semi")
            fresh = fresh.join(known, FD.LINE_KEY, "left_anti")
        write("typed", fresh)
        folder = self.store.table_path(version, "typed")
        added = self._typed([(0, folder)])
        write("weekly", weekly_additions(added, before))
        once("typed_folders", lambda: self.store.note(
            version, "typed_folders", [f"{level} {path}" for level, path in self._fold(version, [*runs, (0, folder)])]))
        self.on_step(f"{name}:publish")
        self.store.publish(version)

    # -- running -----------------------------------------------------------------------
    def start(self, files_per_batch: int = 1, available_now: bool = True):
        """Starts the stream: over what has landed by now, or for good."""
        lines = (self.spark.readStream.schema(FEED_ROW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(self.landing_dir))
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, files_per_batch: int = 1) -> None:
        """Processes every landed file not yet processed, then the lines that waited."""
        self.start(files_per_batch).awaitTermination()
        self.settle()


def weekly_additions(added: DataFrame, before: DataFrame) -> DataFrame:
    """What typed lines add to the weekly counts of the lines before them: per region and
    week the number of sale lines, and of listings that the week did not have yet.

    Lines combine per listing first, so a busy region and week spreads over many tasks.
    """
    def per_listing(lines: DataFrame) -> DataFrame:
        sales = lines.where("listing_type = 'Sale' and date_scraped is not null")
        key = F.struct("region", week_start().alias("week_start"), "listing_id")
        return sales.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))

    # The added lines are the small side, so those before them are scanned without moving them.
    had = per_listing(before.join(added.select("listing_id"), "listing_id", "left_semi")).select("key", F.lit(True).alias("had"))
    new = F.col("had").isNull() & F.col("key.listing_id").isNotNull()
    return (per_listing(added).join(had, "key", "left")
            .groupBy("key.region", "key.week_start")
            .agg(F.sum("n").alias("lines"), F.count_if(new).alias("listings")))
