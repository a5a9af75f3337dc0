"""Exactly-once ingestion of files and readings, deduplicating repeated deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.functions.times import to_day
from loadswing.functions.values import all_not_null, finite_or_null
from loadswing.jobs.csv_load import (
    DESTINATIONS,
    CsvLoadResult,
    destination_table,
    split_by_destination,
)
from loadswing.operators.cleaning import READING_KEY
from loadswing.operators.joins import lookup, union_all
from loadswing.sources.csv_reader import (
    LINE_SCHEMA,
    WHOLE_FILE_BYTES,
    describe_exports,
    read_numbered_lines,
    parse_files,
    parse_lines,
)
from loadswing.sources.files import checkpoint, materialize
from loadswing.sources.stored import (
    BatchLog,
    PartitionOverwriteTable,
    partition_names,
    replace_table,
)
from loadswing.streaming.job import StreamJob

FILES_PER_BATCH = 20_000

_READING_SCHEMA = (
    "unit string, run_number bigint, local_time timestamp_ntz, mwsel double"
)
_STORED_LINE_SCHEMA = f"file_key string, file_name string, line_no bigint, {LINE_SCHEMA}, table string, batch bigint"
_MANIFEST_SCHEMA = (
    "first_file_id bigint, file_name string, deliveries bigint, accepted_lines bigint, "
    "rejected_lines bigint, first_time timestamp_ntz, last_time timestamp_ntz, "
    "file_key string, first_batch bigint"
)


class CsvIngestStream(StreamJob):
    """Loads deliveries (`file_id`, `file_name`, `csv_text`) into `csv_lines` and a `manifest`.

    Files are deduplicated by a hash of their name and full content, so a redelivery only increments
    the delivery count in the manifest. The manifest has one row per file and is the only history
    a batch reads. For deliveries that are plain files, see `LandingFolderStream`.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.lines = BatchLog(
            spark, f"{output}/csv_lines", _STORED_LINE_SCHEMA, "table", regroup=False
        )
        self.manifest = PartitionOverwriteTable(
            spark, f"{output}/manifest", _MANIFEST_SCHEMA, "first_batch"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        text = F.coalesce("csv_text", F.lit(""))
        file_key = F.sha2(F.concat(F.sha2("file_name", 256), text), 256)
        return stream_df.select(
            file_key.alias("file_key"), "file_name", "file_id", text.alias("csv_text")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load(batch_df, batch_id, "csv_text", parse_files)

    def _load(
        self,
        deliveries: DataFrame,
        batch_id: int,
        content_col: str,
        parse_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Ingest new files, passing the key, name and `content_col` of each to `parse_fn`."""
        files = deliveries.groupBy("file_key", "file_name").agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("deliveries"),
            F.first(content_col).alias(content_col),
        )
        ingested_files = self.manifest.read().select("file_key", "first_batch")
        files = files.join(ingested_files, "file_key", "left").fillna(
            {"first_batch": batch_id}
        )
        files = materialize(files, "deliveries")
        new_files = files.filter(F.col("first_batch") == batch_id)
        lines = parse_fn(new_files.select("file_key", "file_name", content_col))
        self.lines.append(lines.withColumn("table", destination_table()), batch_id)

        is_accepted = F.col("table") == "readings"
        line_stats = self.lines.read_batch(DESTINATIONS, batch_id).select(
            "file_key",
            "file_name",
            is_accepted.cast("long").alias("accepted_lines"),
            (~is_accepted).cast("long").alias("rejected_lines"),
            F.col("local_time").alias("first_time"),
            F.col("local_time").alias("last_time"),
        )
        self.manifest.revise(
            partition_names(files, "first_batch"),
            lambda existing: _build_manifest_entries(
                union_all([existing, files.drop(content_col), line_stats])
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.manifest.read().drop("file_key", "first_batch")

    def loaded_lines(self) -> CsvLoadResult:
        """Return the readings and quarantined lines from all files loaded so far."""
        return split_by_destination(self.lines.read().drop("batch"))


class LandingFolderStream(CsvIngestStream):
    """Ingests CSV files landing under `folder` into the same tables as `CsvIngestStream`.

    Start the job with `feed()` as its source. A batch opens only its own files, at most
    `FILES_PER_BATCH`. Empty files are also recorded in the manifest, and large files are read in
    blocks. A delivery's `file_id` is its landing timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        folder: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> None:
        super().__init__(spark, output)
        self.folder = folder
        self.whole_file_bytes = whole_file_bytes

    def feed(self) -> DataFrame:
        """Return a stream that triggers a micro-batch when files land. Its rows are never read."""
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": FILES_PER_BATCH, "maxFileAge": "100000d"}
        return self.spark.readStream.options(**options).text(
            self.folder, recursiveFileLookup=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files = self.files_of(batch_id).select(
            "uri", F.unix_micros("landed").alias("file_id")
        )
        file_metadata, paths = describe_exports(checkpoint(files))
        lines = read_numbered_lines(self.spark, paths, self.whole_file_bytes)
        lines = materialize(lines.drop("file_id", "file_name"), "landed-lines")
        digest_parts = (
            F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "raw_line")) for salt in (0, 1)
        )
        digests = lines.groupBy("file_path").agg(F.array(*digest_parts).alias("digest"))
        file_key = F.sha2(F.to_json(F.struct("file_name", "size", "digest")), 256)
        deliveries = file_metadata.join(digests, "file_path", "left").withColumn(
            "file_key", file_key
        )

        def parse_new_files(new_files: DataFrame) -> DataFrame:
            return parse_lines(
                lookup(lines, new_files, ["file_path"], "inner").drop("file_path")
            )

        self._load(deliveries, batch_id, "file_path", parse_new_files)


class DistinctReadingStream(StreamJob):
    """Appends readings to `distinct_readings`, deduplicated across batches by key and load.

    Rows with a null unit, run number or timestamp go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.readings = BatchLog(
            spark,
            f"{output}/distinct_readings",
            f"{_READING_SCHEMA}, day date, batch bigint",
            "day",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_valid_key = all_not_null(*READING_KEY)
        replace_table(
            batch_df.filter(~has_valid_key),
            f"{self.output}/quarantine/batch={batch_id}",
        )
        incoming = batch_df.filter(has_valid_key).select(
            *READING_KEY,
            finite_or_null("mwsel").alias("mwsel"),
            to_day("local_time").alias("day"),
        )
        days = partition_names(incoming, "day")
        self.readings.compact(days, batch_id)
        existing = self.readings.read(days).filter(F.col("batch") < batch_id)
        deduped = incoming.distinct()
        join_condition = [
            deduped[name].eqNullSafe(existing[name]) for name in deduped.columns
        ]
        self.readings.append(deduped.join(existing, join_condition, "anti"), batch_id)

    def result(self) -> DataFrame:
        return self.readings.read().drop("day", "batch")


def _build_manifest_entries(partial_entries: DataFrame) -> DataFrame:
    count_cols = ["deliveries", "accepted_lines", "rejected_lines"]
    entries = partial_entries.groupBy("file_key", "file_name").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(
            F.min(name).alias(name)
            for name in ("first_file_id", "first_time", "first_batch")
        ),
        F.max("last_time").alias("last_time"),
    )
    return entries.fillna(0, count_cols)
