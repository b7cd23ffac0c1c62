"""Landing sheet uploads continuously and keeping the audit table current per batch.

Both tables only ever grow, so a crash at any point loses nothing:

* The landed table keeps the rows of every upload (``rows``, partitioned by clinic, as a folder for
  each batch would leave ever more tiny files) and which batches each micro-batch touched (``touched``, partitioned by epoch). Reading picks the current
  upload of every batch and source and drops copies, so a replayed micro-batch changes nothing.
* The audit table keeps each run's audit rows (``rows``) and the batches that the run covered
  (``versions``). Reading takes the latest version of a batch. A version without rows, as after an
  upload that can't be cleaned, withdraws the batch's earlier rows. Versions count on from what
  the table holds, so a stream that starts anew goes on where the last one ended.

Compaction writes what readers still see to new tables. The old ones stay as they are until their
owner removes them, so an interrupted run costs nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialise import materialise, reliable_copy
from ..plans.sheet_jobs import sheet_audit
from ..sources import sheets as sh

SHEET_SCHEMA = ("batch_id string, upload_id bigint, clinic_id bigint, source string, path string, sheet string, "
                "row_no bigint, cells array<string>, landed_at timestamp")
FILES_PER_CLINIC = 8
SHEET_COLUMNS = [column.split()[0] for column in SHEET_SCHEMA.split(", ")]


def _file_of_clinic() -> Column:
    """Which of its clinic's few files a batch goes to."""
    return F.pmod(F.hash("batch_id"), F.lit(FILES_PER_CLINIC))


def append_landed(new_rows: DataFrame, table_path: str, epoch: int) -> None:
    """Add newly landed sheet rows, then note the batches they belong to."""
    (new_rows.select(*SHEET_COLUMNS).repartition("clinic_id", _file_of_clinic())
     .write.mode("append").partitionBy("clinic_id").parquet(f"{table_path}/rows"))
    note_touched(new_rows, table_path, epoch)


def note_touched(new_rows: DataFrame, table_path: str, epoch: int) -> None:
    (new_rows.select("batch_id", "clinic_id").distinct().withColumn("epoch", F.lit(epoch).cast("long"))
     .write.mode("append").partitionBy("epoch").parquet(f"{table_path}/touched"))


def _landed_rows(spark: SparkSession, table_path: str, epoch: int | None = None) -> DataFrame:
    """Every landed row. With ``epoch``, only those of the batches that this micro-batch touched; the
    filter on the small table lets Spark skip the partitions of all other clinics."""
    rows = spark.read.schema(SHEET_SCHEMA).parquet(f"{table_path}/rows")
    if epoch is None:
        return rows
    touched = spark.read.schema("batch_id string, clinic_id bigint, epoch bigint").parquet(f"{table_path}/touched")
    return rows.join(touched.where(F.col("epoch") == epoch), ["clinic_id", "batch_id"], "left_semi")


def read_landed(spark: SparkSession, table_path: str, epoch: int | None = None) -> DataFrame:
    """Rows of the current upload of every batch and source, each once; with ``epoch``, only those of
    the batches that this micro-batch touched."""
    return sh.current_rows(_landed_rows(spark, table_path, epoch)).select(*SHEET_COLUMNS)


def next_version(spark: SparkSession, audit_path: str) -> str:
    """A name that sorts after every version in the table."""
    try:
        versions = spark.read.schema("batch_id string, version string").parquet(f"{audit_path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    else:
        last = versions.agg(F.max("version")).first()[0]
    number = int(last.split("-")[0]) + 1 if last else 0
    return f"{number:020d}-{uuid.uuid4().hex}"


def write_audit(audit: DataFrame, batches: DataFrame, audit_path: str) -> str:
    """Add a new version of the audit of all ``batches``, and return its name. A batch without
    audit rows is withdrawn by it."""
    version = next_version(audit.sparkSession, audit_path)
    (audit.withColumn("version", F.lit(version)).repartition("batch_id")
     .write.mode("append").parquet(f"{audit_path}/rows"))
    (batches.select("batch_id").distinct().withColumn("version", F.lit(version))
     .write.mode("append").parquet(f"{audit_path}/versions"))
    return version


def update_audit(landed: DataFrame, audit_path: str) -> None:
    """Audit all batches in ``landed`` anew, by their current uploads. Those that lack a sheet or have
    one that can't be cleaned get a version without rows."""
    write_audit(sheet_audit(landed), landed, audit_path)


def _latest_versions(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.parquet(f"{audit_path}/versions").groupBy("batch_id").agg(F.max("version").alias("version"))


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit rows of every batch's latest version."""
    latest = _latest_versions(spark, audit_path)
    rows = spark.read.parquet(f"{audit_path}/rows")
    return rows.join(latest, ["batch_id", "version"], "left_semi").drop("version")


def land_and_reconcile(new_rows: DataFrame, epoch: int, table_path: str, audit_path: str | None = None) -> None:
    """One micro-batch: land its rows, then redo the audit of every batch it touched. Epochs
    count upwards; repeating one with the same rows leaves both tables reading the same."""
    append_landed(new_rows, table_path, epoch)
    if audit_path:
        update_audit(_landed_rows(new_rows.sparkSession, table_path, epoch), audit_path)


def landed_uploads(rows: DataFrame) -> DataFrame:
    """Every upload with when and how many of its rows landed, and how many of them are distinct.

    Row numbers are marked in bitmaps, which count copies once without shuffling the rows.
    """
    parts = rows.groupBy(*sh.UPLOAD, F.bitmap_bucket_number("row_no")).agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("landed"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("row_no"))).alias("distinct"))
    return parts.groupBy(*sh.UPLOAD).agg(
        F.max("landed_at").alias("landed_at"), F.sum("landed").alias("landed"), F.sum("distinct").alias("distinct"))


def compact_landed(spark: SparkSession, table_path: str, new_path: str) -> DataFrame:
    """Write the current uploads of the landed table to a new one that reads the same.

    Gives for every batch and source the upload that was kept, its rows, and how many replaced
    uploads and superfluous rows the new table does without. Later uploads can be added to it.
    """
    rows = spark.read.schema(SHEET_SCHEMA).parquet(f"{table_path}/rows")
    current = F.max(F.struct("landed_at", "upload_id", "distinct"))
    kept = materialise(
        landed_uploads(rows).groupBy("batch_id", "source")
        .agg(current.alias("current"), F.count(F.lit(1)).alias("uploads"), F.sum("landed").alias("landed"))
        .select("batch_id", "source", "current.upload_id", F.col("current.distinct").alias("kept_rows"),
                (F.col("uploads") - 1).alias("removed_uploads"), (F.col("landed") - F.col("current.distinct")).alias("removed_rows")))
    # Replaced rows are left out before the others are shuffled, once, to where they are written.
    # There is one short row for each upload, so the list of those to keep is small.
    dealt = rows.join(F.broadcast(kept.select(*sh.UPLOAD)), sh.UPLOAD, "left_semi").withColumn("part", _file_of_clinic()).repartition("clinic_id", "part")
    (dealt.dropDuplicates(["clinic_id", "part", *sh.UPLOAD, "row_no"]).select(*SHEET_COLUMNS)
     .write.mode("append").partitionBy("clinic_id").parquet(f"{new_path}/rows"))
    return kept


def compact_audit(spark: SparkSession, audit_path: str, new_path: str) -> None:
    """Write the latest version of every batch's audit to a new table that reads the same and
    whose versions go on from the old ones."""
    latest = reliable_copy(_latest_versions(spark, audit_path))
    rows = spark.read.parquet(f"{audit_path}/rows").join(latest, ["batch_id", "version"], "left_semi")
    rows.repartition("batch_id").write.mode("append").parquet(f"{new_path}/rows")
    latest.write.mode("append").parquet(f"{new_path}/versions")


def start_landing_stream(spark: SparkSession, incoming_dir: str, table_path: str,
                         checkpoint_path: str, audit_path: str | None = None,
                         files_per_trigger: int = 1, available_now: bool = True,
                         bytes_per_trigger: int | None = None):
    """Stream Parquet files of sheet rows from ``incoming_dir`` into the landed table
    (and, with ``audit_path``, keep the audit table current). Returns the query.

    Each micro-batch takes ``files_per_trigger`` files or, if given, as many as make up
    ``bytes_per_trigger``. Every micro-batch audits all batches it touches, so where uploads come in
    many files, a size keeps the audits few.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(SHEET_SCHEMA).option(*limit).parquet(incoming_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda rows, epoch: land_and_reconcile(rows, epoch, table_path, audit_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
