"""Image upload jobs: object listings, matching uploads to stored objects, queue
driven completion, typed items and the catalog of job tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.items import fingerprint, from_items, to_items
from quarry.functions.parsing import integer_id
from quarry.operators import changes, joins
from quarry.session import work_dir
from quarry.sources import catalog, files
from quarry.tables import load

NO_URL = "URL not generated due to technical issue."  # fallback text when no object matches
RAW_BUCKET = "raw-bucket"
FINISHED_BUCKET = "finished-bucket"


def with_urls(objects: DataFrame) -> DataFrame:
    """Each object's URL: the bucket URL followed by the key exactly as stored."""
    return objects.withColumn("url", F.concat("base_url", "object_key"))


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = with_urls(load(spark, data_dir, "stored_objects"))
    return objects.select("bucket", "object_key", "url", "size_bytes", "last_modified")


OBJECT_INVENTORY_SQL = """
SELECT bucket, object_key, base_url || object_key AS url, size_bytes, last_modified FROM stored_objects
"""


def named_jobs(messages: DataFrame, body: str = "body") -> DataFrame:
    """Messages with the job id their body names (trimmed of spaces and newlines)."""
    return messages.withColumn("job_id", integer_id(body))


def message_job_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = named_jobs(load(spark, data_dir, "job_messages"))
    jobs = load(spark, data_dir, "upload_jobs").select("id", "record_number", "customer_name")
    return (messages.join(jobs, messages["job_id"] == jobs["id"])
            .select("message_id", "receive_count", "id", "record_number", "customer_name"))


_NAMED = """(SELECT *, CASE WHEN regexp_full_match(regexp_replace(body, '^[ \\n]+|[ \\n]+$', '', 'g'), '[+-]?[0-9]+')
                       THEN TRY_CAST(regexp_replace(body, '^[ \\n]+|[ \\n]+$', '', 'g') AS BIGINT) END AS job_id
     FROM job_messages)"""

MESSAGE_JOB_LOOKUP_SQL = f"""
SELECT m.message_id, m.receive_count, j.id, j.record_number, j.customer_name
FROM {_NAMED} m JOIN upload_jobs j ON j.id = m.job_id
"""


def raw_urls(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Per job, the URL of the first raw object (by key) whose URL contains the
    job's file name, else the fallback text."""
    candidates = with_urls(objects.filter(F.col("bucket") == F.lit(RAW_BUCKET)))
    first = joins.first_containing(jobs, "file_name", candidates, "url", order="object_key", payload=["url"])
    return (jobs.join(first, "file_name", "left")
            .withColumn("raw_url", F.coalesce(F.col("url"), F.lit(NO_URL))).drop("url"))


def match_uploads_to_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = load(spark, data_dir, "upload_jobs").select("id", "file_name")
    return raw_urls(jobs, load(spark, data_dir, "stored_objects")).select("id", "file_name", "raw_url")


_RAW_URL = f"""(SELECT j.id, j.file_name,
       coalesce((SELECT o.base_url || o.object_key FROM stored_objects o
                 WHERE o.bucket = 'raw-bucket' AND contains(o.base_url || o.object_key, j.file_name)
                 ORDER BY o.object_key LIMIT 1), '{NO_URL}') AS raw_url
FROM upload_jobs j)"""

MATCH_UPLOADS_TO_OBJECTS_SQL = f"SELECT * FROM {_RAW_URL}"


def complete_jobs(jobs: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark jobs named by messages done: stat 0 or null becomes 1, other stats stay.

    Returns (updated jobs, messages naming no job).  Repeated or redelivered
    messages act once, and applying the same messages again changes nothing.
    """
    named = named_jobs(messages)
    ids = named.select(F.col("job_id").alias("_named")).where(F.col("_named").isNotNull()).distinct()
    hit = jobs.join(ids, jobs["id"] == ids["_named"], "left")
    named_flag = F.col("_named").isNotNull()
    updated = changes.update_where(hit, named_flag & (F.col("stat").isNull() | (F.col("stat") == 0)), {"stat": 1})
    unknown = named.join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_anti")
    return updated.drop("_named"), unknown.drop("job_id")


def complete_jobs_from_queue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the queue to the job table; write the new snapshot and the report of
    messages naming no job; return the snapshot's id, record_number and stat."""
    jobs = load(spark, data_dir, "upload_jobs")
    updated, unknown = complete_jobs(jobs, load(spark, data_dir, "job_messages"))
    base = out_dir or work_dir(spark, "jobs_completed")
    files.write(updated, f"{base}/upload_jobs")
    files.write(unknown, f"{base}/unknown_messages")
    return spark.read.parquet(f"{base}/upload_jobs").select("id", "record_number", "stat")


_COMPLETED = f"""(SELECT j.id, j.record_number,
       CASE WHEN j.id IN (SELECT job_id FROM {_NAMED} WHERE job_id IS NOT NULL) AND coalesce(j.stat, 0) = 0
            THEN 1 ELSE j.stat END AS stat
FROM upload_jobs j)"""

COMPLETE_JOBS_FROM_QUEUE_SQL = f"SELECT * FROM {_COMPLETED}"


def append_upload_jobs(spark: SparkSession, jobs: DataFrame, new_rows: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Append rows to the job table: stat defaults to 0 and rows with a missing or
    zero id are numbered after the current maximum.  Written as a new snapshot."""
    appended = changes.append_rows(jobs, new_rows, "id", defaults={"stat": 0})
    path = files.write(appended, out_dir or work_dir(spark, "jobs_appended"))
    return spark.read.parquet(path).select("id", "record_number", "stat")


def upload_jobs_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs as type-tagged JSON items; the items are converted back and checked
    against the input (row count and an order-insensitive hash sum)."""
    jobs = load(spark, data_dir, "upload_jobs")
    items = to_items(jobs, keep=["id"])
    restored = from_items(items, jobs.schema)
    if fingerprint(restored) != fingerprint(jobs):
        raise ValueError("typed items do not convert back to the input rows")
    return items


def catalog_table_lifecycle(spark: SparkSession, data_dir: str, database: str = "company",
                            location: str | None = None) -> DataFrame:
    """Create ``database``, save the three job tables in it, drop job_messages,
    and list what remains."""
    catalog.create_database(spark, database, location or f"{work_dir(spark, 'catalog')}/{database}.db")
    catalog.save_tables(spark, database, {
        name: load(spark, data_dir, name) for name in ("upload_jobs", "stored_objects", "job_messages")})
    catalog.drop_table(spark, database, "job_messages")
    return catalog.list_tables(spark, database)


def upload_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with its raw URL, its stat after the queue, whether the finished
    object exists, and whether stat and the finished object agree."""
    jobs = load(spark, data_dir, "upload_jobs")
    objects = load(spark, data_dir, "stored_objects")
    completed, _ = complete_jobs(jobs, load(spark, data_dir, "job_messages"))
    urls = raw_urls(jobs.select("id", "file_name"), objects).select("id", "raw_url")
    finished = (objects.filter(F.col("bucket") == F.lit(FINISHED_BUCKET))
                .select(F.col("object_key").alias("_done_key")).distinct())
    done_key = F.concat(F.lit("done/"), F.col("record_number"), F.lit("/"), F.col("file_name"))
    report = (completed.withColumn("_key", done_key)
              .join(finished, F.col("_key") == F.col("_done_key"), "left")
              .withColumn("finished_object", F.col("_done_key").isNotNull())
              .join(urls, "id"))
    consistent = (F.coalesce(F.col("stat"), F.lit(0)) == 1) == F.col("finished_object")
    return report.select("id", "raw_url", "stat", "finished_object", consistent.alias("consistent"))


UPLOAD_INTAKE_REPORT_SQL = f"""
SELECT u.id, r.raw_url, c.stat,
       EXISTS (SELECT 1 FROM stored_objects o WHERE o.bucket = 'finished-bucket'
               AND o.object_key = 'done/' || u.record_number || '/' || u.file_name) AS finished_object,
       (coalesce(c.stat, 0) = 1) = EXISTS (SELECT 1 FROM stored_objects o WHERE o.bucket = 'finished-bucket'
               AND o.object_key = 'done/' || u.record_number || '/' || u.file_name) AS consistent
FROM upload_jobs u JOIN {_RAW_URL} r ON r.id = u.id JOIN {_COMPLETED} c ON c.id = u.id
"""
