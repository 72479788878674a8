import json

import pytest
from oracle import assert_same_rows

from quarry.plans import uploads as u

CASES = [
    (u.object_inventory, u.OBJECT_INVENTORY_SQL),
    (u.message_job_lookup, u.MESSAGE_JOB_LOOKUP_SQL),
    (u.match_uploads_to_objects, u.MATCH_UPLOADS_TO_OBJECTS_SQL),
    (u.complete_jobs_from_queue, u.COMPLETE_JOBS_FROM_QUEUE_SQL),
    (u.upload_intake_report, u.UPLOAD_INTAKE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_substring_match_small(spark):
    jobs = spark.createDataFrame([(1, "a.png"), (2, "data.png"), (3, "zzz.gif"), (4, "b.png")], "id long, file_name string")
    objects = spark.createDataFrame(
        [("raw/x/data.png", "raw-bucket", "https://r/"), ("raw/y/a.png", "raw-bucket", "https://r/"),
         ("done/x/b.png", "finished-bucket", "https://f/"), ("raw/z/b.png.bak", "raw-bucket", "https://r/")],
        "object_key string, bucket string, base_url string")
    got = {r.id: r.raw_url for r in u.raw_urls(jobs, objects).collect()}
    assert got == {1: "https://r/raw/x/data.png", 2: "https://r/raw/x/data.png", 3: u.NO_URL,
                   4: "https://r/raw/z/b.png.bak"}


def test_intake_report_never_broadcasts_cut_addresses(spark, sf_dir, capsys):
    capsys.readouterr()
    u.upload_intake_report(spark, sf_dir).explain()
    broadcast = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    assert not any("_piece" in line for line in broadcast)


def test_completion_is_idempotent(spark, sf_dir):
    jobs = spark.read.parquet(f"{sf_dir}/upload_jobs.parquet")
    messages = spark.read.parquet(f"{sf_dir}/job_messages.parquet")
    once, _ = u.complete_jobs(jobs, messages)
    twice, _ = u.complete_jobs(once, messages)
    assert sorted(once.select("id", "stat").collect()) == sorted(twice.select("id", "stat").collect())


def test_typed_items(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        items = u.upload_jobs_typed_items(spark, d).collect()
        assert len(items) == spark.read.parquet(f"{d}/upload_jobs.parquet").count()
        for r in items[:50]:
            item = json.loads(r.item)
            assert item["id"] == {"N": str(r.id)}
            assert all(len(v) == 1 and next(iter(v)) in {"S", "N", "NULL"} for v in item.values())


def test_append_numbers_missing_ids(spark, sf_dir):
    from pyspark.sql import functions as F

    jobs = spark.read.parquet(f"{sf_dir}/upload_jobs.parquet")
    # New rows made up for the test: copies of existing jobs with ids to be assigned.
    new = jobs.limit(7).withColumn("id", F.when(F.col("id") % 2 == 0, F.lit(0)).cast("bigint")).withColumn("stat", F.lit(None).cast("int"))
    out = u.append_upload_jobs(spark, jobs, new)
    top = jobs.agg(F.max("id")).first()[0]
    fresh = sorted(r.id for r in out.filter(F.col("id") > top).collect())
    assert fresh == list(range(top + 1, top + 8))
    assert out.count() == jobs.count() + 7
    assert out.filter(F.col("id") > top).filter(F.col("stat") != 0).count() == 0


def test_catalog_lifecycle(spark, sf_dir):
    got = sorted(tuple(r) for r in u.catalog_table_lifecycle(spark, sf_dir).collect())
    assert got == [("company", "stored_objects"), ("company", "upload_jobs")]
    assert spark.table("company.upload_jobs").count() == spark.read.parquet(f"{sf_dir}/upload_jobs.parquet").count()
