import os

from pyspark.sql import functions as F

from quarry.sources import catalog, files


def test_list_objects(spark, scratch):
    root = os.path.join(scratch, "bucket")
    os.makedirs(os.path.join(root, "raw", "r1"), exist_ok=True)
    for name, body in [("raw/r1/a photo.png", b"x" * 10), ("top.png", b"yy")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    got = {r.object_key: (r.url, r.size_bytes) for r in files.list_objects(spark, root, "https://b/").collect()}
    assert got == {"raw/r1/a photo.png": ("https://b/raw/r1/a photo.png", 10), "top.png": ("https://b/top.png", 2)}


def test_codecs_round_trip(spark, scratch, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/flight_delays.parquet")
    for fmt, codec in [("json", "lz4"), ("csv", "snappy"), ("csv", "lz4"), ("json", None)]:
        path = os.path.join(scratch, f"codec_{fmt}_{codec}")
        files.write(df, path, fmt, codec=codec, header=True if fmt == "csv" else None)
        back = (files.read_csv(spark, path, schema="date STRING, delay INT, distance INT, origin STRING, destination STRING")
                if fmt == "csv" else files.read_json(spark, path, "date STRING, delay INT, distance INT, origin STRING, destination STRING"))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_compact_single_file(spark, scratch, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/candy_counts.parquet").repartition(5)
    path = os.path.join(scratch, "compacted")
    files.compact(df, path, 1, "csv", header=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_single_file_is_written_without_a_shuffle_of_all_rows(spark, scratch, capsys):
    df = spark.range(1000).withColumn("text", F.concat(F.lit(" station "), F.col("id") % 7)).repartition(5)
    one = files.gathered(df, os.path.join(scratch, "gathered"))
    capsys.readouterr()
    one.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert one.rdd.getNumPartitions() == 1
    assert sorted(one.collect()) == sorted(df.collect())


def test_csv_without_header_is_text(spark, scratch, sf_dir):
    path = os.path.join(scratch, "noheader")
    spark.read.parquet(f"{sf_dir}/candy_counts.parquet").write.mode("overwrite").csv(path)
    df = files.read_csv(spark, path, header=False)
    assert df.columns == ["_c0", "_c1", "_c2"] and all(t == "string" for _, t in df.dtypes)


def test_describe(spark, sf_dir):
    rows = catalog.describe(spark.read.parquet(f"{sf_dir}/titles.parquet")).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [
        (1, "emp_no", "bigint"), (2, "title", "string"), (3, "from_date", "date"), (4, "to_date", "date")]
    assert len({r.row_count for r in rows}) == 1


def test_json_corrupt_lines_reported(spark, scratch):
    path = os.path.join(scratch, "events_bad.json")
    with open(path, "w") as fh:
        # Made-up event lines for the test; the second one is deliberately broken.
        fh.write('{"time": "2026-03-02T00:00:01.000001", "host": "h", "service": "s", "tags": ["a"]}\n')
        fh.write('{"time": "2026-03-02T00:00:02", "host": \n')
    from quarry.plans import monitoring

    report = os.path.join(scratch, "events_bad_report")
    rows = monitoring.read_events_json(spark, path, report).collect()
    assert len(rows) == 2 and rows[0].tags == ["a"] and all(v is None for v in rows[1])
    assert spark.read.text(report).count() == 1
