"""Recording texts are written whole, in order and at their path."""

from __future__ import annotations

from spindle.sinks.csv_files import write_recording_texts


def test_lines_stay_in_order(spark, tmp_path):
    lines = spark.range(6000).selectExpr("concat('s', id % 2) subject_id", "concat('s', id % 2, '_1') recording_id",
                                         "5999 - id as line", "concat('line ', 5999 - id) as text").repartition(7)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        write_recording_texts(spark, lines, str(tmp_path / "frames"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for s in (0, 1):
        text = (tmp_path / "frames" / f"s{s}" / f"s{s}_1.csv").read_text()
        assert text == "".join(f"line {i}\n" for i in range(6000) if (5999 - i) % 2 == s)
