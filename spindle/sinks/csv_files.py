"""One text file per recording at <root>/<subject>/<recording>.csv."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_recording_texts(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Write ``lines`` (subject_id, recording_id, line, text) as one LF-terminated file
    per recording at ``root/<subject_id>/<recording_id>.csv``.

    Spark writes the lines of each recording from a single task into its own
    partition folder of a staging directory next to ``root``; the part files are
    then moved to their final names (a metadata operation of the file system).
    """
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    # the writer keeps this order because it begins with its partition columns
    (lines.repartition("subject_id", "recording_id").sortWithinPartitions("subject_id", "recording_id", "line")
     .select("subject_id", "recording_id", "text")
     .write.mode("overwrite").option("maxRecordsPerFile", 0)
     .partitionBy("subject_id", "recording_id").text(staging))
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    fs = path(staging).getFileSystem(conf)
    for subj in fs.listStatus(path(staging)):
        name = subj.getPath().getName()
        if not subj.isDirectory() or not name.startswith("subject_id="):
            continue
        subject = unescape(name[len("subject_id="):])
        fs.mkdirs(path(f"{root}/{subject}"))
        for rec in fs.listStatus(subj.getPath()):
            rname = rec.getPath().getName()
            if not rname.startswith("recording_id="):
                continue
            recording = unescape(rname[len("recording_id="):])
            parts = [p.getPath() for p in fs.listStatus(rec.getPath())
                     if p.getPath().getName().startswith("part-")]
            target = path(f"{root}/{subject}/{recording}.csv")
            if fs.exists(target):
                fs.delete(target, False)
            if parts:
                fs.rename(parts[0], target)
    fs.delete(path(staging), True)
