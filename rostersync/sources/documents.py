"""Writing and reading published documents: one ``<yyyy-MM>.json`` per month and the member directory.

Files are first written by Spark into a staging folder inside the target, then moved to
their flat final names with an atomic rename, so a reader never sees a partial file under a
final name.  Only the months written are replaced; other files are left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath, jpath.getFileSystem(conf)


def _publish_staged(spark: SparkSession, staging: str, target: str, suffix: str) -> list[str]:
    """Move each ``key=<k>/part-*`` file of a staging folder to ``<target>/<k><suffix>``."""
    jvm, conf, staging_path, fs = _jvm_fs(spark, staging)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staging_path.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    written = []
    for status in fs.listStatus(staging_path):
        name = status.getPath().getName()
        if not status.isDirectory() or "=" not in name:
            continue
        key = name.split("=", 1)[1]
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {key}, found {len(parts)}")
        final = jvm.org.apache.hadoop.fs.Path(f"{target}/{key}{suffix}")
        fc.rename(parts[0], final, rename_opts)
        written.append(f"{key}{suffix}")
    fs.delete(staging_path, True)
    return sorted(written)


def _stage_text(df: DataFrame, key_col: str, text_col: str, target: str) -> str:
    """Write one text per key into a new folder inside the target.  Each text is one value, so one task writes it."""
    staging = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        df.select(key_col, text_col).repartition(key_col)
        .write.partitionBy(key_col).mode("errorifexists").option("compression", "none").text(staging)
    )
    return staging


def write_keyed_text(df: DataFrame, key_col: str, text_col: str, target: str, suffix: str = ".json") -> list[str]:
    """Write one text file per key as ``<target>/<key><suffix>``; returns the file names."""
    return _publish_staged(df.sparkSession, _stage_text(df, key_col, text_col, target), target.rstrip("/"), suffix)


def write_month_documents(documents: DataFrame, target: str) -> list[str]:
    """One ``<yyyy-MM>.json`` file per month document, replacing those months only."""
    return write_keyed_text(documents, "year_month", "document", target)


def write_member_directory(directory: DataFrame, target: str, name: str = "members") -> list[str]:
    """The directory document as ``<target>/<name>.json``."""
    return write_keyed_text(directory.select(F.lit(name).alias("_name"), "directory"), "_name", "directory", target)


MONTHS, DIRECTORY = "api/schedules", "api/members"


def write_site(documents: DataFrame, directory: DataFrame, target: str) -> DataFrame:
    """Write month documents and the member directory as one set, under the paths that readers fetch.

    All texts are written before any file is replaced, and the directory goes first, so that
    every member in a new month already has a name.  Returns (path, content) of these files
    as read back; other files are left alone.
    """
    spark, target = documents.sparkSession, target.rstrip("/")
    months = _stage_text(documents, "year_month", "document", f"{target}/{MONTHS}")
    names = _stage_text(directory.select(F.lit("members").alias("name"), "directory"), "name", "directory", f"{target}/{DIRECTORY}")
    _publish_staged(spark, names, f"{target}/{DIRECTORY}", ".json")
    written = _publish_staged(spark, months, f"{target}/{MONTHS}", ".json")
    files = read_documents_text(spark, f"{target}/{MONTHS}", [name[:-5] for name in written]).select(
        F.concat(F.lit(f"{MONTHS}/"), "file_name").alias("path"), "content")
    members = spark.read.text(f"{target}/{DIRECTORY}/members.json", wholetext=True)
    both = files.unionByName(members.select(F.lit(f"{DIRECTORY}/members.json").alias("path"), F.col("value").alias("content")))
    return both.withColumn("content", F.regexp_replace("content", "\n$", ""))


def read_documents_text(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """(file_name, content) of published month files; all ``*.json`` files unless months are given."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if months == [] or not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], "file_name string, content string")
    names = "[0-9][0-9][0-9][0-9]-[0-9][0-9]" if months is None else "{" + ",".join(months) + "}"
    return spark.read.option("pathGlobFilter", f"{names}.json").text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def read_month_documents(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Decode month files into typed rows with ``year_month`` (from the file name) and ``position``."""
    files = read_documents_text(spark, path, months)
    rows = F.try_variant_get(F.parse_json(F.col("content")), "$.schedules", "array<array<variant>>")
    exploded = files.select(
        F.regexp_extract("file_name", r"^(\d{4}-\d{2})\.json$", 1).alias("year_month"),
        F.posexplode(rows).alias("position", "r"),
    )
    r = F.col("r")
    return exploded.select(
        "year_month", F.col("position").cast("int").alias("position"),
        F.try_variant_get(r[0], "$", "bigint").alias("schedule_id"),
        F.try_variant_get(r[1], "$", "string").alias("reference_code"),
        F.try_variant_get(r[2], "$", "string").alias("title"),
        F.try_variant_get(r[3], "$", "bigint").alias("epoch_seconds"),
        F.try_variant_get(r[4], "$", "string").alias("type_flag"),
        F.try_variant_get(r[5], "$", "array<bigint>").alias("member_ids"),
    )


def read_member_directory(spark: SparkSession, file_path: str) -> DataFrame:
    """Decode the directory object into (member_id, name)."""
    text = spark.read.text(file_path, wholetext=True)
    return text.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "name")).select(
        F.col("k").cast("bigint").alias("member_id"), "name"
    )
