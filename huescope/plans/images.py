"""Jobs over image files and manifests: scanning, histograms, extraction, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.functions.partitioning import materialize, releasing, written
from huescope.functions.records import normal_path, sparse_line
from huescope.operators import images, manifests
from huescope.operators.albums import album_relevance as relevance
from huescope.operators.neardup import near_copy_groups
from huescope.plans import inputs
from huescope.schema import BIN_SIZE, NPROBE, TOP_N
from huescope.session import run_dir
from huescope.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_files")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_lines")


def image_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Size, channels and readability of every image file."""
    return images.image_scan(_files(spark, folder))


def image_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files and readable files by real format and suffix."""
    return images.format_report(_files(spark, folder))


def image_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pixel of every decodable image."""
    return images.image_pixels(_files(spark, folder))


def image_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed pixels of every decodable image."""
    return images.image_smooth(_files(spark, folder))


def color_histogram(spark: SparkSession, folder: str, bin_size: int = BIN_SIZE) -> DataFrame:
    """Sparse colour histogram of every decodable image."""
    return images.color_histogram(_files(spark, folder), bin_size)


def features_text_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Histograms of all decodable images as sparse text records, written as text."""
    hist = images.color_histogram(_files(spark, folder))
    lines = written(hist.select("path", sparse_line(F.col("id"), F.col("features")).alias("line")), "feature-lines")
    lines.select("line").write.mode("errorifexists").text(out or run_dir(spark, "features-text"))
    return lines


def query_text_from_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Query lines of smoothed images, written as text files a stream can read."""
    lines = written(images.query_text(_files(spark, folder)), "query-lines")
    lines.select("line").write.mode("errorifexists").text(out or run_dir(spark, "query-text"))
    return lines


def manifest_build(spark: SparkSession, folder: str, glob: str = "*",
                   out: str | None = None) -> DataFrame:
    """List the collection's files as a manifest of ``file://`` paths and write it."""
    built = manifests.manifest_build(_files(spark, folder), glob)
    built.write.mode("errorifexists").text(out or run_dir(spark, "manifest"))
    return built


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Listed paths with image id and lower-cased suffix."""
    return manifests.manifest_scan(_lines(spark, folder))


def manifest_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Listed paths marked present or absent in the file listing."""
    return manifests.manifest_resolve(manifests.manifest_scan(_lines(spark, folder)),
                                      _files(spark, folder))


def manifest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Paths listed more than once across all manifests."""
    return manifests.manifest_duplicates(_lines(spark, folder))


def unlisted_images(spark: SparkSession, folder: str) -> DataFrame:
    """Image files that no manifest lists."""
    return manifests.unlisted_images(_files(spark, folder), _lines(spark, folder))


def _histograms(spark: SparkSession, folder: str, bin_size: int) -> DataFrame:
    """``path`` (normalised), ``features`` for every decodable file; decoded once."""
    return (images.color_histogram(_files(spark, folder), bin_size)
            .select(normal_path(F.col("path")).alias("path"), "features"))


def _resolved_with_validity(spark: SparkSession, folder: str, hist: DataFrame | None = None):
    """Resolved manifest lines with ``valid``: the listed file decodes."""
    files = _files(spark, folder)
    if hist is None:
        decodable = (images.image_scan(files).where(F.col("valid"))
                     .select(normal_path(F.col("path")).alias("key")))
    else:
        decodable = hist.select(F.col("path").alias("key"))
    resolved = manifests.manifest_resolve(manifests.manifest_scan(_lines(spark, folder)), files)
    return (resolved.withColumn("key", normal_path(F.col("path")))
            .join(decodable.withColumn("valid", F.lit(True)), "key", "left").drop("key"))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listed images per suffix, and how many were processed, unreadable or missing."""
    return manifests.ingest_report(_resolved_with_validity(spark, folder))


def _extracted(hist: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    return (manifests.manifest_scan(_lines(spark, folder))
            .withColumn("path", normal_path(F.col("path")))
            .join(hist, "path")
            .select("manifest", "line_no", "path", "id", "suffix", "features"))


def extract_features(spark: SparkSession, folder: str, bin_size: int = BIN_SIZE,
                     out: str | None = None) -> DataFrame:
    """Histograms of manifest-listed images, written as sparse text, with an ingest report.

    Writes ``records/`` (text) and ``report/`` (Parquet) under ``out`` and
    returns the extracted rows.  Each file is decoded once, where it is read;
    the small histogram rows (not image bytes) are joined to the manifest
    lines, and the same histograms tell the report which files decode.
    """
    target = out or run_dir(spark, "extract")
    hist = materialize(_histograms(spark, folder, bin_size))
    extracted = _extracted(hist, spark, folder)
    (extracted.select(sparse_line(F.col("id"), F.col("features")).alias("line"))
     .write.mode("errorifexists").text(f"{target}/records"))
    manifests.ingest_report(_resolved_with_validity(spark, folder, hist)) \
        .write.mode("errorifexists").parquet(f"{target}/report")
    return extracted


def duplicate_groups(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Groups of near-identical images in the whole collection, and the file of each to keep."""
    with releasing():
        profiles = images.image_profiles(_files(spark, folder))
        return written(near_copy_groups(profiles, threshold), "duplicate-groups")


def album_relevance(spark: SparkSession, folder: str, nprobe: int = NPROBE, top_n: int = TOP_N) -> DataFrame:
    """How often a search with an image finds others of its album, per album."""
    with releasing():
        profiles = images.image_profiles(_files(spark, folder), smoothed=True)
        return written(relevance(profiles, inputs.centers(spark, folder), nprobe, top_n), "album-relevance")


def result_images(spark: SparkSession, folder: str, max_hits: int = 9) -> DataFrame:
    """Query image and first hits of every received result record, with file bytes."""
    return manifests.result_images(read_table(spark, folder, "result_lines"),
                                   _files(spark, folder), max_hits)
