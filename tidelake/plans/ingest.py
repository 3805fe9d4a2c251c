"""File ingestion jobs: expand dataset archives and land new CSV files in a zone.

A file's identity in a zone is its name: a name already stored is never overwritten
and changed bytes under a known name are not refreshed. Candidates are top-level,
lower-case ``.csv`` members that are not dot files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import file_basename, is_top_level_csv
from ..operators.archives import (
    content_key,
    fail_on_unsafe,
    latest_archives,
    newest_per_name,
    run_winners,
    unsafe_member,
)
from ..operators.catalog import top_matches
from ..operators.files import (
    csv_candidates,
    existing_files,
    latest_by,
    new_files,
    with_basename,
    zone_names,
)
from ..session import ensure_utc, read_table, work_dir
from ..sinks.files import land_and_record
from ..sources.files import list_objects, scan_files, with_content

MEMBER_KEY = ["fetch_id", "ordinal", "member"]


def _place() -> Column:
    """Where a row lies in its table, so that its bytes can be fetched later."""
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("_at")


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members with length and MD5 taken where they are read, but not their bytes."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, "archive_members").select(
        *MEMBER_KEY, "ref", "fetched_ts",
        F.octet_length("content").cast("bigint").alias("length"), F.md5("content").alias("md5"), _place(),
    )


def with_bytes(files: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``content`` to chosen rows of ``members``; no other file's bytes pass the join."""
    held = read_table(files.sparkSession, tables_dir, "archive_members").select(_place(), "content")
    return files.join(held, "_at").drop("_at")


def member_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member identities without their bytes (nothing large is shuffled)."""
    ensure_utc(spark)
    am = read_table(spark, tables_dir, "archive_members")
    return am.select(*MEMBER_KEY, "ref", "fetched_ts").dropDuplicates(MEMBER_KEY)


def bronze_names(spark: SparkSession, tables_dir: str, zone: str = "bronze") -> DataFrame:
    return zone_names(read_table(spark, tables_dir, "zone_objects"), zone)


def scan_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level lower-case CSV members of every expanded archive, with their bytes."""
    am = read_table(spark, tables_dir, "archive_members").where(is_top_level_csv("member"))
    return am.select(
        *MEMBER_KEY, F.octet_length("content").cast("bigint").alias("length"), "content"
    )


def list_zone_objects(spark: SparkSession, tables_dir: str, zone: str = "bronze") -> DataFrame:
    """Every object of one zone with its size; names are relative to the zone."""
    zo = read_table(spark, tables_dir, "zone_objects")
    return zo.where(F.col("zone") == zone).dropDuplicates(["name"]).select("name", "size_bytes")


def object_basenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member path reduced to its last segment."""
    return member_keys(spark, tables_dir).select(*MEMBER_KEY, file_basename("member").alias("base"))


def new_member_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose base name is not yet a bronze object."""
    files = with_basename(member_keys(spark, tables_dir)).select(*MEMBER_KEY, "base")
    return new_files(files, bronze_names(spark, tables_dir))


def existing_member_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose base name is already a bronze object, so they are skipped."""
    files = with_basename(member_keys(spark, tables_dir)).select(*MEMBER_KEY, "base")
    return existing_files(files, bronze_names(spark, tables_dir))


def last_member_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run and member path, the file from the run's last archive holding it."""
    m = members(spark, tables_dir).select("fetch_id", "member", "ordinal", "ref", "_at")
    won = latest_by(m, ["fetch_id", "member"], ["ordinal"], count_as="versions")
    return with_bytes(won, tables_dir).select("fetch_id", "member", "ordinal", "ref", "content", F.col("versions").cast("int"))


def _status(files: DataFrame, existing: DataFrame, on: str = "name") -> DataFrame:
    flagged = existing.select(F.col("name").alias("_existing"), F.lit(True).alias("_present"))
    return files.join(flagged, files[on] == flagged["_existing"], "left").withColumn(
        "status", F.when(F.col("_present"), "skipped").otherwise("landed")
    ).drop("_existing", "_present")


def land_candidates(files: DataFrame, tables_dir: str, existing: DataFrame, zone_root: str, manifest: str) -> DataFrame:
    """Land the files whose name is not in ``existing``; return all with their status.

    ``files`` are rows of ``members`` with a ``name``. Names in the listing are skipped, and so are
    those that the writer finds in ``zone_root``; the manifest says what it did.
    """
    wanted = _status(files, existing)
    fresh = wanted.where(F.col("status") == "landed").select("name", "_at")
    landed = land_and_record(with_bytes(fresh, tables_dir), zone_root, manifest)
    done = landed.select("name", F.col("status").alias("_done"))
    status = wanted.drop("_at", "status").join(done, "name", "left")
    return status.withColumn("status", F.coalesce("_done", F.lit("skipped"))).drop("_done")


def land_new_files(spark: SparkSession, tables_dir: str, zone_root: str | None = None) -> DataFrame:
    """Copy the newest bytes of each candidate name into bronze unless the name exists."""
    base = work_dir(spark, "land_new_files")
    newest = newest_per_name(members(spark, tables_dir)).select("name", "length", "md5", "_at")
    status = land_candidates(newest, tables_dir, bronze_names(spark, tables_dir), zone_root or base + "/bronze", base + "/manifest")
    return status.select("name", "length", "md5", "status")


def promote_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze CSV objects that silver does not hold yet; the destination decides."""
    zo = read_table(spark, tables_dir, "zone_objects").dropDuplicates(["zone", "name"])
    bronze = zo.where((F.col("zone") == "bronze") & is_top_level_csv("name"))
    silver = zone_names(zo, "silver")
    return new_files(bronze, silver, on="name").select("name", "size_bytes", "content_md5")


def member_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV names that arrive with more than one distinct content."""
    m = csv_candidates(read_table(spark, tables_dir, "archive_members"))
    keyed = m.select("member", "ref", "fetch_id", content_key().alias("_k"))
    agg = keyed.groupBy(F.col("member").alias("name")).agg(
        F.count_distinct("ref").alias("refs"),
        F.count_distinct("_k").alias("versions"),
        F.count_distinct("fetch_id").alias("fetches"),
    )
    return agg.where(F.col("versions") > 1)


def member_content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical files held under different names or datasets.

    Files are grouped by a SHA-256 fingerprint computed where they are read, so only
    fingerprints are shuffled, never the bytes.
    """
    am = read_table(spark, tables_dir, "archive_members")
    keyed = am.select(
        content_key().alias("_k"), F.md5("content").alias("md5"),
        F.octet_length("content").cast("bigint").alias("length"),
        "member", "ref", "fetched_ts",
    )
    agg = keyed.groupBy("_k").agg(
        F.first("md5").alias("md5"),
        F.first("length").alias("length"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("member").alias("names"),
        F.count_distinct("ref").alias("refs"),
        F.count_distinct("ref", "member").alias("_pairs"),
        F.min("fetched_ts").alias("first_fetched_ts"),
    )
    return agg.where(F.col("_pairs") >= 2).select(
        "md5", "length", "copies", "names", "refs", "first_fetched_ts"
    )


def stale_zone_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze objects whose newest fetched bytes under that name differ from the zone's."""
    newest = newest_per_name(members(spark, tables_dir).drop("length", "_at")).select(
        F.col("name").alias("_name"), F.col("md5").alias("latest_md5"),
        F.col("ref").alias("latest_ref"), F.col("fetch_id").alias("latest_fetch_id"),
    )
    zo = read_table(spark, tables_dir, "zone_objects").where(F.col("zone") == "bronze")
    zo = zo.dropDuplicates(["name"]).select("name", F.col("content_md5").alias("zone_md5"))
    joined = zo.join(newest, zo["name"] == newest["_name"])
    return joined.where(F.col("zone_md5") != F.col("latest_md5")).select(
        "name", "zone_md5", "latest_md5", "latest_ref", "latest_fetch_id"
    )


def fetch_run_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset entry of each fetch run: members, candidates, present, fresh, empty."""
    ensure_utc(spark)
    am = read_table(spark, tables_dir, "archive_members").select(
        "fetch_id", "ordinal", "ref", "fetched_ts", "member",
        F.octet_length("content").alias("_len"),
    )
    names = bronze_names(spark, tables_dir).select(F.col("name").alias("_bronze"), F.lit(True).alias("_in"))
    flagged = am.join(names, am["member"] == names["_bronze"], "left")
    cand = is_top_level_csv("member")
    present = cand & F.coalesce(F.col("_in"), F.lit(False))
    agg = flagged.groupBy("fetch_id", "ordinal").agg(
        F.first("ref").alias("ref"),
        F.first("fetched_ts").alias("fetched_ts"),
        F.count(F.lit(1)).alias("members"),
        F.count_if(cand).alias("candidates"),
        F.count_if(present).alias("present"),
        F.count_if(cand & (F.col("_len") == 0)).alias("empty_files"),
    )
    return agg.select(
        "fetch_id", "ordinal", "ref", "fetched_ts", "members", "candidates", "present",
        (F.col("candidates") - F.col("present")).alias("fresh"), "empty_files",
    )


def latest_fetch_id(spark: SparkSession, tables_dir: str) -> int:
    row = member_keys(spark, tables_dir).agg(F.max(F.struct("fetched_ts", "fetch_id")).alias("m")).first()
    if row["m"] is None:
        raise ValueError("no fetch runs")
    return row["m"]["fetch_id"]


def ingest_run(run_members: DataFrame, tables_dir: str, existing: DataFrame, zone_root: str, manifest: str, what: str) -> DataFrame:
    """Land one run's new candidate files: check safety, pick winners, land, report."""
    fail_on_unsafe(run_members, what)
    winners = run_winners(run_members.drop("md5")).select("name", "ref", "ordinal", "length", "_at")
    return land_candidates(winners, tables_dir, existing, zone_root, manifest)


def named_ingest(spark: SparkSession, tables_dir: str, fetch_id: int | None = None, zone_root: str | None = None) -> DataFrame:
    """Land the new top-level CSV files of one run's named datasets in bronze.

    ``fetch_id`` selects the run (default: the latest run). Within the run the highest
    ordinal wins a name; an unsafe member path stops the run before anything lands. Files go to
    ``zone_root``, a fresh folder unless given.
    """
    if fetch_id is None:
        fetch_id = latest_fetch_id(spark, tables_dir)
    run = members(spark, tables_dir).where(F.col("fetch_id") == F.lit(fetch_id))
    if run.select("fetch_id").limit(1).count() == 0:
        raise ValueError("the run lists no datasets; there is no default dataset")
    base = work_dir(spark, "named_ingest")
    status = ingest_run(run, tables_dir, bronze_names(spark, tables_dir), zone_root or base + "/bronze", base + "/manifest", f"run {fetch_id}")
    return status.select("name", "ref", "ordinal", "length", "status")


def search_ingest(
    spark: SparkSession, tables_dir: str, term: str = "widget", sort_by: str = "votes", n: int = 45,
    zone_root: str | None = None,
) -> DataFrame:
    """Search the catalog, take the top ``n`` datasets and land their new CSV files.

    Each dataset's archive is its most recently fetched copy. When two datasets hold
    one name, the lower-ranked one wins, as when archives expand into one folder in
    rank order.
    """
    if term is None or sort_by is None or n is None:
        raise ValueError("term, sort_by and n are required")
    cat = read_table(spark, tables_dir, "catalog_entries").select("ref", "title", sort_by)
    top = top_matches(cat, term, sort_by, n).select(F.col("ref").alias("_ref"), "rank")
    arch = latest_archives(members(spark, tables_dir))
    chosen = arch.join(top, arch["ref"] == top["_ref"]).drop("_ref", "ordinal").withColumnRenamed("rank", "ordinal")
    base = work_dir(spark, "search_ingest")
    status = ingest_run(chosen, tables_dir, bronze_names(spark, tables_dir), zone_root or base + "/bronze", base + "/manifest", "search ingest")
    return status.select("name", "ref", F.col("ordinal").alias("rank"), "length", "status")


def named_ingest_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily named-ingest run in order, each seeing what earlier runs landed.

    A name lands in the first run (by fetched_ts, then fetch_id) that offers it, unless
    bronze already holds it; every other offer is skipped. Computed with one grouping
    by name instead of a sequential loop over runs.
    """
    winners = run_winners(member_keys(spark, tables_dir)).select("fetch_id", "name", "ordinal", "fetched_ts")
    first = winners.groupBy(F.col("name").alias("_n")).agg(
        F.min(F.struct("fetched_ts", "fetch_id")).alias("_first")
    )
    bronze = bronze_names(spark, tables_dir).select(F.col("name").alias("_b"), F.lit(True).alias("_in"))
    j = winners.join(first, winners["name"] == first["_n"]).join(bronze, F.col("name") == F.col("_b"), "left")
    landed = (F.col("fetch_id") == F.col("_first.fetch_id")) & F.col("_in").isNull()
    return j.select("fetch_id", "name", "ordinal", F.when(landed, "landed").otherwise("skipped").alias("status"))


def ingest_runs(spark: SparkSession, tables_dir: str, zone_root: str, report: str) -> None:
    """Run every fetch run's ingest into the zone at ``zone_root``, in order of the runs' starts.

    A name lands with the first run that offers it, unless the zone holds it: grouping by name
    settles that for all runs at once. A run with an unsafe member path lands nothing; those after
    it go on. ``report`` is a folder for three tables: ``files`` (fetch_id, name, status), ``landed``
    (name, fetch_id, length, md5) and ``unsafe`` (fetch_id, ref, member). A repeated call lands nothing.
    """
    every = members(spark, tables_dir)
    every.where(unsafe_member()).select("fetch_id", "ref", "member").distinct().write.parquet(report + "/unsafe")
    stopped = spark.read.parquet(report + "/unsafe").select("fetch_id").distinct()
    started = every.groupBy("fetch_id").agg(F.min("fetched_ts").alias("started"))
    offered = run_winners(every.join(stopped, "fetch_id", "left_anti")).select("fetch_id", "name", "length", "md5", "_at").join(started, "fetch_id")
    first = offered.groupBy("name").agg(F.min_by(F.struct("fetch_id", "length", "md5", "_at"), F.struct("started", "fetch_id")).alias("first")).select("name", "first.*")
    # A listing's size is unknown when the join is planned, so it must not be broadcast.
    present = list_objects(spark, zone_root).select("name").hint("merge")
    status = land_candidates(first, tables_dir, present, zone_root, report + "/manifest")
    status.where(F.col("status") == "landed").select("name", "fetch_id", "length", "md5").write.parquet(report + "/landed")
    landed = spark.read.parquet(report + "/landed").select("name", "fetch_id", F.lit("landed").alias("status"))
    files = offered.select("fetch_id", "name").join(landed, ["fetch_id", "name"], "left")
    files.withColumn("status", F.coalesce("status", F.lit("skipped"))).write.parquet(report + "/files")


def zone_inventory(spark: SparkSession, zone_root: str) -> DataFrame:
    """``name``, ``size_bytes`` and ``content_md5`` of every object in a zone, read from its bytes."""
    held = with_content(list_objects(spark, zone_root).withColumnRenamed("size_bytes", "length"), zone_root)
    return held.select("name", F.octet_length("content").cast("long").alias("size_bytes"), F.md5("content").alias("content_md5"))


def promote_files(spark: SparkSession, bronze_root: str, silver_root: str, manifest: str) -> DataFrame:
    """Copy top-level CSV objects of a bronze folder that silver lacks, byte for byte.

    The silver listing (the destination) decides what is present; objects already in
    silver are left alone even when their bytes differ. Returns the copy manifest.
    """
    bronze = scan_files(spark, bronze_root).where(is_top_level_csv("name"))
    # A listing's size is unknown when the join is planned, so it must not be broadcast.
    present = list_objects(spark, silver_root).select("name").hint("merge")
    todo = with_content(new_files(bronze, present, on="name"), bronze_root)
    return land_and_record(todo.select("name", "content"), silver_root, manifest)
