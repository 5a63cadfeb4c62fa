"""Stores kept current batch by batch, safe to rerun and to resume after a stop.

Both stores are epoch logs (see :mod:`tallyspark.sources.epoch_log`): every applied batch adds a
committed epoch and nothing is rewritten. Reading a store merges its epochs:

* the book index keeps, per path, only the postings of its latest fetch (an upsert by path),
  so a changed file replaces its earlier counts, an unchanged one adds nothing, and a replayed batch never adds twice;
* the daily weather table takes the highest value per (station, date) over all epochs - the
  merge is idempotent, so late lines of any age revise their day and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import base_name
from tallyspark.operators import indexing
from tallyspark.operators import weather as weather_ops
from tallyspark.operators.ordering import number_rows
from tallyspark.session import fix_rows
from tallyspark.sources import epoch_log
from tallyspark.sources.books import VERSIONS_BROADCAST_PATHS, latest_versions, version_pieces
from tallyspark.sources.weather import parse_weather

# ``indexed_in`` is the epoch that holds the postings of a version.
VERSIONS_SCHEMA = "path string, fetched_at timestamp, version string, indexed_in long"
POSTINGS_SCHEMA = "path string, term string, freq long"
DAILY_SCHEMA = "station string, obs_date string, temp int, month string"
READINGS_SCHEMA = "station string, obs_date string, obs_time string, ingested_at timestamp, temp int, month string"
# The daily store is laid out by calendar month (12 folders a batch, not 366 small ones), so a
# calendar-day refresh reads only the months its batch touched.
DAILY_LAYOUT = ("month",)
CALENDAR_SCHEMA = "key string, value long"
REGISTER_SCHEMA = "ordinal long, doc string, registered_at timestamp"
# Touched calendar keys up to this many are broadcast when cutting the daily store down.
KEYS_BROADCAST_ROWS = 1_000_000


def apply_book_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Index one batch of fetched book files into ``store``; False when already applied.

    The digests of all files are compared with those the store knows before any text is tokenized: a file
    that was fetched again unchanged keeps its postings, and one older than the known fetch is passed over. Postings are
    committed before the path versions that make them visible, so a stop between
    the two only leaves an unread attempt behind. Tokens carry the number of their file, not its path.
    """
    versions_root, postings_root = f"{store}/versions", f"{store}/postings"
    if epoch_log.is_committed(spark, versions_root, batch_id):
        return False
    known = _chosen_versions(_versions(spark, store, _shared_snapshot(spark, store))).select(
        "path", F.struct("fetched_at", "version").alias("known"), F.col("indexed_in").alias("known_in"))
    unchanged = F.col("version") == F.col("known.version")
    news = fix_rows(latest_versions(batch).join(known, "path", "left")
                    .where(F.col("known").isNull() | (F.struct("fetched_at", "version") > F.col("known")))
                    .select("path", "fetched_at", "version", F.when(unchanged, F.col("known_in")).otherwise(batch_id).alias("indexed_in"))
                    .sortWithinPartitions("path").withColumn("file", F.monotonically_increasing_id()))
    if not epoch_log.is_committed(spark, postings_root, batch_id):
        changed = _near(news.where(F.col("indexed_in") == batch_id))
        tokens = indexing.tokenize_ascii(version_pieces(batch, changed, by=("file",)), by=("file",))
        postings = indexing.term_frequencies(tokens, by=("file",)).join(changed, "file")
        epoch_log.append(postings.select("path", "term", F.col("freq").cast("long").alias("freq")), postings_root, batch_id)
    epoch_log.append(news.drop("file"), versions_root, batch_id)
    return True


def _near(files: DataFrame) -> DataFrame:
    """``files``, one row per path, marked for broadcast when their number is checked to be small."""
    return F.broadcast(files) if files.count() <= VERSIONS_BROADCAST_PATHS else files


def _shared_snapshot(spark: SparkSession, store: str) -> int | None:
    """The newest epoch snapshotted in both logs of the book index (a compaction may have stopped
    between the two)."""
    both = epoch_log.snapshot_epochs(spark, f"{store}/versions").select("epoch").intersect(
        epoch_log.snapshot_epochs(spark, f"{store}/postings").select("epoch"))
    row = both.agg(F.max("epoch").alias("e")).first()
    return None if row is None else row.e


def _versions(spark: SparkSession, store: str, snapshot: int | None) -> DataFrame:
    return epoch_log.read(spark, f"{store}/versions", VERSIONS_SCHEMA, use_snapshot=snapshot)


def _chosen_versions(versions: DataFrame) -> DataFrame:
    """``path, fetched_at, version, indexed_in`` of every path's latest fetch."""
    latest = F.max(F.struct("fetched_at", "version", "indexed_in")).alias("v")
    return versions.groupBy("path").agg(latest).select("path", "v.*")


def _postings(spark: SparkSession, store: str, snapshot: int | None) -> DataFrame:
    """``path, term, freq, indexed_in``; an epoch holds one version of a path at most."""
    postings = epoch_log.read(spark, f"{store}/postings", POSTINGS_SCHEMA, use_snapshot=snapshot)
    return postings.withColumnRenamed("epoch", "indexed_in")


def current_book_index(spark: SparkSession, store: str) -> DataFrame:
    """``term, doc, freq`` of the latest fetch of every indexed path, summed per base name.

    Only documents whose name several paths share have counts to add up; those of all others are read as stored.
    """
    snapshot = _shared_snapshot(spark, store)
    files = _chosen_versions(_versions(spark, store, snapshot)).select("path", "indexed_in", base_name("path").alias("doc"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("doc")) > 1
    files, postings = fix_rows(files.withColumn("shared", shared)), _postings(spark, store, snapshot)
    alone, several = (postings.join(_near(files.where(F.col("shared") == s)), ["path", "indexed_in"]).select("term", "doc", "freq")
                      for s in (False, True))
    return alone.unionByName(several.groupBy("term", "doc").agg(F.sum("freq").cast("bigint").alias("freq")))


def apply_weather_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of raw weather lines into the daily-maximum store; False if applied."""
    if epoch_log.is_committed(spark, store, batch_id):
        return False
    daily = weather_ops.daily_max(parse_weather(batch, keep=()))
    epoch_log.append(daily.withColumn("month", F.substring("obs_date", 5, 2)), store, batch_id, DAILY_LAYOUT)
    return True


def apply_readings_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Add one batch of raw weather lines to the store of observations; False if applied.

    Every observation keeps its latest delivery, so a correction takes back the reading that it replaces.
    """
    if epoch_log.is_committed(spark, store, batch_id):
        return False
    latest = weather_ops.standing_readings(parse_weather(batch))
    epoch_log.append(latest.withColumn("month", F.substring("obs_date", 5, 2)), store, batch_id, DAILY_LAYOUT)
    return True


def compact_readings_store(spark: SparkSession, store: str) -> int | None:
    """Snapshot the latest delivery of every observation; see :func:`compact_daily_store`."""
    upto = _last_epoch(spark, store)
    if upto is None or epoch_log.covered_epochs(spark, store, upto) is not None:
        return upto
    current = weather_ops.standing_readings(epoch_log.read(spark, store, READINGS_SCHEMA).where(F.col("epoch") <= upto))
    epoch_log.snapshot(current.withColumn("month", F.substring("obs_date", 5, 2)), store, upto, DAILY_LAYOUT)
    return upto


def last_applied_batch(spark: SparkSession, store: str) -> int | None:
    """The highest batch id merged into the daily store, or None when none is."""
    return _last_epoch(spark, store)


def current_daily_max(spark: SparkSession, store: str, months: list[str] | None = None) -> DataFrame:
    """``station, obs_date, temp``: the highest value of every day over all applied batches.

    ``months`` limits the read to those calendar months (``MM``); other folders are not read.
    """
    rows = epoch_log.read(spark, store, DAILY_SCHEMA)
    if months is not None:
        rows = rows.where(F.col("month").isin(months))
    return rows.groupBy("station", "obs_date").agg(F.max("temp").alias("temp"))


def refresh_calendar_sums(spark: SparkSession, daily_store: str, calendar_store: str,
                          changed: DataFrame, batch_id: int, station_chars: int = 10, corrected: bool = False) -> bool:
    """Recompute the calendar-day sums touched by ``changed`` daily rows from the daily store.

    With ``corrected`` that is a store of observations, of which only the latest deliveries count; it isn't needed right
    after :func:`compact_readings_store`, which leaves nothing else.

    Only keys whose days changed are recomputed: the store is read for the touched months only,
    and its rows are cut to the touched keys before the daily maximum is taken. Each refresh is
    an epoch of the calendar store, and a key's current value is the one of its latest epoch.
    """
    if epoch_log.is_committed(spark, calendar_store, batch_id):
        return False
    key = F.concat(F.substring("station", 1, station_chars), F.lit("-"), F.substring("obs_date", 5, 4))
    keys = fix_rows(changed.select(key.alias("key"), F.substring("obs_date", 5, 2).alias("m")).distinct())
    # At most 12 calendar months: a bounded list, used to prune the store's month folders.
    months = [r.m for r in keys.select("m").distinct().collect()]
    rows = epoch_log.read(spark, daily_store, READINGS_SCHEMA if corrected else DAILY_SCHEMA).where(F.col("month").isin(months))
    touched = rows.withColumn("key", key).join(F.broadcast(keys) if keys.count() <= KEYS_BROADCAST_ROWS else keys,
                                               "key", "left_semi")
    daily = weather_ops.daily_max(weather_ops.standing_readings(touched) if corrected else touched)
    sums = weather_ops.calendar_day_sum(weather_ops.calendar_day_key(daily, station_chars))
    epoch_log.append(sums, calendar_store, batch_id)
    return True


def current_calendar_sums(spark: SparkSession, calendar_store: str) -> DataFrame:
    """``key, value``: each calendar-day key's sum as of its latest refresh."""
    return epoch_log.read(spark, calendar_store, CALENDAR_SCHEMA).groupBy("key").agg(
        F.max_by("value", "epoch").cast("bigint").alias("value"))


def _last_epoch(spark: SparkSession, root: str) -> int | None:
    row = epoch_log.committed_epochs(spark, root).agg(F.max("epoch").alias("e")).first()
    return None if row is None else row.e


def compact_daily_store(spark: SparkSession, store: str) -> int | None:
    """Snapshot the daily store's current maxima; later reads skip the epochs it covers.

    Run it between batches (not while a batch of the same store is being applied). Returns the
    epoch the snapshot covers, or None for an empty store.
    """
    upto = _last_epoch(spark, store)
    if upto is None or epoch_log.covered_epochs(spark, store, upto) is not None:
        return upto
    current = epoch_log.read(spark, store, DAILY_SCHEMA).where(F.col("epoch") <= upto).groupBy(
        "station", "obs_date", "month").agg(F.max("temp").alias("temp"))
    epoch_log.snapshot(current, store, upto, DAILY_LAYOUT)
    return upto


def compact_book_index(spark: SparkSession, store: str) -> int | None:
    """Snapshot the book index's chosen versions and their postings; see :func:`compact_daily_store`."""
    versions_root, postings_root = f"{store}/versions", f"{store}/postings"
    upto = _last_epoch(spark, versions_root)
    if upto is None or epoch_log.covered_epochs(spark, versions_root, upto) is not None:
        return upto
    # Both logs must cover the same epochs, also when an earlier call stopped between the two.
    covers = epoch_log.covered_epochs(spark, postings_root, upto)
    half_done = covers is not None
    if covers is None:
        covers = epoch_log.committed_epochs(spark, versions_root).select("epoch")
    snapshot = _shared_snapshot(spark, store)
    chosen = fix_rows(_chosen_versions(_versions(spark, store, snapshot).join(covers, "epoch", "left_semi")))
    if not half_done:
        postings = _postings(spark, store, snapshot).join(_near(chosen), ["path", "indexed_in"], "left_semi")
        epoch_log.snapshot(postings.drop("indexed_in"), postings_root, upto, covers=covers)
    epoch_log.snapshot(chosen.withColumn("indexed_in", F.lit(upto).cast("long")), versions_root, upto, covers=covers)
    return upto


def compact_calendar_store(spark: SparkSession, calendar_store: str) -> int | None:
    """Snapshot each calendar key's latest sum; see :func:`compact_daily_store`."""
    upto = _last_epoch(spark, calendar_store)
    if upto is None or epoch_log.covered_epochs(spark, calendar_store, upto) is not None:
        return upto
    current = epoch_log.read(spark, calendar_store, CALENDAR_SCHEMA).where(F.col("epoch") <= upto).groupBy(
        "key").agg(F.max_by("value", "epoch").cast("bigint").alias("value"))
    epoch_log.snapshot(current, calendar_store, upto)
    return upto


def register_documents(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Number the documents of a batch of fetched files that the register doesn't know yet; False when already applied.

    Batches come in order of ``fetched_at``. New documents go on from the last number by their first fetch, those of
    one moment by name. A batch becomes visible as a whole, so a stop neither skips a number nor gives it twice.
    """
    if epoch_log.is_committed(spark, store, batch_id):
        return False
    known = registered_documents(spark, store)
    first = batch.groupBy(base_name("path").alias("doc")).agg(F.min("fetched_at").alias("registered_at"))
    last = known.agg(F.max("ordinal")).first()[0]
    news = number_rows(first.join(known.select("doc"), "doc", "left_anti"), [F.asc("registered_at"), F.asc("doc")],
                       name="ordinal", start=0 if last is None else last + 1, dtype="long")
    epoch_log.append(news.select("ordinal", "doc", "registered_at"), store, batch_id)
    return True


def registered_documents(spark: SparkSession, store: str) -> DataFrame:
    """``ordinal, doc, registered_at`` of every document registered so far."""
    return epoch_log.read(spark, store, REGISTER_SCHEMA).select("ordinal", "doc", "registered_at")
