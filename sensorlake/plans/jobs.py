"""Named jobs over a folder of input tables.

Each job takes a session and the folder that holds the input tables and
returns the result as a DataFrame; nothing is collected.  The parameters of
a job (ranges, thresholds, look-backs) are keyword arguments with the
defaults a deployment uses for its standard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import activity as act
from sensorlake.operators import backtest as bt
from sensorlake.operators import catalog as cat
from sensorlake.operators import features as fe
from sensorlake.operators import quality as ql
from sensorlake.operators import readings as rd
from sensorlake.operators import registry as reg
from sensorlake.operators import requests as rq
from sensorlake.operators import rollup as ro
from sensorlake.operators import routing
from sensorlake.operators import stats as st
from sensorlake.operators import timeseries as ts
from sensorlake.functions import payload as pl
from sensorlake.functions.time import ts_literal, utc_date
from sensorlake.schemas import ENVELOPE, STATS_COLUMNS
from sensorlake.session import materialize, run_dir
from sensorlake.sources import archive as ar
from sensorlake.sources import log as lg
from sensorlake.sources import readings_table as rt
from sensorlake.sources import snapshots
from sensorlake.sources.tables import read_envelopes, read_table, table_path
from sensorlake.streaming import ingest as ing
from sensorlake.streaming import scoring as sc
from sensorlake.streaming import stateful as sf

WHOLE_LOG = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
REPORT_WEEK = ("2025-03-10 00:00:00", "2025-03-17 00:00:00")


def reading_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, tables_dir, "reading_log")


def announcement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, tables_dir, "announcement_log")


def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.decode_readings(reading_log(spark, tables_dir))


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings, one per distinct log position."""
    return rd.readings(reading_log(spark, tables_dir))


ORDER = ["timestamp", "log_partition", "log_offset"]


def _stored_projection(spark: SparkSession, tables_dir: str, columns: list[str], condition, name: str) -> DataFrame:
    """Distinct positions of the readings matching ``condition``, reduced to
    ``columns`` and written once to the shared folder.  Reports that scan
    their input in several branches then read these few columns instead of
    decoding the log again for each branch."""
    rows = rd.distinct_rows(decoded_readings(spark, tables_dir).where(condition), columns)
    return materialize(rows, name)


def most_frequent_key(spark: SparkSession, tables_dir: str) -> str | None:
    """The most frequent non-null record key as text (ties: smallest key).
    A single value is brought to the driver."""
    top = (
        reading_log(spark, tables_dir)
        .where(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("k"))
        .count()
        .orderBy(F.col("count").desc(), F.col("k"))
        .limit(1)
        .collect()
    )
    return top[0]["k"] if top else None


# --- range statistics -------------------------------------------------------

def family_stats(spark: SparkSession, tables_dir: str, family: str = "Temperature",
                 start: str = REPORT_WEEK[0], end: str = REPORT_WEEK[1]) -> DataFrame:
    """Statistics of one family's readings over (start, end]."""
    return st.reading_stats(decoded_readings(spark, tables_dir), "family", family, start, end)


def sensor_stats(spark: SparkSession, tables_dir: str, sensor_id: str | None = None,
                 start: str = REPORT_WEEK[0], end: str = REPORT_WEEK[1]) -> DataFrame:
    """Statistics of one sensor's readings over (start, end]; by default the
    sensor whose id is the most frequent record key."""
    if sensor_id is None:
        sensor_id = most_frequent_key(spark, tables_dir)
    return st.reading_stats(decoded_readings(spark, tables_dir), "sensor", sensor_id, start, end)


def all_sensor_stats(spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0],
                     end: str = WHOLE_LOG[1]) -> DataFrame:
    """Statistics of every sensor id over (start, end]."""
    return st.reading_stats(decoded_readings(spark, tables_dir), "sensor", None, start, end)


def all_family_stats(spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0],
                     end: str = WHOLE_LOG[1]) -> DataFrame:
    """Statistics of every family, exactly as written in the payloads."""
    return st.reading_stats(decoded_readings(spark, tables_dir), "family", None, start, end)


def readings_in_range(spark: SparkSession, tables_dir: str, start: str = "2025-03-12 06:00:00",
                      end: str = "2025-03-12 18:00:00") -> DataFrame:
    """Decoded readings of the distinct log positions in (start, end]."""
    return rd.distinct_positions(st.in_range(decoded_readings(spark, tables_dir), start, end))


def trailing_stats(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31 00:00:00",
                   lookbacks_hours: tuple[int, ...] = (1, 240)) -> DataFrame:
    """Family statistics over trailing windows ending at ``as_of``."""
    return st.trailing_stats(decoded_readings(spark, tables_dir), as_of, list(lookbacks_hours))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record decoded, copies kept."""
    return decoded_readings(spark, tables_dir)


def exact_median_stats(spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0],
                       end: str = WHOLE_LOG[1]) -> DataFrame:
    """Family statistics with the exact lower median."""
    return st.exact_median_stats(decoded_readings(spark, tables_dir), "family", start, end)


def approx_family_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5th, 25th, 50th, 75th and 95th percentiles of each family's finite values."""
    return ts.family_quantiles(decoded_readings(spark, tables_dir))


def approx_distinct_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active sensors per family and UTC day."""
    return ts.distinct_sensors_daily(decoded_readings(spark, tables_dir))


# --- registry and catalog ---------------------------------------------------

def announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.decode_announcements(announcement_log(spark, tables_dir))


def decode_announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct announcement position."""
    return announcements(spark, tables_dir)


def sensor_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each announced id with the name of its latest announcement."""
    return reg.latest_registry(announcements(spark, tables_dir)).select("id", "name")


def announced_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids that ever announced."""
    return reg.announced_ids(announcements(spark, tables_dir))


def sensor_picker_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sensors with a display label."""
    return reg.picker_list(sensor_registry(spark, tables_dir))


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every announcement with when it took effect and when it was replaced."""
    return reg.registry_history(announcements(spark, tables_dir))


def labelled_stats(spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0],
                   end: str = WHOLE_LOG[1]) -> DataFrame:
    """Per-sensor statistics with each sensor's registered name as label."""
    stats = all_sensor_stats(spark, tables_dir, start, end)
    labelled = reg.with_labels(stats, sensor_registry(spark, tables_dir))
    return labelled.select("id", "label", "n_readings", "avg_value", "median_value", "min_value", "max_value")


def cleaned_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_catalog(read_table(spark, tables_dir, "sensor_configs"), read_table(spark, tables_dir, "families"))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sensor configs: defaults, checked family, numeric frequency, period."""
    return cleaned_catalog(spark, tables_dir)


def catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in each raw config row."""
    return cat.catalog_issues(read_table(spark, tables_dir, "sensor_configs"), read_table(spark, tables_dir, "families"))


def sensor_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of the cleaned catalog."""
    return cat.catalog_families(cleaned_catalog(spark, tables_dir))


# --- log health -------------------------------------------------------------

def dedupe_reading_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings log with one row per log position."""
    return rd.dedupe_log(reading_log(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable records of the readings log with one reason each."""
    return ql.quarantine(rd.classify_readings(reading_log(spark, tables_dir)))


def payload_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payload problems per topic."""
    return ql.payload_error_summary(reading_log(spark, tables_dir))


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed copies and producer retries per sensor."""
    return ql.duplicate_report(reading_log(spark, tables_dir))


def log_partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, keys and key skew per log partition."""
    return ql.partition_load(reading_log(spark, tables_dir))


def late_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than a record at a lower offset of their partition."""
    return ql.late_records(reading_log(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets per log partition."""
    return ql.offset_gaps(reading_log(spark, tables_dir))


# --- sensor activity --------------------------------------------------------

def unregistered_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishing sensors that never announced."""
    return act.unregistered_sensors(decoded_readings(spark, tables_dir), announced_sensors(spark, tables_dir))


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured sensors that never published."""
    return act.silent_sensors(cleaned_catalog(spark, tables_dir), decoded_readings(spark, tables_dir),
                              announced_sensors(spark, tables_dir))


def sensor_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading time, record count and latest value per sensor."""
    return act.sensor_activity(decoded_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str, threshold_hours: float = 6.0) -> DataFrame:
    """Silences longer than the threshold in each sensor's feed."""
    base = _stored_projection(spark, tables_dir, ["id", *ORDER], F.col("id").isNotNull(), "gaps-input")
    return act.reading_gaps(base, threshold_hours * 3600, unique=True)


def sensor_activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 10.0) -> DataFrame:
    """Activity sessions per sensor, split at silences longer than the gap."""
    base = _stored_projection(spark, tables_dir, ["id", *ORDER], F.col("id").isNotNull(), "sessions-input")
    return act.activity_sessions(base, gap_minutes * 60, unique=True)


def sampling_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured against observed sampling rate per config row."""
    return act.sampling_rate_check(cleaned_catalog(spark, tables_dir), decoded_readings(spark, tables_dir))


def family_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose family disagrees with the sensor's catalog family."""
    return act.family_mismatch(decoded_readings(spark, tables_dir), cleaned_catalog(spark, tables_dir))


def family_sensor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured sensors, publishing sensors and readings per family."""
    return act.family_sensor_counts(cleaned_catalog(spark, tables_dir), decoded_readings(spark, tables_dir))


# --- time series and distributions -----------------------------------------

def hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly end-inclusive statistics per sensor."""
    return ts.hourly_sensor_stats(decoded_readings(spark, tables_dir))


def daily_family_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily end-inclusive statistics and active sensors per family."""
    return ts.daily_family_stats(decoded_readings(spark, tables_dir))


def minute_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute buckets per sensor with count, mean and last value."""
    return ts.minute_resample(decoded_readings(spark, tables_dir))


def rolling_sensor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and count of each sensor's values over the hour ending at each reading."""
    return ts.rolling_mean(decoded_readings(spark, tables_dir))


def value_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each family's values."""
    finite = F.col("sensor_type").isNotNull() & F.col("value").isNotNull() & ~pl.non_finite(F.col("value"))
    base = _stored_projection(spark, tables_dir, ["sensor_type", "value"], finite, "histogram-input")
    return ts.value_histogram(base, bins, unique=True)


def sensor_value_outliers(spark: SparkSession, tables_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Readings more than z_limit standard deviations from their sensor's mean."""
    finite = F.col("id").isNotNull() & F.col("value").isNotNull() & ~pl.non_finite(F.col("value"))
    base = _stored_projection(spark, tables_dir, ["id", "timestamp", "value"], finite, "outliers-input")
    return ts.value_outliers(base, z_limit, unique=True)


def top_sensors_by_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k sensors with the most readings."""
    return ts.top_sensors(decoded_readings(spark, tables_dir), k)


# --- features and models ----------------------------------------------------

TRAIN_END = "2025-03-24 00:00:00"


def reading_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features per reading: previous value, mean of previous three, hour."""
    usable = (F.col("id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("value").isNotNull()
              & ~pl.non_finite(F.col("value")))
    base = _stored_projection(spark, tables_dir, ["id", "sensor_type", "timestamp", "value"], usable, "features-input")
    return fe.reading_features(base, unique=True)


def _materialised_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Fitting reads the features more than once; materialise them in the
    # shared checkpoint folder so the log is decoded only once.
    return materialize(reading_features(spark, tables_dir), "features")


def standardize_features(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """z-scores of the numeric features with training-period mean and sd."""
    return fe.standardize(_materialised_features(spark, tables_dir), train_end)


def normalize_features(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Numeric features scaled to the training-period range."""
    return fe.normalize(_materialised_features(spark, tables_dir), train_end)


def one_hot_family(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Family indicators over the training-period families plus an unseen slot."""
    return fe.one_hot_family(_materialised_features(spark, tables_dir), train_end)


def build_feature_table(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END,
                        out_dir: str | None = None) -> DataFrame:
    """Write the model-ready feature table and return it as stored."""
    out_dir = out_dir or run_dir(spark, "feature-table")
    table = fe.feature_table(_materialised_features(spark, tables_dir), train_end)
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _trained(spark: SparkSession, tables_dir: str, train_end: str):
    work = run_dir(spark, "value-model")
    table = build_feature_table(spark, tables_dir, train_end, f"{work}/features")
    model = fe.LinearModel.fit(table.where(F.col("is_train")))
    model.save(spark, f"{work}/model")
    return table, fe.LinearModel.load(spark, f"{work}/model")


def train_value_model(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Fit the least-squares value model on the training rows, save it, and
    report its training size and error."""
    table, model = _trained(spark, tables_dir, train_end)
    return fe.training_error(table.where(F.col("is_train")), model)


def score_readings(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Predictions of the value model for the rows after the training period."""
    table, model = _trained(spark, tables_dir, train_end)
    return fe.score(table.where(~F.col("is_train")), model)


def evaluate_value_model(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Held-out error of the value model per family and overall."""
    table, model = _trained(spark, tables_dir, train_end)
    return fe.evaluate(fe.score(table.where(~F.col("is_train")), model), table)


def train_and_score(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Baseline: value against previous value, fitted on training rows, scored on all."""
    return fe.baseline_scores(_materialised_features(spark, tables_dir), train_end)


# --- requests ---------------------------------------------------------------

def validate_stat_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted request with parsed bounds and a rejection reason."""
    return rq.validate_requests(read_table(spark, tables_dir, "stat_requests"))


def serve_stat_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every valid request in one batch.  Invalid requests go to a
    quarantine table with their reason; the answers are written as a table
    and returned as stored."""
    out_dir = out_dir or run_dir(spark, "stat-answers")
    checked = rq.validate_requests(read_table(spark, tables_dir, "stat_requests"))
    checked = materialize(checked, "checked-requests")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    answers = rq.answer_requests(checked.where(F.col("valid")), decoded_readings(spark, tables_dir))
    answers.write.mode("overwrite").parquet(f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def revised_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests whose answer lacked readings that arrived later, with the
    answer given then and the answer now."""
    checked = materialize(rq.validate_with_arrival(read_table(spark, tables_dir, "stat_requests")), "checked-requests")
    return rq.revised_answers(checked.where(F.col("valid")), decoded_readings(spark, tables_dir))


# --- publishing and export --------------------------------------------------

def publish_readings(spark: SparkSession, tables_dir: str, topic: str = "sensor_readings",
                     out_dir: str | None = None) -> DataFrame:
    """Encode decoded readings with an id as keyed records of a readings
    topic, write them as an envelope-shaped log and return them as stored."""
    out_dir = out_dir or run_dir(spark, "published-readings")
    decoded = decoded_readings(spark, tables_dir).where(F.col("id").isNotNull())
    records = decoded.select(
        F.col("id").cast("binary").alias("key"),
        pl.encode_reading(F.col("id"), F.col("name"), F.col("value"), F.col("sensor_type")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    lg.write_log(records, out_dir)
    return lg.read_log(spark, out_dir).select("key", "value", "topic")


def publish_announcements(spark: SparkSession, tables_dir: str, topic: str = "sensor_announcements",
                          out_dir: str | None = None) -> DataFrame:
    """One start-up announcement per cleaned catalog row as keyed records."""
    out_dir = out_dir or run_dir(spark, "published-announcements")
    catalog = cleaned_catalog(spark, tables_dir)
    records = catalog.select(
        F.col("id").cast("binary").alias("key"),
        pl.encode_announcement(F.col("id"), F.col("name")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    lg.write_log(records, out_dir)
    return lg.read_log(spark, out_dir).select("key", "value", "topic")


def merge_feeds(spark: SparkSession, tables_dir: str,
                topics: tuple[str, ...] = ("sensor_readings", "lab_readings")) -> DataFrame:
    """One log from the feeds of several topics, every record kept."""
    log = reading_log(spark, tables_dir)
    return lg.merge_feeds(*[log.where(F.col("topic") == t) for t in topics])


def export_stats_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Family statistics written as JSON lines, nulls kept; returned as
    (sensor_type, json) read back from the files."""
    out_dir = out_dir or run_dir(spark, "stats-json")
    stats = all_family_stats(spark, tables_dir)
    stats.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)
    lines = spark.read.text(out_dir)
    return lines.select(F.get_json_object("value", "$.sensor_type").alias("sensor_type"), F.col("value").alias("json"))


# --- stored readings and streams --------------------------------------------

def _log_stream(spark: SparkSession, tables_dir: str, name: str = "reading_log"):
    """A stored log as a stream, whether the table is one file or a folder of files."""
    path = table_path(tables_dir, name)
    stored, fs = snapshots.file_system(spark, path)
    if fs.getFileStatus(stored).isDirectory():
        return lg.read_log_stream(spark, path)
    return lg.read_log_stream(spark, tables_dir, file_name=f"{name}.parquet")


def ingest_reading_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the readings log into the date-partitioned readings table and
    return the table."""
    work = work or run_dir(spark, "ingest")
    ing.ingest_readings(_log_stream(spark, tables_dir), f"{work}/readings", f"{work}/checkpoint")
    return rt.read_readings(spark, f"{work}/readings")


def stream_ingest_stats(spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0],
                        end: str = WHOLE_LOG[1]) -> DataFrame:
    """Ingest the log (twice: the second drain finds nothing new), then
    family statistics from the stored table."""
    work = run_dir(spark, "ingest-stats")
    for _ in range(2):
        ing.ingest_readings(_log_stream(spark, tables_dir), f"{work}/readings", f"{work}/checkpoint")
    stored = rt.read_readings(spark, f"{work}/readings")
    return st.reading_stats(stored, "family", None, start, end, dedupe=False)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Split the log into usable readings (the readings table) and a
    quarantine of unusable records with one reason each; return the
    quarantine as stored."""
    work = work or run_dir(spark, "quarantine")
    classified = materialize(rd.classify_readings(reading_log(spark, tables_dir)), "classified")
    rt.append_new(ql.usable(classified), f"{work}/readings")
    bad = ql.quarantine(classified).withColumn("day", utc_date(F.col("timestamp")))
    rt.append_unique(bad, f"{work}/quarantine", ["topic", "log_partition", "log_offset"], "day", dedupe=False)
    return ing.read_quarantine(spark, f"{work}/quarantine")


def stream_quarantine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed split into readings and quarantine with one checkpoint."""
    work = run_dir(spark, "stream-quarantine")
    ing.ingest_with_quarantine(_log_stream(spark, tables_dir), f"{work}/readings", f"{work}/quarantine",
                               f"{work}/checkpoint")
    return ing.read_quarantine(spark, f"{work}/quarantine")


def stream_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log stream with each log position passed on once."""
    work = run_dir(spark, "stream-dedupe")
    sf.dedupe_stream(_log_stream(spark, tables_dir), f"{work}/log", f"{work}/checkpoint")
    return spark.read.schema(ENVELOPE).parquet(f"{work}/log")


def live_family_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family statistics over everything streamed so far."""
    work = run_dir(spark, "live-stats")
    sf.live_family_stats(_log_stream(spark, tables_dir), f"{work}/stats", f"{work}/checkpoint")
    return snapshots.read_latest(spark, f"{work}/stats")


def stream_sensor_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry maintained from the announcements stream."""
    work = run_dir(spark, "stream-registry")
    sf.registry_stream(_log_stream(spark, tables_dir, "announcement_log"), f"{work}/registry", f"{work}/checkpoint")
    return snapshots.read_latest(spark, f"{work}/registry").select("id", "name")


def stream_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily per-sensor rollup kept from the readings stream."""
    work = run_dir(spark, "stream-rollup")
    sf.rollup_stream(_log_stream(spark, tables_dir), f"{work}/rollup", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/rollup").select(*ro.COLUMNS)


def stream_labelled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings labelled from the registry table."""
    work = run_dir(spark, "stream-labelled")
    registry = sensor_registry(spark, tables_dir)
    registry.write.mode("overwrite").parquet(f"{work}/registry")
    sf.labelled_stream(_log_stream(spark, tables_dir), spark.read.parquet(f"{work}/registry"), f"{work}/labelled",
                       f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/labelled").select(
        "topic", "log_partition", "log_offset", "timestamp", "id", "label", "sensor_type", "value")


def stream_unannounced_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings of sensors that had not announced themselves by an
    hour after the reading."""
    work = run_dir(spark, "unannounced")
    sf.unannounced_stream(_log_stream(spark, tables_dir), _log_stream(spark, tables_dir, "announcement_log"),
                          f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def windowed_sensor_stats_stream(spark: SparkSession, tables_dir: str, window_minutes: int = 10,
                                 delay: str = "10 minutes") -> DataFrame:
    """Per-sensor statistics in ten-minute event-time windows, emitted when
    the watermark passes."""
    work = run_dir(spark, "windowed-stats")
    sf.windowed_sensor_stats(_log_stream(spark, tables_dir), f"{work}/windows", f"{work}/checkpoint",
                             window_minutes, delay)
    return spark.read.parquet(f"{work}/windows")


def archive_readings(spark: SparkSession, tables_dir: str, url: str | None = None,
                     table: str = "reading_archive", properties: dict | None = None) -> DataFrame:
    """Stream decoded readings into a relational archive table and return
    the archive as read back, one row per log position.  Without a URL an
    embedded in-memory database private to this process is used."""
    work = run_dir(spark, "archive")
    if url is None:
        url = f"jdbc:derby:memory:{work.rsplit('/', 1)[-1].replace('-', '_')};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ar.archive_stream(_log_stream(spark, tables_dir), url, table, f"{work}/checkpoint", properties)
    return ar.read_archive(spark, url, table, properties)


def rebuild_reading_days(spark: SparkSession, tables_dir: str, table: str, days: list) -> DataFrame:
    """Rebuild the given dates of a readings table from the log, replacing
    only those date partitions; return the table."""
    lo = min(days)
    hi = max(days)
    log = decoded_readings(spark, tables_dir).where(
        (F.col("timestamp") >= ts_literal(f"{lo} 00:00:00"))
        & (F.col("timestamp") < ts_literal(f"{hi} 00:00:00") + F.expr("INTERVAL 1 DAY"))
    )
    rt.replace_dates(log.where(F.col("reading_date").isin(days)), table, days)
    return rt.read_readings(spark, table)


def repair_readings_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Compare the stored readings table with the log, rebuild the dates that
    disagree and return what was wrong with each."""
    log = distinct_readings(spark, tables_dir)
    found = materialize(ql.audit_dates(rt.read_readings(spark, table), log), "audit")
    dates = [r.reading_date for r in found.select("reading_date").collect()]  # a row per date
    if dates:
        rt.replace_dates(log.where(F.col("reading_date").isin(dates)), table, dates)
    return found


def stats_from_rollups(spark: SparkSession, tables_dir: str, start: str = REPORT_WEEK[0],
                       end: str = REPORT_WEEK[1], rollup_dir: str | None = None) -> DataFrame:
    """Day-aligned family statistics from a stored daily rollup.  Without a
    rollup folder, the rollup of the whole log is built and stored first."""
    if rollup_dir is None:
        rollup_dir = run_dir(spark, "rollup")
        ro.bucket_date(ro.daily_rollup(decoded_readings(spark, tables_dir))).write.partitionBy(
            "bucket_date").parquet(rollup_dir)
    return ro.stats_from_rollups(spark.read.parquet(rollup_dir), start, end)


def stream_score_readings(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Train the value model on the stored history, then score the readings
    log as a stream with each sensor's last readings kept in a table."""
    work = run_dir(spark, "stream-score")
    features = _materialised_features(spark, tables_dir)
    spec = fe.FeatureSpec.fit(features, train_end)
    table = fe.feature_table(features, train_end, spec)
    model = fe.LinearModel.fit(table.where(F.col("is_train")))
    sc.score_stream(_log_stream(spark, tables_dir), spec, model, work, f"{work}/checkpoint")
    return sc.read_scores(spark, work)


def weekly_sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean of each sensor against the week before."""
    return ts.weekly_sensor_drift(decoded_readings(spark, tables_dir))


def request_load_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests received, accepted and rejected per hour and scope."""
    return rq.request_load(rq.validate_with_arrival(read_table(spark, tables_dir, "stat_requests")))


def family_drilldown(spark: SparkSession, tables_dir: str, start: str = "2025-03-17 12:00:00", end: str = "2025-03-18 12:00:00",
                     table: str | None = None) -> DataFrame:
    """Family statistics with a breakdown by sensor, from the stored readings
    table.  Without one, the log is ingested first."""
    stored = rt.read_readings(spark, table) if table else ingest_reading_log(spark, tables_dir)
    stats = reg.with_labels(st.family_drilldown(stored, start, end), sensor_registry(spark, tables_dir))
    return stats.select("level", "sensor_type", "id", "label", *STATS_COLUMNS)


def quantiles_from_rollups(spark: SparkSession, tables_dir: str, start: str = REPORT_WEEK[0], end: str = REPORT_WEEK[1],
                           probabilities: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95), sketches: str | None = None) -> DataFrame:
    """Quantiles of each family's values over a range of days, from stored daily
    sketches.  Without a table of them, that of the whole log is stored first."""
    if sketches is None:
        sketches = run_dir(spark, "daily-sketches")
        ro.bucket_date(ro.daily_sketches(decoded_readings(spark, tables_dir))).write.partitionBy("bucket_date").parquet(sketches)
    return ro.quantiles_from_sketches(spark.read.parquet(sketches), start, end, probabilities)


def sensor_downtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per configured sensor and day in which a reading was overdue."""
    base = _stored_projection(spark, tables_dir, ["id", *ORDER], F.col("id").isNotNull(), "downtime-input")
    return act.downtime_by_day(cleaned_catalog(spark, tables_dir), base, unique=True)


def readings_with_name_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the name that its sensor bore at the time."""
    base = _stored_projection(spark, tables_dir, ["timestamp", "id", "sensor_type", "value"], F.lit(True), "named-input")
    named = reg.with_names_at_time(base, announcements(spark, tables_dir))
    return named.select("topic", "log_partition", "log_offset", "timestamp", "id", "label", "announced_at", "sensor_type", "value")


def publish_to_sensor_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each reading to its sensor's readings topic and each sensor's
    announcement to its announcements topic, in one write.  Readings without a topic
    are set aside in a table; the published ones are returned as stored, with the
    position that they were read from."""
    out_dir = out_dir or run_dir(spark, "sensor-topics")
    catalog = cleaned_catalog(spark, tables_dir)
    readings = distinct_readings(spark, tables_dir).where(F.col("id").isNotNull())
    routed = materialize(routing.route_readings(readings, catalog), "routed")
    routed.where(F.col("target").isNull()).drop("target").write.parquet(f"{out_dir}/unrouted")
    lg.write_log(routing.reading_records(routed).unionByName(routing.announcement_records(catalog)), f"{out_dir}/log")
    return routing.published_readings(spark.read.parquet(f"{out_dir}/log"))


def daily_model_backtest(spark: SparkSession, tables_dir: str, first_day: str = "2025-03-11 00:00:00") -> DataFrame:
    """Error of the value model on each day when it is refitted daily."""
    return bt.backtest(reading_features(spark, tables_dir), first_day)
