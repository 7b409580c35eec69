"""Entry points: one function per published job, each taking ``(spark, source_dir)``.

``source_dir`` holds the market tables as ``<table>.parquet``.  Jobs that
write results take ``output_root``; by default they write under the shared
folder named by ``spark.checkpoint.dir``, so every executor sees the output
and a rerun replaces the previous committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import clean_category, month_start
from simtally.operators.enrich import KEY, clean_master, country_dimension
from simtally.operators.matrix import USA_MATRIX_COUNTRIES, tell_apart
from simtally.operators.select import DATE_CANDIDATES, ID_CANDIDATES, resolve_column
from simtally.plans import history as hist
from simtally.plans import main_market as mm
from simtally.plans import partner as pt
from simtally.plans import quality as qa
from simtally.plans.country_workbooks import export_workbooks
from simtally.plans.period import ReportPeriod, period_frame, report_anchor
from simtally.plans.report import activation_report as _activation_report
from simtally.plans.report import export_view, main_market_tables, partner_market_tables, write_report
from simtally.plans.sims import stock_by_country, stock_tables, suggest_ids
from simtally.session import new_run_folder, reliable_checkpoint, shared_folder, shuffle_partitions
from simtally.streaming import table_stream
from simtally.streaming.daily_counts import current_daily_counts, run_daily_counts
from simtally.streaming.feed_ingest import read_sink, run_feed_ingest
from simtally.streaming.mtd_counts import current_country_counts, run_mtd_country_counts
from simtally.streaming.sim_state import current_sim_states, run_sim_state
from simtally.sources.bundle import POINTER, read_bundle, write_bundle, write_text_file
from simtally.sources.sim_store import open_store, write_store
from simtally.sources.parquet import MARKETS, market_tables, read_table

PARTNERS = ("usa", "tha")


def _out(spark: SparkSession, output_root: str | None, job: str) -> str:
    return (output_root or f"{shared_folder(spark)}/simtally").rstrip("/") + f"/{job}"


def _main(spark: SparkSession, source_dir: str, days_only: bool = False, null_ids_kept: bool = False) -> mm.MainMarket:
    return mm.MainMarket.from_tables(*market_tables(spark, source_dir, "eu"), days_only=days_only,
                                     null_ids_kept=null_ids_kept)


def _period(spark: SparkSession, source_dir: str) -> ReportPeriod:
    return report_anchor(mm.clean_main_feed(read_table(spark, source_dir, "eu_feed")))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- cleaning and period -------------------------------------------------

def clean_eu_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every main-feed row with raw cells, cleaned id and parsed date."""
    return mm.clean_main_feed(read_table(spark, source_dir, "eu_feed"))


def clean_eu_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every main-master row with cleaned id, stored country, normalised group and segment flag."""
    return clean_master(read_table(spark, source_dir, "eu_sim_master"))


def report_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor, cutoff day, prior-year window and period labels."""
    return period_frame(spark, _period(spark, source_dir))


def feed_header_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id column of each feed and the main feed's date column, found by fuzzy header match."""
    out = []
    for market in ("eu", "usa", "tha"):
        name = MARKETS[market].feed
        cols = read_table(spark, source_dir, name).columns
        id_col = resolve_column(cols, ID_CANDIDATES)
        date_col = resolve_column(cols, DATE_CANDIDATES) if MARKETS[market].main else None
        out.append((name, id_col, date_col))
    return spark.createDataFrame(out, "table_name string, id_column string, date_column string")


# ---- main market ---------------------------------------------------------

def main_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main feed rows with master country, outside the segment."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return mm.main_detail(*mm.feed_only(mm.clean_main_feed(feed), clean_master(master), null_ids_kept=True))


def segment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main feed rows whose master group is the segment."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return mm.segment_detail(*mm.feed_only(mm.clean_main_feed(feed), clean_master(master)))


def prior_period_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior-year days of the main history, read through a pushed-down range filter."""
    return mm.prior_period_scan(read_table(spark, source_dir, "eu_activations"), _period(spark, source_dir))


def country_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country comparison, segment excluded."""
    return _main(spark, source_dir).country_yoy("outside")


def segment_country_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country comparison of the segment alone."""
    return _main(spark, source_dir).country_yoy("inside")


def daily_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-of-month comparison, segment excluded."""
    return _main(spark, source_dir, days_only=True, null_ids_kept=True).daily_yoy("outside")


def segment_daily_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-of-month comparison of the segment alone."""
    return _main(spark, source_dir, days_only=True).daily_yoy("inside")


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows per valid date, with a grand total."""
    return mm.daily_summary(mm.clean_main_feed(read_table(spark, source_dir, "eu_feed")))


def segment_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment detail rows per valid date, with a grand total."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return mm.segment_daily_summary(*mm.feed_only(mm.clean_main_feed(feed), clean_master(master), dated_only=True))


def eu_country_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main detail rows per date and stored country, long form."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return mm.country_day_counts(mm.clean_main_feed(feed), clean_master(master))


def segment_country_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment detail rows per date and stored country, long form."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return mm.country_day_counts(mm.clean_main_feed(feed), clean_master(master), "inside")


def daily_summary_export(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The daily summary as displayed (dd-MM-yyyy, 'Grand Total'), also written as one CSV file."""
    summary = mm.daily_summary(mm.clean_main_feed(read_table(spark, source_dir, "eu_feed")))
    view, _, order = export_view("daily_summary", summary, None)
    numbered = view.withColumn("position", F.row_number().over(_window(order)).cast("int"))
    root = _out(spark, output_root, "daily_summary_export")
    write_bundle(
        spark, {"daily_summary": numbered.select("Date", "Count", "position")}, root, "latest",
        export=lambda _, lines: (lines.orderBy("position").drop("position"), True, None),
    )
    return read_bundle(spark, root, "latest", ["daily_summary"])["daily_summary"]


def _window(order):
    from pyspark.sql import Window

    return Window.orderBy(*order)


# ---- partner markets -----------------------------------------------------

def _dimension(spark: SparkSession, source_dir: str, market: str) -> DataFrame:
    return country_dimension(read_table(spark, source_dir, MARKETS[market].master)).select(KEY, "seq", "country")


def usa_country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA lookup: one country per cleaned id, the latest master row winning."""
    return _dimension(spark, source_dir, "usa")


def tha_country_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """THA lookup: one country per cleaned id, the latest master row winning."""
    return _dimension(spark, source_dir, "tha")


def _detail(spark: SparkSession, source_dir: str, market: str) -> DataFrame:
    return pt.partner_detail(*market_tables(spark, source_dir, market))


def _counts(spark: SparkSession, source_dir: str, market: str) -> DataFrame:
    return pt.partner_counts(*market_tables(spark, source_dir, market))


def usa_partner_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA feed ids with every activation date and the resolved country."""
    return _detail(spark, source_dir, "usa")


def tha_partner_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """THA feed ids with every activation date and the resolved country."""
    return _detail(spark, source_dir, "tha")


def usa_country_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA date-by-country matrix over the fixed country list."""
    return pt.fixed_matrix(_counts(spark, source_dir, "usa"), USA_MATRIX_COUNTRIES)


def tha_country_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """THA date-by-country matrix over every observed country.

    Countries that differ only in case stay separate columns.  Later ones get a
    number, as in ``MYANMAR, Myanmar_2``, because tables can't be stored without.
    """
    matrix = pt.dynamic_matrix(_counts(spark, source_dir, "tha"))
    day, *countries, total, is_total = matrix.columns
    return matrix.toDF(day, *tell_apart(countries, [day, total, is_total]), total, is_total)


def tha_matrix_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country columns of the THA matrix with their positions."""
    return pt.dynamic_matrix_columns(_counts(spark, source_dir, "tha"))


def tha_country_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """THA matrix cells in long form."""
    return pt.matrix_long(_counts(spark, source_dir, "tha"))


def usa_country_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA matrix cells in long form, every country included."""
    return pt.matrix_long(_counts(spark, source_dir, "usa"))


def usa_unlisted_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA detail rows per country missing from the fixed matrix list."""
    return pt.unlisted_countries(_counts(spark, source_dir, "usa"), USA_MATRIX_COUNTRIES)


def partner_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner feed rows by match kind, with history hits and unknown countries."""
    return _union([pt.match_audit(m, *market_tables(spark, source_dir, m)) for m in PARTNERS])


def usa_history_country_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """USA history activations by resolved country, month to date against last year."""
    _, master, history = market_tables(spark, source_dir, "usa")
    return pt.history_country_yoy(master, history, _period(spark, source_dir))


def tha_history_country_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """THA history activations by resolved country, month to date against last year."""
    _, master, history = market_tables(spark, source_dir, "tha")
    return pt.history_country_yoy(master, history, _period(spark, source_dir))


# ---- whole-history jobs --------------------------------------------------

def _histories(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {m: read_table(spark, source_dir, MARKETS[m].history) for m in MARKETS}


def monthly_activation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activations per market and month against the same month a year earlier."""
    return hist.monthly_trend(_histories(spark, source_dir))


def eu_country_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main history activations per month and master country, segment excluded."""
    _, master, history = market_tables(spark, source_dir, "eu")
    return hist.country_monthly(master, history)


def approx_distinct_sims_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """As eu_country_monthly, with the number of distinct SIMs per group."""
    _, master, history = market_tables(spark, source_dir, "eu")
    return hist.distinct_sims_by_country_month(master, history)


def feed_history_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed ids against history ids per day of the report month."""
    feed = read_table(spark, source_dir, "eu_feed")
    return hist.feed_history_reconciliation(feed, read_table(spark, source_dir, "eu_activations"),
                                            _period(spark, source_dir))


def activation_history_store(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Each activation of all markets once, stored by market and month; a later run replaces the table."""
    table = hist.clean_activations(_histories(spark, source_dir)).withColumn("month", month_start("activation_date"))
    root = _out(spark, output_root, "activation_history_store")
    # Rebalancing gives each market and month few files, and a large one several.
    write_bundle(spark, {"activations": table.hint("rebalance", "market", "month")}, root, "latest",
                 partitions={"activations": ["market", "month"]})
    stored = read_bundle(spark, root, "latest", ["activations"])["activations"]
    return stored.select("market", KEY, "activation_date", "first_loaded_at", "copies")


def country_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activations by month, market and country against a year earlier, with subtotals."""
    markets = {m: (*market_tables(spark, source_dir, m)[1:], spec.main) for m, spec in MARKETS.items()}
    return hist.country_dashboard(markets)


def sim_stock_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """SIMs per market and country, and how many were ever activated, from tables stored by SIM id."""
    root = _out(spark, output_root, "sim_stock")
    tables = {}
    for market, spec in MARKETS.items():
        tables |= stock_tables(market, *market_tables(spark, source_dir, market)[1:], spec.main)
    write_store(spark, tables, root, shuffle_partitions(spark))
    store = open_store(spark, root)
    return _union([stock_by_country(m, store[f"{m}_master"], store[f"{m}_history"], spec.main) for m, spec in MARKETS.items()])


# ---- data quality --------------------------------------------------------

def feed_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One validation row per feed."""
    period = _period(spark, source_dir)
    parts = []
    for market, m in MARKETS.items():
        feed, master, history = market_tables(spark, source_dir, market)
        parts.append(qa.feed_validation(m.feed, feed, master, history, period, main=m.main))
    return _union(parts)


def eu_feed_quarantine(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Main feed rows with their first quarantine reason; accepted and quarantined rows are written apart."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    classified = qa.classify_main_feed(feed, master).persist()
    root = _out(spark, output_root, "eu_feed_quarantine")
    try:
        write_bundle(spark, qa.quarantine_tables(classified), root, "latest")
    finally:
        classified.unpersist()
    written = read_bundle(spark, root, "latest", ["accepted", "quarantined"])
    accepted = written["accepted"].withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(written["quarantined"])


def feed_master_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main feed ids matching several master rows."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    return qa.feed_master_fanout(feed, master)


def master_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ids held by several rows of any master."""
    return _union([qa.master_duplicate_keys(m, read_table(spark, source_dir, MARKETS[m].master)) for m in MARKETS])


def history_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows stored more than once, per market."""
    return _union([qa.history_repeated_rows(m, h) for m, h in _histories(spark, source_dir).items()])


def reactivated_sims(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIMs with several distinct activation times, per market."""
    return _union([qa.reactivated_sims(m, h) for m, h in _histories(spark, source_dir).items()])


def history_orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows per market and month, and how many name no master SIM."""
    parts = []
    for m, spec in MARKETS.items():
        _, master, history = market_tables(spark, source_dir, m)
        parts.append(qa.history_orphans(m, master, history, fallback=not spec.main))
    return _union(parts)


def late_loads_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-loaded history rows per market and activation month."""
    return _union([qa.late_loads(m, h) for m, h in _histories(spark, source_dir).items()])


def load_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile load delay per market."""
    return _union([qa.load_delay_quantiles(m, h) for m, h in _histories(spark, source_dir).items()])


def test_sim_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's main history held by the busiest SIM id."""
    return qa.busiest_sim_share(read_table(spark, source_dir, "eu_activations"))


def unmatched_sim_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master ids one typing error away from feed ids that no master knows."""
    parts = []
    for market, spec in MARKETS.items():
        feed, master, _ = market_tables(spark, source_dir, market)
        parts.append(suggest_ids(market, pt.clean_partner_feed(feed), master, fallback=not spec.main))
    return _union(parts)


# ---- reports -------------------------------------------------------------

def activation_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole monthly report for all three markets, written as one committed bundle."""
    markets = {m: market_tables(spark, source_dir, m) for m in MARKETS}
    return _activation_report(spark, markets, _out(spark, output_root, "activation_report"))


def main_market_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The six main-market tables, written as one committed bundle."""
    main = mm.MainMarket.from_tables(*market_tables(spark, source_dir, "eu"), held=True)
    try:
        tables = main_market_tables(main)
        return write_report(spark, tables, _out(spark, output_root, "main_market_report"), main.period.stamp, main.period)
    finally:
        main.unpersist()


def _partner_report(spark: SparkSession, source_dir: str, market: str, output_root: str | None) -> DataFrame:
    categories = USA_MATRIX_COUNTRIES if market == "usa" else None
    tables, detail = partner_market_tables(market, *market_tables(spark, source_dir, market), categories=categories)
    try:
        written = write_report(spark, tables, _out(spark, output_root, f"{market}_market_report"), "latest", None)
        return written.select("table_name", "row_count")
    finally:
        detail.unpersist()


def usa_market_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """USA detail and fixed-list matrix, written together."""
    return _partner_report(spark, source_dir, "usa", output_root)


def tha_market_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """THA detail and all-countries matrix, written together."""
    return _partner_report(spark, source_dir, "tha", output_root)


def country_workbook_export(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The month-to-date activations as one workbook per market and country; a later export replaces all of them."""
    feed, master, _ = market_tables(spark, source_dir, "eu")
    counts = {"eu": mm.detail_counts(*mm.feed_only(mm.clean_main_feed(feed), clean_master(master), null_ids_kept=True))}
    counts |= {m: _counts(spark, source_dir, m) for m in PARTNERS}
    rows = _union([df.withColumn("country", clean_category("country")).withColumn("market", F.lit(m)) for m, df in counts.items()])
    root = _out(spark, output_root, "country_workbooks")
    folder = new_run_folder(spark, "runs", root)
    listing = reliable_checkpoint(export_workbooks(spark, rows, folder))
    # Readers find the current export by this name alone.
    write_text_file(spark, f"{root}/{POINTER}", folder)
    return listing


# ---- streaming -----------------------------------------------------------
# A folder given as output_root keeps the stream's progress: a later call takes only what is new.

def activation_stream_daily_counts(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the three histories and return the current per-market daily counts."""
    run = output_root or new_run_folder(spark, "activation_stream_daily_counts")
    streams = {m: table_stream(spark, source_dir, MARKETS[m].history) for m in MARKETS}
    run_daily_counts(streams, f"{run}/checkpoint", f"{run}/output").awaitTermination()
    return current_daily_counts(spark, f"{run}/output")


def sim_state_stream(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the three histories and return the current activation state of every SIM."""
    run = output_root or new_run_folder(spark, "sim_state_stream")
    streams = {m: table_stream(spark, source_dir, MARKETS[m].history) for m in MARKETS}
    run_sim_state(streams, f"{run}/checkpoint", f"{run}/output").awaitTermination()
    return current_sim_states(spark, f"{run}/output")


def feed_stream_ingest(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the main feed into accepted and quarantine tables; returns the accepted rows."""
    run = output_root or new_run_folder(spark, "feed_stream_ingest")
    stream = table_stream(spark, source_dir, MARKETS['eu'].feed)
    for q in run_feed_ingest(stream, f"{run}/checkpoint", f"{run}/accepted", f"{run}/quarantine"):
        q.awaitTermination()
    return read_sink(spark, f"{run}/accepted")


def mtd_country_counts_stream(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the main history and return month-to-date counts per master country, segment excluded."""
    period = _period(spark, source_dir)
    # The window moves with the report date, so each date keeps progress of its own.
    run = f"{output_root or new_run_folder(spark, 'mtd_country_counts_stream')}/{period.anchor:%d.%m.%Y}"
    master = clean_master(read_table(spark, source_dir, MARKETS["eu"].master))
    stream = table_stream(spark, source_dir, MARKETS['eu'].history)
    query, mc = run_mtd_country_counts(stream, master, period, f"{run}/checkpoint", f"{run}/output")
    try:
        query.awaitTermination()
    finally:
        mc.unpersist()
    return current_country_counts(spark, f"{run}/output")
