"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every function here reads the landed tables it needs, applies the library's operators with
their default parameters and returns the result as a DataFrame. Jobs whose purpose
includes persisting a table, or that use one several times, also write it, under the session's output folder
(:func:`tickerframe.session.output_root`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.functions import joins
from tickerframe.operators import baselines, cleaning, events, indicators, linear, macro, prices, samples
from tickerframe.operators import text as text_ops
from tickerframe.sources import macro as macro_sources
from tickerframe.sources import snapshots, universe, wide
from tickerframe.sources import payloads as payload_sources
from tickerframe.sources import quotes as quote_sources
from tickerframe.tables import read_table
from tickerframe.session import checkpointed, source_output, written


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.land_price_bars(
        read_table(spark, tables_dir, "quotes"), read_table(spark, tables_dir, "payloads")
    )


# ---- price sources -------------------------------------------------------------------


def bars_from_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_sources.bars_from_quotes(read_table(spark, tables_dir, "quotes"))


def bars_from_fmp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_sources.bars_from_fmp(read_table(spark, tables_dir, "payloads"))


def bars_from_av(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_sources.bars_from_av(read_table(spark, tables_dir, "payloads"))


def land_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one price table, written partitioned by symbol (a rerun overwrites it identically)."""
    path = source_output(spark, "price_bars", tables_dir)
    bars = _bars(spark, tables_dir)
    bars.repartition("symbol").write.mode("overwrite").partitionBy("symbol").parquet(path)
    return spark.read.schema(bars.schema).parquet(path).select(*bars.columns)


def prices_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide.prices_wide(read_table(spark, tables_dir, "wide_bars"))


def reconcile_price_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the providers' closes differ; every mismatching day is written with both closes."""
    days = prices.price_differences(read_table(spark, tables_dir, "quotes"), read_table(spark, tables_dir, "payloads"))
    days = written(days, "price_differences")
    written(days.filter("mismatch").drop("mismatch"), "price_mismatches")
    return prices.reconcile_price_sources(days)


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.validate_bars(read_table(spark, tables_dir, "quotes"))


def bar_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows, written apart from the bars that break no rule."""
    bars = quote_sources.bars_from_quotes(read_table(spark, tables_dir, "quotes"))
    bad = prices.bar_anomalies(bars)
    root = source_output(spark, "bar_checks", tables_dir)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    clean = bars.join(bad.select("symbol", "date").distinct(), ["symbol", "date"], "left_anti")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.bar_revisions(read_table(spark, tables_dir, "quotes"))


# ---- indicators ----------------------------------------------------------------------


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.sma(_bars(spark, tables_dir))


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.gain_loss(_bars(spark, tables_dir))


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.ema(_bars(spark, tables_dir))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.rsi(_bars(spark, tables_dir))


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.macd(_bars(spark, tables_dir))


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.bollinger(_bars(spark, tables_dir))


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_gaps(_bars(spark, tables_dir))


def history_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.history_gate(_bars(spark, tables_dir))


# ---- macro ---------------------------------------------------------------------------


def macro_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro_sources.macro_scan(read_table(spark, tables_dir, "macro_obs"))


def macro_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro.macro_align(macro_scan(spark, tables_dir))


def macro_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro.macro_daily(macro_align(spark, tables_dir))


def macro_daily_causal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro.macro_daily_causal(macro_align(spark, tables_dir))


def join_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = _bars(spark, tables_dir).select("symbol", "date", "close")
    out = macro.join_macro(bars, macro_daily(spark, tables_dir))
    return out.select("symbol", "date", "close", *macro.MACRO_COLUMNS)


# ---- news and social text --------------------------------------------------------------


def news_from_finnhub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_sources.news_from_finnhub(read_table(spark, tables_dir, "payloads"))


def news_from_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_sources.news_from_articles(read_table(spark, tables_dir, "payloads"))


def _news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_ops.land_news_items(read_table(spark, tables_dir, "payloads"))


def land_news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items of the text window, written as the news items table."""
    path = source_output(spark, "news_items", tables_dir)
    _news(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def posts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_sources.posts_scan(read_table(spark, tables_dir, "payloads"))


def news_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The universe symbols that each article names, whichever symbol it was fetched for."""
    from tickerframe.operators import mentions

    columns = ["item_id", "symbol", "date", "headline", "summary"]
    news = news_from_finnhub(spark, tables_dir).select(columns).union(news_from_articles(spark, tables_dir).select(columns))
    return mentions.news_mentions(written(news, "news_copies"), _universe(spark, tables_dir))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_table(spark, tables_dir, "payloads")
    return text_ops.land_social_posts(
        payload_sources.posts_scan(payloads),
        read_table(spark, tables_dir, "lexicon"),
        as_of=text_ops.latest_fetch(payloads),
    )


def land_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant recent posts with sentiment, written as the posts table."""
    path = source_output(spark, "social_posts", tables_dir)
    _posts(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_ops.news_clean_text(_news(spark, tables_dir))


def event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_ops.event_flags(_news(spark, tables_dir))


def text_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon = read_table(spark, tables_dir, "lexicon")
    news = text_ops.news_clean_text(_news(spark, tables_dir)).select(
        F.lit("news").alias("kind"), "symbol", "item_id", F.col("clean").alias("text")
    )
    posts = posts_scan(spark, tables_dir).select(
        F.lit("post").alias("kind"), "symbol", F.col("post_id").alias("item_id"), "text"
    )
    ids = ["kind", "symbol", "item_id"]
    return text_ops.score_texts(news.unionByName(posts), lexicon, ids).select(*ids, "score")


def news_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_ops.news_daily(_news(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


def posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_ops.posts_daily(_posts(spark, tables_dir))


def news_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.news_event_study(_bars(spark, tables_dir), news_daily(spark, tables_dir))


def join_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = _bars(spark, tables_dir).select("symbol", "date", "close")
    return text_ops.join_daily(bars, news_daily(spark, tables_dir))


def join_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = _bars(spark, tables_dir).select("symbol", "date", "close")
    return text_ops.join_daily(bars, posts_daily(spark, tables_dir))


# ---- universe and freshness --------------------------------------------------------------


def _universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.ingest_universe(read_table(spark, tables_dir, "tickers"))


def ingest_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean universe; the table and the rejected lines are written under the output folder."""
    from tickerframe.session import new_run_dir

    tickers = read_table(spark, tables_dir, "tickers")
    out = new_run_dir(spark, "universe")
    universe.ingest_universe(tickers).write.mode("overwrite").parquet(f"{out}/universe")
    universe.universe_rejects(tickers).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/universe")


def listing_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines; ``symbol,name`` is exported as a headed CSV under the output folder."""
    from tickerframe.session import new_run_dir

    out = universe.listing_universe(read_table(spark, tables_dir, "listing_files"))
    universe.export_universe_csv(out.orderBy("file_id", "line"), new_run_dir(spark, "listing_csv"))
    return out


def universe_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and names of users' ticker files; the files without a symbol column are written apart."""
    from tickerframe.session import new_run_dir

    clean, unusable = universe.universe_from_files(read_table(spark, tables_dir, "universe_files"))
    unusable.write.parquet(new_run_dir(spark, "universe_files_without_symbols"))
    return clean


def safe_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every universe symbol with its exchange listings."""
    listings = universe.listing_universe(read_table(spark, tables_dir, "listing_files"))
    return joins.safe_left_join(_universe(spark, tables_dir), listings, "symbol")


def fresh_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.fresh_snapshots(read_table(spark, tables_dir, "payloads"))


def refresh_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.refresh_due(read_table(spark, tables_dir, "payloads"))


# ---- samples and the linear model ------------------------------------------------------


def _model_inputs(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None):
    """Filled rows of gated symbols, their scalers and scaled vectors."""
    rows = samples.model_rows(_bars(spark, tables_dir) if bars is None else bars)
    fit = samples.minmax_fit(rows)
    return rows, fit, samples.scaled_vectors(rows, fit)


def _stored_rows(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None):
    """Filled rows of gated symbols and their scalers, both computed once."""
    bars = written(_bars(spark, tables_dir), "price_bars_once") if bars is None else bars
    rows = written(samples.model_rows(bars), "model_rows")
    return rows, written(samples.minmax_fit(rows), "model_scalers")


def _stored_inputs(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None):
    """:func:`_model_inputs` for jobs that use them several times: rows, scalers and vectors are computed once."""
    rows, fit = _stored_rows(spark, tables_dir, bars)
    return rows, fit, written(samples.scaled_vectors(rows, fit), "model_vectors")


def minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.minmax_fit(samples.model_rows(_bars(spark, tables_dir)))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = samples.model_rows(_bars(spark, tables_dir))
    return samples.minmax_scale(rows, samples.minmax_fit(rows))


def lookback_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.lookback_samples(_model_inputs(spark, tables_dir)[2])


def chrono_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.chrono_split(_model_inputs(spark, tables_dir)[2])


def validate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.validate_samples(_universe(spark, tables_dir), _model_inputs(spark, tables_dir)[2])


def train_linear_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = _model_inputs(spark, tables_dir)[2]
    return linear.train_linear(vectors, samples.chrono_split(vectors))


def score_holdout_linear(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None) -> DataFrame:
    _, fit, vectors = _stored_inputs(spark, tables_dir, bars)
    models = linear.train_linear(vectors, samples.chrono_split(vectors))
    return linear.score_holdout(samples.holdout_samples(vectors), models, fit)


def forecast_linear_recursive(spark: SparkSession, tables_dir: str, bars: DataFrame | None = None) -> DataFrame:
    rows, fit, vectors = _stored_inputs(spark, tables_dir, bars)
    models = linear.train_linear(vectors, samples.chrono_split(vectors))
    return linear.forecast_recursive(vectors, rows, models, fit)


def nightly_forecast(spark: SparkSession, tables_dir: str, trained_until: str | None = None) -> DataFrame:
    """Stores models of the bars up to ``trained_until`` (30 days before the last), then forecasts from them."""
    from tickerframe.plans import nightly
    from tickerframe.session import new_run_dir

    bars, store = written(_bars(spark, tables_dir), "price_bars_once"), new_run_dir(spark, "nightly_models")
    until = F.lit(trained_until).cast("date") if trained_until else F.date_sub(bars.agg(F.max("date")).scalar(), 30)
    nightly.store_models(spark, bars.filter(F.col("date") <= until), store)
    return nightly.forecast_from_store(spark, bars, store)


def update_models(
    spark: SparkSession, tables_dir: str, trained_until: str | None = None, runs: int = 2
) -> DataFrame:
    """Stores models of the bars up to ``trained_until`` (30 days before the last) and brings them up to date.

    The later bars arrive in ``runs`` parts, in the order of their dates.
    """
    from tickerframe.operators import updates
    from tickerframe.session import new_run_dir
    from tickerframe.streaming.merge import latest_rows, merge_latest

    bars, store = written(_bars(spark, tables_dir), "price_bars_once"), new_run_dir(spark, "updated_models")
    last = bars.agg(F.max("date")).scalar()
    until = F.lit(trained_until).cast("date") if trained_until else F.date_sub(last, 30)
    key = (["symbol"], ["last_date", "samples"])
    merge_latest(spark, updates.first_models(bars.filter(F.col("date") <= until)), store, *key)
    for run in range(1, runs + 1):
        arrived = F.date_add(until, F.ceil(F.datediff(last, until) * run / runs).cast("int"))
        known = latest_rows(spark, store, *key)
        merge_latest(spark, written(updates.updated_models(known, bars.filter(F.col("date") <= arrived)), "model_updates"), store, *key)
    return updates.coefficients(latest_rows(spark, store, *key))


def forecast_own_model(spark: SparkSession, tables_dir: str, fit=None, predict=None) -> DataFrame:
    """Forecasts from a stored model of the caller's own (default: what followed the most similar windows).

    The models and the symbols whose model failed, with the error, are written.
    """
    from tickerframe.operators import own_model

    rows, scalers, vectors = _stored_inputs(spark, tables_dir)
    split = samples.chrono_split(vectors)
    models = written(own_model.train(vectors, split, fit or own_model.keep_windows), "own_models")
    paths = own_model.forecast(vectors, rows, scalers, models, predict or own_model.nearest_windows)
    paths = written(paths, "own_forecasts")
    written(paths.filter("error IS NOT NULL").select("symbol", "error"), "failed_models")
    return paths.filter("error IS NULL").drop("error")


# ---- simple members on the held-out bars -----------------------------------------------


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.naive_forecast_metrics(_bars(spark, tables_dir))


def direction_sign_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.direction_sign_rate(_bars(spark, tables_dir))


def member_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.member_metrics(_bars(spark, tables_dir))


def ensemble_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.ensemble_metrics(_bars(spark, tables_dir))


def ensemble_mean_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.ensemble_mean_std(_bars(spark, tables_dir)).drop("y")


def forecast_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.forecast_band(_bars(spark, tables_dir))


def weighted_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines.weighted_ensemble(_bars(spark, tables_dir))


# ---- incremental and streaming -----------------------------------------------------------


def upsert_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quote loads not yet merged into the stored bars table (idempotent)."""
    from tickerframe.streaming.upsert import apply_loads

    root = source_output(spark, "bars_upsert", tables_dir)
    return apply_loads(spark, read_table(spark, tables_dir, "quotes"), f"{root}/bars", f"{root}/loads")


def stream_bar_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.streaming import jobs as stream_jobs
    from tickerframe.tables import table_path

    root = source_output(spark, "stream_bars", tables_dir)
    schema = read_table(spark, tables_dir, "quotes").schema
    return stream_jobs.stream_bar_upsert(
        spark, table_path(tables_dir, "quotes"), schema, f"{root}/table", f"{root}/checkpoint"
    )


def stream_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.streaming import jobs as stream_jobs
    from tickerframe.tables import table_path

    root = source_output(spark, "stream_posts", tables_dir)
    schema = read_table(spark, tables_dir, "payloads").schema
    return stream_jobs.stream_post_counts(
        spark, table_path(tables_dir, "payloads"), schema, f"{root}/table", f"{root}/checkpoint"
    )


def stream_news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.streaming import jobs as stream_jobs
    from tickerframe.tables import table_path

    root = source_output(spark, "stream_news", tables_dir)
    schema = read_table(spark, tables_dir, "payloads").schema
    return stream_jobs.stream_news_items(
        spark, table_path(tables_dir, "payloads"), schema, f"{root}/table", f"{root}/checkpoint"
    )


# ---- approximate aggregates -------------------------------------------------------------


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import approx

    posts = payload_sources.posts_scan(read_table(spark, tables_dir, "payloads"), with_author=True)
    return approx.distinct_authors(posts)


def return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import approx

    return approx.return_quantiles(_bars(spark, tables_dir))


# ---- ranking and reports -----------------------------------------------------------------


def top_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ranking

    return ranking.top_returns(ranking.period_returns(_bars(spark, tables_dir)), _universe(spark, tables_dir))


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ranking

    return ranking.summary_table(top_returns(spark, tables_dir))


def detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ranking

    bars = written(_bars(spark, tables_dir), "price_bars_once")
    ranked = ranking.top_returns(ranking.period_returns(bars), _universe(spark, tables_dir))
    return ranking.detail_table(ranked, score_holdout_linear(spark, tables_dir, bars))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.plans import analysis

    bars = written(_bars(spark, tables_dir), "price_bars_once")
    split = samples.chrono_split(_model_inputs(spark, tables_dir, bars)[2])
    return analysis.run_summary(_universe(spark, tables_dir), bars, cleaning.history_gate(bars), split)


def price_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.plans import analysis

    bars = written(_bars(spark, tables_dir), "price_bars_once")
    return analysis.price_path(bars, forecast_linear_recursive(spark, tables_dir, bars))


# ---- feature table and the full analysis ----------------------------------------------------


def _text_days(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily news and social features, stored: planned together with the rest they make a very large plan."""
    return written(news_daily(spark, tables_dir), "news_days"), written(posts_daily(spark, tables_dir), "post_days")


def _feature_table(
    spark: SparkSession, tables_dir: str, causal: bool = False, bars: DataFrame | None = None,
    text_days: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    from tickerframe.plans import features

    return features.build_feature_table(
        _bars(spark, tables_dir) if bars is None else bars,
        *(text_days or (news_daily(spark, tables_dir), posts_daily(spark, tables_dir))),
        macro_daily_causal(spark, tables_dir) if causal else macro_daily(spark, tables_dir),
        causal=causal,
    )


def _known_features(
    spark: SparkSession, tables_dir: str, bars: DataFrame, text_days: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    from tickerframe.plans import features

    return features.known_features(
        bars, *(text_days or _text_days(spark, tables_dir)), macro_daily_causal(spark, tables_dir)
    )


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_table(spark, tables_dir)


def feature_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.plans import features

    return features.feature_select(_feature_table(spark, tables_dir))


def analyze_symbols(
    spark: SparkSession, tables_dir: str, mode: str = "single", bars: DataFrame | None = None
) -> DataFrame:
    from tickerframe.plans import analysis, features

    vectors = features.feature_vectors(_feature_table(spark, tables_dir, bars=bars))
    results = analysis.analyze_symbols(vectors, mode=mode)
    return analysis.with_names(results, _universe(spark, tables_dir))


def analyze_symbols_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyze_symbols(spark, tables_dir, mode="ensemble")


def screen_report(spark: SparkSession, tables_dir: str, mode: str = "single") -> DataFrame:
    """Universe and period to the ranked report tables of one run, published together.

    Tables: ``summary``, ``detail``, ``price_path``, ``training`` (losses by epoch), ``outcomes`` (how far
    each universe symbol came, and why) and ``totals`` of these. See :mod:`tickerframe.plans.reports`.
    """
    from tickerframe.operators import ranking
    from tickerframe.plans import analysis, reports
    from tickerframe.session import output_root

    universe_df = _universe(spark, tables_dir)
    bars = written(_bars(spark, tables_dir), "price_bars_once")
    analyzed = written(analyze_symbols(spark, tables_dir, mode=mode, bars=bars), "report_results")
    listed = analyzed.join(universe_df.select("symbol").distinct(), "symbol", "left_semi")
    results = listed.filter(F.col("return_pct").isNotNull())
    ranked = written(ranking.top_returns(results.select("symbol", "current_price", "return_pct"), universe_df), "report_ranked")
    metrics = results.select(
        "symbol", F.col("metrics.r2").alias("r2"), F.col("metrics.directional_accuracy").alias("directional_accuracy")
    )
    forecast = results.select(
        "symbol",
        F.inline(F.arrays_zip(F.col("forecast_dates").alias("date"), F.col("forecast_prices").alias("price"),
                              F.col("forecast_std").alias("std"))),
    )
    chosen = ranked.select("symbol")
    outcomes = analysis.run_outcomes(universe_df, bars, listed)
    tables = {
        "summary": ranking.summary_table(ranked),
        "detail": ranking.detail_table(ranked, metrics),
        "price_path": analysis.price_path(
            bars.join(chosen, "symbol", "left_semi"), forecast.join(chosen, "symbol", "left_semi")
        ),
        "training": listed.select("symbol", F.inline("history")),
        "outcomes": outcomes,
        "totals": outcomes.groupBy("stage").agg(F.count(F.lit(1)).alias("symbols")),
    }
    root, run_id = f"{output_root(spark)}/report", analysis.run_id_now()
    period = bars.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    reports.publish(tables, period, root, run_id)
    return reports.read_report(spark, root, "summary", run_id)


# ---- how good the forecasts are ----------------------------------------------------------------


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end forecasts made with only the data known then, beside the prices that came."""
    from tickerframe.plans import backtest

    return backtest.walk_forward(_known_features(spark, tables_dir, written(_bars(spark, tables_dir), "price_bars_once")))


def screen_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns of the symbols with the best forecasts; each month's picks are written."""
    from tickerframe.plans import backtest

    picks = written(backtest.monthly_picks(walk_forward_backtest(spark, tables_dir), _universe(spark, tables_dir)), "month_returns")
    written(picks.filter("picked").drop("picked"), "month_picks")
    return backtest.pick_returns(picks)


def leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test scores of the ensemble's members with and without future data in their preparation."""
    from tickerframe.plans import backtest, features

    bars, text_days = written(_bars(spark, tables_dir), "price_bars_once"), _text_days(spark, tables_dir)
    vectors = features.feature_vectors(_feature_table(spark, tables_dir, bars=bars, text_days=text_days))
    vectors = written(vectors, "audit_vectors")
    return backtest.leakage_audit(vectors, _known_features(spark, tables_dir, bars, text_days), samples.chrono_split(vectors))


def source_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each data source adds to the forecast; each symbol's errors are written."""
    from tickerframe.plans import backtest, features

    bars, text_days = written(_bars(spark, tables_dir), "price_bars_once"), _text_days(spark, tables_dir)
    split = samples.chrono_split(features.feature_vectors(_feature_table(spark, tables_dir, bars=bars, text_days=text_days)))
    errors = backtest.source_errors(_known_features(spark, tables_dir, bars, text_days), split)
    return backtest.source_ablation(written(errors, "source_errors"))


# ---- ensemble models -------------------------------------------------------------------------


def _ensemble(spark: SparkSession, tables_dir: str):
    from tickerframe.operators import ensemble

    rows, fit, vectors = _stored_inputs(spark, tables_dir)
    return ensemble.train_ensemble(vectors, samples.chrono_split(vectors)), rows, fit, vectors


def train_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ensemble(spark, tables_dir)[0]


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ensemble

    return ensemble.training_history(train_ensemble(spark, tables_dir))


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ensemble

    return ensemble.model_catalog(train_ensemble(spark, tables_dir))


def forecast_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tickerframe.operators import ensemble

    models, rows, fit, vectors = _ensemble(spark, tables_dir)
    return ensemble.forecast_ensemble(models, vectors, rows, fit)


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trained members and scalers, reload them and check they predict the same."""
    from tickerframe.operators import ensemble
    from tickerframe.session import new_run_dir

    models, rows, fit, vectors = _ensemble(spark, tables_dir)
    models = checkpointed(models)
    path = new_run_dir(spark, "model_store")
    ensemble.store_models(models, fit, path)
    reloaded, _ = ensemble.load_models(spark, path)
    latest = written(samples.latest_samples(vectors), "model_latest_samples")  # both sides predict from them
    return ensemble.round_trip_check(models, reloaded, latest)


def model_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members today's run reuses from the store of earlier runs, and which it trains.

    Missing members are trained and added to the store, so a second run trains nothing.
    """
    vectors = samples.scaled_vectors(*_stored_rows(spark, tables_dir))
    return train_missing(spark, vectors, source_output(spark, "model_reuse", tables_dir))


def train_missing(
    spark: SparkSession, vectors: DataFrame, store: str, lookback: int = cleaning.LOOKBACK, config: str | None = None
) -> DataFrame:
    """Decide for every symbol and member whether the store has a match; train and store the others.

    Symbols that lack the same members are trained together, each in one pass over its windows.
    """
    from tickerframe.functions.estimators import MEMBERS
    from tickerframe.operators import ensemble
    from tickerframe.streaming.merge import has_table, latest_rows, merge_latest

    config = config or ensemble.default_config()
    vectors = written(vectors, "model_reuse_vectors")  # read for the decision and for training
    split = samples.chrono_split(vectors, lookback=lookback)
    symbols = vectors.select("symbol", "features").distinct().join(split.select("symbol"), "symbol", "left_semi")
    requests = symbols.select(
        "symbol", F.explode(F.array(*[F.lit(m) for m in MEMBERS])).alias("member"), F.lit(lookback).alias("lookback"),
        "features", F.lit(config).alias("config"),
    )
    if has_table(spark, store):
        stored = latest_rows(spark, store, ensemble.MODEL_KEY, ["trained_at"])
    else:
        stored = spark.createDataFrame([], ensemble.MODEL_SCHEMA)
    decided = written(ensemble.model_reuse(stored, requests), "model_reuse_decisions")
    lacking = decided.filter("action = 'train'").groupBy("symbol").agg(F.sort_array(F.collect_set("member")).alias("members"))
    for (members,) in lacking.select("members").distinct().collect():  # sets of the few members
        same = lacking.filter(F.col("members") == F.array(*[F.lit(m) for m in members])).select("symbol")
        models = ensemble.train_ensemble(vectors.join(same, "symbol", "left_semi"), split, lookback, members, config)
        merge_latest(spark, models.withColumn("trained_at", F.current_timestamp()), store, ensemble.MODEL_KEY, ["trained_at"])
    return decided
