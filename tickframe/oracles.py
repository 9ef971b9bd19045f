"""Reference SQL (DuckDB dialect) stating what the jobs return, over the input tables registered
as views under their own names (bars, context_series, listings, watchlist, price_file_lines).

The statements are written independently of the Spark plans: exponential means are explicit
weighted sums over all earlier rows, nearest neighbours an explicit pairwise join. They are
slow by design and meant for small table folders in tests.
"""

from __future__ import annotations

# NaN is matched as "neither finite nor infinite": DuckDB's isnan() does not flag the NaN values
# of these tables.

_PANEL = """
panel AS (
  SELECT ticker, date,
    CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
    CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
    CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
    CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
    CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END AS volume,
    CASE WHEN isfinite(ex_dividend) OR isinf(ex_dividend) THEN ex_dividend END AS ex_dividend,
    CASE WHEN isfinite(split_ratio) OR isinf(split_ratio) THEN split_ratio END AS split_ratio,
    CASE WHEN isfinite(adj_open) OR isinf(adj_open) THEN adj_open END AS adj_open,
    CASE WHEN isfinite(adj_high) OR isinf(adj_high) THEN adj_high END AS adj_high,
    CASE WHEN isfinite(adj_low) OR isinf(adj_low) THEN adj_low END AS adj_low,
    CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
    CASE WHEN isfinite(adj_volume) OR isinf(adj_volume) THEN adj_volume END AS adj_volume,
    source, loaded_at, bar_id
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, bar_id DESC) AS rn
        FROM bars) v
  WHERE rn = 1
)"""


def _scale(c: str) -> str:
    f = f"(CASE WHEN isfinite({c}) THEN {c} END)"
    lo = f"min({f}) OVER (PARTITION BY ticker)"
    hi = f"max({f}) OVER (PARTITION BY ticker)"
    return f"CASE WHEN {hi} <> {lo} THEN ({f} - {lo}) / ({hi} - {lo}) END AS {c}"


_SCALED = f"""
scaled AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
    {_scale('adj_open')}, {_scale('adj_high')}, {_scale('adj_low')}, {_scale('adj_close')},
    {_scale('adj_volume')}
  FROM panel
)"""


def _full(agg: str, x: str, n: int) -> str:
    frame = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) {frame} = {n} THEN {agg}({x}) {frame} END"


def _ewm_sum(span: int) -> str:
    d = 1.0 - 2.0 / (span + 1.0)
    return (f"sum(power({d!r}, a.rn - b.rn) * b.x) / "
            f"sum(CASE WHEN b.x IS NOT NULL THEN power({d!r}, a.rn - b.rn) END) AS ewm_{span}")


_PADDED = """
padded AS (
  SELECT ticker, date, rn, adj_close AS x,
    last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM scaled
)"""

_CHANGE = """
change AS (
  SELECT ticker, date, rn, x, p,
    CASE WHEN lag(p) OVER w <> 0 THEN p / lag(p) OVER w - 1 END AS adj_close_pct_chg,
    CASE WHEN p > lag(p) OVER w THEN 1 ELSE 0 END AS price_rise,
    x - lag(x) OVER w AS chg
  FROM padded
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)"""

_EWM = f"""
ewm AS (
  SELECT a.ticker, a.date, {_ewm_sum(5)}, {_ewm_sum(12)}, {_ewm_sum(26)}
  FROM padded a JOIN padded b ON a.ticker = b.ticker AND b.rn <= a.rn
  GROUP BY a.ticker, a.date
)"""

_IND1 = f"""
ind1 AS (
  SELECT c.ticker, c.date, c.rn, c.x, c.adj_close_pct_chg, c.price_rise, c.chg,
    {_full('avg', 'c.x', 5)} AS sma_5, {_full('avg', 'c.x', 20)} AS sma_20,
    {_full('avg', 'c.x', 100)} AS sma_100,
    {_full('avg', 'c.x', 21)} AS mid_21, {_full('stddev_samp', 'c.x', 21)} AS std_21,
    {_full('min', 'c.x', 14)} AS low_14, {_full('max', 'c.x', 14)} AS high_14,
    CASE WHEN c.chg > 0 THEN c.chg WHEN c.chg IS NOT NULL THEN 0.0 END AS gain,
    CASE WHEN c.chg < 0 THEN -c.chg WHEN c.chg IS NOT NULL THEN 0.0 END AS loss
  FROM change c
)""".replace("PARTITION BY ticker ORDER BY date", "PARTITION BY c.ticker ORDER BY c.date")

_IND2 = f"""
ind2 AS (
  SELECT *,
    CASE WHEN high_14 <> low_14 THEN (x - low_14) / (high_14 - low_14) END AS k_indicator,
    {_full('avg', 'gain', 14)} AS g14, {_full('avg', 'loss', 14)} AS l14
  FROM ind1
)"""

_IND = f"""
ind AS (
  SELECT i.*, e.ewm_5, e.ewm_12, e.ewm_26, e.ewm_12 - e.ewm_26 AS macd,
    i.mid_21 - 1.96 * i.std_21 AS bb_lower_band, i.mid_21 + 1.96 * i.std_21 AS bb_upper_band,
    {_full('avg', 'i.k_indicator', 3).replace('PARTITION BY ticker ORDER BY date', 'PARTITION BY i.ticker ORDER BY i.date')} AS k_signal,
    CASE WHEN i.g14 + i.l14 <> 0 THEN i.g14 / (i.g14 + i.l14) END AS rsi
  FROM ind2 i JOIN ewm e ON i.ticker = e.ticker AND i.date = e.date
)"""

_DAILY = """
daily AS (
  SELECT series_code, obs_date AS date, avg(CASE WHEN isfinite(value) THEN value END) AS value
  FROM context_series GROUP BY series_code, obs_date
)"""

_CONTEXT = """
ctx_scaled AS (
  SELECT series_code, date, v,
    CASE WHEN max(v) OVER s <> min(v) OVER s THEN (v - min(v) OVER s) / (max(v) OVER s - min(v) OVER s) END AS scaled
  FROM (SELECT series_code, date, CASE WHEN series_code = 'TBILL_3M' THEN value / 100.0 ELSE value END AS v
        FROM daily WHERE series_code IN ('MKT_BROAD', 'MKT_VOLATILITY', 'TBILL_3M')) t
  WINDOW s AS (PARTITION BY series_code)
),
context AS (
  SELECT d.date,
    (SELECT scaled FROM ctx_scaled c WHERE c.series_code = 'MKT_BROAD' AND c.date = d.date) AS mkt_broad,
    (SELECT scaled FROM ctx_scaled c WHERE c.series_code = 'MKT_VOLATILITY' AND c.date = d.date) AS mkt_volatility,
    (SELECT scaled FROM ctx_scaled c WHERE c.series_code = 'TBILL_3M' AND c.date = d.date) AS tbill_3m
  FROM (SELECT DISTINCT date FROM ctx_scaled WHERE series_code IN ('MKT_BROAD', 'MKT_VOLATILITY')) d
)"""

FEATURES = ["adj_open", "adj_high", "adj_low", "adj_close", "adj_volume", "adj_close_pct_chg",
            "sma_5", "sma_20", "sma_100", "ewm_5", "ewm_12", "ewm_26", "macd", "bb_lower_band",
            "bb_upper_band", "k_indicator", "k_signal", "k_crossover", "rsi", "mkt_broad",
            "mkt_volatility", "tbill_3m"]


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


_RAW = f"""
raw AS (
  SELECT s.ticker, s.date, s.adj_open, s.adj_high, s.adj_low, s.adj_close, s.adj_volume,
    i.adj_close_pct_chg, i.sma_5, i.sma_20, i.sma_100, i.ewm_5, i.ewm_12, i.ewm_26, i.macd,
    i.bb_lower_band, i.bb_upper_band, i.k_indicator, i.k_signal,
    i.k_indicator - i.k_signal AS k_crossover, i.rsi, c.mkt_broad, c.mkt_volatility, c.tbill_3m,
    i.price_rise
  FROM scaled s JOIN ind i ON s.ticker = i.ticker AND s.date = i.date
  LEFT JOIN context c ON c.date = s.date
),
raw_finite AS (
  SELECT ticker, date, {", ".join(_fin(c) for c in FEATURES)}, price_rise FROM raw
)"""

_FILLED = """
filled AS (
  SELECT ticker, date, {cols}, price_rise FROM raw_finite
)""".format(cols=", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in FEATURES))

_FEATURES = """
features AS (
  SELECT * FROM filled WHERE {cond}
)""".format(cond=" AND ".join(f"{c} IS NOT NULL" for c in FEATURES))

_INDICATORS = [_PANEL, _SCALED, _PADDED, _CHANGE, _EWM, _IND1, _IND2, _IND]
_FEATURE_CHAIN = [*_INDICATORS, _DAILY, _CONTEXT, _RAW, _FILLED, _FEATURES]


def _with(ctes: list[str], body: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + body


def _indicator(cols: str) -> str:
    return _with(_INDICATORS, f"SELECT ticker, date, {cols} FROM ind")


CLOSE_PCT_CHANGE_SQL = _indicator("adj_close_pct_chg")
DIRECTION_LABELS_SQL = _indicator("price_rise")
SIMPLE_MOVING_AVERAGES_SQL = _indicator("sma_5, sma_20, sma_100")
EXPONENTIAL_MOVING_AVERAGES_SQL = _indicator("ewm_5, ewm_12, ewm_26")
MACD_SQL = _indicator("macd")
ROLLING_STD_21_SQL = _indicator("std_21")
BOLLINGER_BANDS_SQL = _indicator("bb_lower_band, bb_upper_band")
ROLLING_EXTREMA_14_SQL = _indicator("low_14, high_14")
STOCHASTIC_OSCILLATOR_SQL = _indicator("k_indicator, k_signal, k_indicator - k_signal AS k_crossover")
GAIN_LOSS_SQL = _indicator("chg AS change, gain, loss")
RSI_14_SQL = _indicator("rsi")
LATEST_INDICATORS_SQL = _with(_INDICATORS, """
SELECT ticker, date, sma_5, sma_20, sma_100, rsi FROM ind
WHERE (ticker, date) IN (SELECT (ticker, max(date)) FROM ind GROUP BY ticker)""")

MERGE_BAR_VERSIONS_SQL = _with([_PANEL], """
SELECT ticker, date, open, high, low, close, volume, ex_dividend, split_ratio, adj_open, adj_high,
  adj_low, adj_close, adj_volume, source, loaded_at, bar_id FROM panel""")

MINMAX_SCALED_BARS_SQL = _with([_PANEL, _SCALED], """
SELECT ticker, date, adj_open, adj_high, adj_low, adj_close, adj_volume FROM scaled""")


def _expand(c: str) -> str:
    f = f"(CASE WHEN isfinite({c}) THEN {c} END)"
    frame = "OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN max({f}) {frame} <> min({f}) {frame} "
            f"THEN ({f} - min({f}) {frame}) / (max({f}) {frame} - min({f}) {frame}) END AS {c}")


EXPANDING_MINMAX_SCALING_SQL = _with([_PANEL], f"""
SELECT ticker, date, {_expand('adj_open')}, {_expand('adj_high')}, {_expand('adj_low')},
  {_expand('adj_close')}, {_expand('adj_volume')} FROM panel""")

NEXT_DAY_DIRECTION_LABELS_SQL = _with([_PANEL], """
SELECT ticker, date, CASE WHEN lead(p) OVER w > p THEN 1 ELSE 0 END AS price_rise_next
FROM (SELECT ticker, date, last_value(CASE WHEN isfinite(adj_close) THEN adj_close END IGNORE NULLS)
        OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
      FROM panel) t
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY lead(date) OVER w IS NOT NULL""")

BUILD_MARKET_CONTEXT_SQL = _with([_DAILY, _CONTEXT], "SELECT date, mkt_broad, mkt_volatility, tbill_3m FROM context")

ALIGN_INDEX_SERIES_SQL = _with([_DAILY], """
SELECT d.date,
  (SELECT value FROM daily x WHERE x.series_code = 'MKT_BROAD' AND x.date = d.date) AS mkt_broad,
  (SELECT value FROM daily x WHERE x.series_code = 'MKT_VOLATILITY' AND x.date = d.date) AS mkt_volatility
FROM (SELECT DISTINCT date FROM daily WHERE series_code IN ('MKT_BROAD', 'MKT_VOLATILITY')) d""")

MINMAX_CONTEXT_SQL = _with([_DAILY], """
SELECT series_code, date,
  CASE WHEN max(value) OVER s <> min(value) OVER s
       THEN (value - min(value) OVER s) / (max(value) OVER s - min(value) OVER s) END AS scaled
FROM daily WINDOW s AS (PARTITION BY series_code)""")

RATE_FRACTION_SQL = _with([_DAILY], "SELECT date, value / 100.0 AS rate FROM daily WHERE series_code = 'TBILL_3M'")

SCAN_CONTEXT_SERIES_SQL = _with([_DAILY], """
SELECT series_code, date, value FROM daily
WHERE series_code IN ('MKT_BROAD', 'MKT_VOLATILITY', 'TBILL_3M')""")

JOIN_MARKET_CONTEXT_SQL = _with([_PANEL, _DAILY, _CONTEXT], """
SELECT p.ticker, p.date, c.mkt_broad, c.mkt_volatility, c.tbill_3m
FROM panel p LEFT JOIN context c ON c.date = p.date""")

CONTEXT_COVERAGE_SQL = _with([_PANEL, _DAILY, _CONTEXT], """
SELECT p.ticker, count(*) AS n_bars, count(*) FILTER (WHERE c.mkt_broad IS NULL) AS n_missing_broad,
  count(*) FILTER (WHERE c.mkt_volatility IS NULL) AS n_missing_volatility,
  count(*) FILTER (WHERE c.tbill_3m IS NULL) AS n_missing_rate
FROM panel p LEFT JOIN context c ON c.date = p.date GROUP BY p.ticker""")

SCAN_WATCHLIST_BARS_SQL = _with([_PANEL], """
SELECT ticker, date, adj_open, adj_high, adj_low, adj_close, adj_volume FROM panel
WHERE ticker IN (SELECT ticker FROM watchlist)""")

NULL_NON_FINITE_BARS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, bar_id DESC) AS rn
                 FROM bars) v WHERE rn = 1
)
SELECT ticker,
  count(*) FILTER (WHERE NOT isfinite(adj_open)) AS adj_open,
  count(*) FILTER (WHERE NOT isfinite(adj_high)) AS adj_high,
  count(*) FILTER (WHERE NOT isfinite(adj_low)) AS adj_low,
  count(*) FILTER (WHERE NOT isfinite(adj_close)) AS adj_close,
  count(*) FILTER (WHERE NOT isfinite(adj_volume)) AS adj_volume
FROM cur GROUP BY ticker"""

BAR_QUALITY_REPORT_SQL = _with([_PANEL], """
SELECT r.ticker, r.n_rows, r.n_resent, r.n_days, r.n_revised_days, c.n_null_adj_close,
  c.n_high_below_low, c.first_date, c.last_date
FROM (SELECT ticker, count(*) AS n_rows, count(*) - count(DISTINCT bar_id) AS n_resent,
        count(DISTINCT date) AS n_days,
        (SELECT count(*) FROM (SELECT date FROM bars b2 WHERE b2.ticker = b.ticker GROUP BY date
                               HAVING count(DISTINCT bar_id) > 1)) AS n_revised_days
      FROM bars b GROUP BY ticker) r
JOIN (SELECT ticker, count(*) FILTER (WHERE adj_close IS NULL) AS n_null_adj_close,
        count(*) FILTER (WHERE high < low) AS n_high_below_low, min(date) AS first_date,
        max(date) AS last_date
      FROM panel GROUP BY ticker) c ON c.ticker = r.ticker""")

QUARANTINE_BAD_BARS_SQL = _with([_PANEL], """
SELECT ticker, date, bar_id, reason FROM (
  SELECT ticker, date, bar_id, CASE
    WHEN close IS NULL OR adj_close IS NULL THEN 'null_close'
    WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
      OR coalesce(close <= 0, false) OR coalesce(adj_open <= 0, false) OR coalesce(adj_high <= 0, false)
      OR coalesce(adj_low <= 0, false) OR coalesce(adj_close <= 0, false) THEN 'nonpositive_price'
    WHEN coalesce(high < low, false) OR coalesce(adj_high < adj_low, false) THEN 'high_below_low'
    WHEN dayofweek(date) IN (0, 6) THEN 'weekend_date'
    WHEN ticker <> upper(trim(ticker)) THEN 'unclean_ticker'
  END AS reason FROM panel) t
WHERE reason IS NOT NULL""")

LATE_BAR_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT ticker, date, bar_id, loaded_at, adj_close FROM bars),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at, bar_id) AS f,
        row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, bar_id DESC) AS l,
        count(*) OVER (PARTITION BY ticker, date) AS n FROM v)
SELECT a.ticker, a.date, a.n AS n_versions,
  CASE WHEN isfinite(a.adj_close) OR isinf(a.adj_close) THEN a.adj_close END AS first_adj_close,
  CASE WHEN isfinite(b.adj_close) OR isinf(b.adj_close) THEN b.adj_close END AS current_adj_close,
  a.loaded_at AS first_loaded_at, b.loaded_at AS current_loaded_at,
  CAST(CAST(timezone('UTC', b.loaded_at) AS DATE) - a.date AS INTEGER) AS delay_days
FROM r a JOIN r b ON a.ticker = b.ticker AND a.date = b.date AND a.f = 1 AND b.l = 1
WHERE a.n > 1"""

READ_LISTING_SYMBOLS_SQL = "SELECT symbol, exchange FROM listings"
UNION_LISTINGS_SQL = "SELECT DISTINCT symbol FROM listings"
MATCH_UNIVERSE_SQL = """
SELECT DISTINCT left(file_name, length(file_name) - 4) AS ticker FROM price_file_lines
WHERE left(file_name, length(file_name) - 4) IN (SELECT symbol FROM listings)"""

UNIVERSE_COVERAGE_SQL = """
WITH s AS (SELECT symbol, count(DISTINCT exchange) AS n_ex FROM listings GROUP BY symbol),
f AS (SELECT DISTINCT left(file_name, length(file_name) - 4) AS ticker FROM price_file_lines)
SELECT (SELECT count(*) FROM s) AS n_listed, (SELECT count(*) FROM s WHERE n_ex > 1) AS n_dual_listed,
  (SELECT count(*) FROM f) AS n_files,
  (SELECT count(*) FROM f WHERE ticker IN (SELECT symbol FROM s)) AS n_matched,
  (SELECT count(*) FROM s WHERE symbol NOT IN (SELECT ticker FROM f)) AS n_listed_no_file,
  (SELECT count(*) FROM f WHERE ticker NOT IN (SELECT symbol FROM s)) AS n_file_unlisted"""

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_ok(i: int) -> str:
    f = f"parts[{i}]"
    return f"({f} IN ('', 'null', 'N/A') OR regexp_matches({f}, {_NUM}))"


def _num(i: int, name: str) -> str:
    f = f"parts[{i}]"
    return f"CASE WHEN {f} IN ('', 'null', 'N/A') THEN NULL ELSE TRY_CAST({f} AS DOUBLE) END AS {name}"


LOAD_PRICE_FILES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM price_file_lines
),
b AS (
  SELECT file_name, line_no, string_split(text, ',') AS parts FROM l
  WHERE line_no > 1 AND text <> '' AND NOT starts_with(text, '#')
),
p AS (
  SELECT left(file_name, length(file_name) - 4) AS ticker,
    CASE WHEN regexp_matches(parts[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(parts[1] AS DATE) END AS date,
    line_no, {_num(2, 'open')}, {_num(3, 'high')}, {_num(4, 'low')}, {_num(5, 'close')}, {_num(6, 'volume')}
  FROM b
  WHERE len(parts) = 6 AND {' AND '.join(_num_ok(i) for i in range(2, 7))}
)
SELECT ticker, date, open, high, low, close, volume FROM p
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_no DESC) = 1"""

BUILD_BAR_FEATURES_SQL = _with(_FEATURE_CHAIN, f"SELECT ticker, date, {', '.join(FEATURES)}, price_rise FROM features")
FORWARD_FILL_FEATURES_SQL = _with(_FEATURE_CHAIN[:-1], f"SELECT ticker, date, {', '.join(FEATURES)}, price_rise FROM filled")

_SIZES = """
SELECT ticker, count(*) AS n_rows, sum(price_rise) AS n_rises, (2 * count(*) + 4) // 5 AS n_test,
  count(*) - (2 * count(*) + 4) // 5 AS n_train FROM features GROUP BY ticker"""
ELIGIBLE_TICKERS_SQL = _with(_FEATURE_CHAIN, _SIZES)

TRAIN_TEST_SPLIT_SQL = _with(_FEATURE_CHAIN, """
SELECT ticker, date,
  row_number() OVER (PARTITION BY ticker ORDER BY md5('123|' || ticker || '|' || strftime(date, '%Y-%m-%d')), date)
    <= (2 * count(*) OVER (PARTITION BY ticker) + 4) // 5 AS is_test
FROM features""")

CHRONOLOGICAL_SPLIT_SQL = _with(_FEATURE_CHAIN, """
SELECT ticker, date,
  row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= (2 * count(*) OVER (PARTITION BY ticker) + 4) // 5 AS is_test
FROM features""")

_SIGNAL = """
signal AS (
  SELECT ticker,
    count(*) FILTER (WHERE price_rise = 0 AND NOT coalesce(k_crossover > 0, false)) AS tn,
    count(*) FILTER (WHERE price_rise = 0 AND coalesce(k_crossover > 0, false)) AS fp,
    count(*) FILTER (WHERE price_rise = 1 AND NOT coalesce(k_crossover > 0, false)) AS fn,
    count(*) FILTER (WHERE price_rise = 1 AND coalesce(k_crossover > 0, false)) AS tp
  FROM features GROUP BY ticker
)"""

_SIGNAL_CHAIN = [*_FEATURE_CHAIN, _SIGNAL]
SIGNAL_CONFUSION_COUNTS_SQL = _with(_SIGNAL_CHAIN, "SELECT ticker, tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS confusion_matrix FROM signal")
SIGNAL_AUC_SQL = _with(_SIGNAL_CHAIN, """
SELECT ticker, CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc FROM signal""")
SIGNAL_F1_SQL = _with(_SIGNAL_CHAIN, """
SELECT ticker, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM signal""")
SIGNAL_ACCURACY_SQL = _with(_SIGNAL_CHAIN, "SELECT ticker, 100.0 * (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM signal")
SIGNAL_PRECISION_RECALL_SQL = _with(_SIGNAL_CHAIN, """
SELECT ticker, CASE WHEN tp + fp > 0 THEN 100.0 * tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) ELSE 0.0 END AS recall FROM signal""")
SIGNAL_KS_STATISTIC_SQL = _with(_SIGNAL_CHAIN, "SELECT ticker, abs(fp - fn) / (tn + fp + fn + tp) AS ks_stat FROM signal")
SIGNAL_ROC_POINTS_SQL = _with(_SIGNAL_CHAIN, """
SELECT ticker,
  CASE WHEN tp + fp > 0 AND tn + fn > 0 THEN [0.0, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END, 1.0] ELSE [0.0, 1.0] END AS fpr,
  CASE WHEN tp + fp > 0 AND tn + fn > 0 THEN [0.0, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 1.0] ELSE [0.0, 1.0] END AS tpr
FROM signal""")

ORACLES: dict[str, str] = {
    "close_pct_change": CLOSE_PCT_CHANGE_SQL,
    "direction_labels": DIRECTION_LABELS_SQL,
    "simple_moving_averages": SIMPLE_MOVING_AVERAGES_SQL,
    "exponential_moving_averages": EXPONENTIAL_MOVING_AVERAGES_SQL,
    "macd": MACD_SQL,
    "rolling_std_21": ROLLING_STD_21_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "rolling_extrema_14": ROLLING_EXTREMA_14_SQL,
    "stochastic_oscillator": STOCHASTIC_OSCILLATOR_SQL,
    "gain_loss": GAIN_LOSS_SQL,
    "rsi_14": RSI_14_SQL,
    "latest_indicators": LATEST_INDICATORS_SQL,
    "merge_bar_versions": MERGE_BAR_VERSIONS_SQL,
    "minmax_scaled_bars": MINMAX_SCALED_BARS_SQL,
    "expanding_minmax_scaling": EXPANDING_MINMAX_SCALING_SQL,
    "next_day_direction_labels": NEXT_DAY_DIRECTION_LABELS_SQL,
    "build_market_context": BUILD_MARKET_CONTEXT_SQL,
    "align_index_series": ALIGN_INDEX_SERIES_SQL,
    "minmax_context": MINMAX_CONTEXT_SQL,
    "rate_fraction": RATE_FRACTION_SQL,
    "scan_context_series": SCAN_CONTEXT_SERIES_SQL,
    "join_market_context": JOIN_MARKET_CONTEXT_SQL,
    "context_coverage": CONTEXT_COVERAGE_SQL,
    "scan_watchlist_bars": SCAN_WATCHLIST_BARS_SQL,
    "null_non_finite_bars": NULL_NON_FINITE_BARS_SQL,
    "bar_quality_report": BAR_QUALITY_REPORT_SQL,
    "quarantine_bad_bars": QUARANTINE_BAD_BARS_SQL,
    "late_bar_corrections": LATE_BAR_CORRECTIONS_SQL,
    "read_listing_symbols": READ_LISTING_SYMBOLS_SQL,
    "union_listings": UNION_LISTINGS_SQL,
    "match_universe": MATCH_UNIVERSE_SQL,
    "universe_coverage": UNIVERSE_COVERAGE_SQL,
    "load_price_files": LOAD_PRICE_FILES_SQL,
    "build_bar_features": BUILD_BAR_FEATURES_SQL,
    "forward_fill_features": FORWARD_FILL_FEATURES_SQL,
    "eligible_tickers": ELIGIBLE_TICKERS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "signal_confusion_counts": SIGNAL_CONFUSION_COUNTS_SQL,
    "signal_auc": SIGNAL_AUC_SQL,
    "signal_f1": SIGNAL_F1_SQL,
    "signal_accuracy": SIGNAL_ACCURACY_SQL,
    "signal_precision_recall": SIGNAL_PRECISION_RECALL_SQL,
    "signal_ks_statistic": SIGNAL_KS_STATISTIC_SQL,
    "signal_roc_points": SIGNAL_ROC_POINTS_SQL,
}


# Models ----------------------------------------------------------------------------------------

_SPLIT = """
split AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY md5('123|' || ticker || '|' || strftime(date, '%Y-%m-%d')), date)
      <= (2 * count(*) OVER (PARTITION BY ticker) + 4) // 5 AS is_test
  FROM features
)"""

_DIST = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in FEATURES)

_NEIGHBORS = f"""
pairs AS (
  SELECT a.ticker, a.date, b.date AS neighbor_date, sqrt({_DIST}) AS distance, b.price_rise AS neighbor_label,
    a.price_rise AS label
  FROM split a JOIN split b ON a.ticker = b.ticker AND a.is_test AND NOT b.is_test
),
neighbors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY distance, neighbor_date) AS rank FROM pairs) r
  WHERE rank <= 29
),
votes AS (
  SELECT ticker, date, rank AS k, label,
    sum(neighbor_label) OVER (PARTITION BY ticker, date ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS votes,
    count(*) OVER (PARTITION BY ticker, date) AS n_neighbors
  FROM neighbors
),
sweep AS (
  SELECT ticker, CAST(k AS INTEGER) AS k,
    count(*) FILTER (WHERE label = 0 AND 2 * votes <= k) AS tn,
    count(*) FILTER (WHERE label = 0 AND 2 * votes > k) AS fp,
    count(*) FILTER (WHERE label = 1 AND 2 * votes <= k) AS fn,
    count(*) FILTER (WHERE label = 1 AND 2 * votes > k) AS tp
  FROM votes
  WHERE ticker IN (SELECT ticker FROM split WHERE NOT is_test GROUP BY ticker HAVING count(*) >= 29)
  GROUP BY ticker, k
),
sweep_scored AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
    CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc
  FROM sweep
),
walk AS (
  SELECT ticker, 0 AS k, CAST(NULL AS INTEGER) AS best_k, CAST(0 AS DOUBLE) AS f1, CAST(0 AS DOUBLE) AS auc
  FROM (SELECT DISTINCT ticker FROM sweep_scored) t
  UNION ALL
  SELECT w.ticker, s.k,
    CASE WHEN s.f1 > w.f1 AND s.auc > w.auc THEN s.k ELSE w.best_k END,
    CASE WHEN s.f1 > w.f1 AND s.auc > w.auc THEN s.f1 ELSE w.f1 END,
    CASE WHEN s.f1 > w.f1 AND s.auc > w.auc THEN s.auc ELSE w.auc END
  FROM walk w JOIN sweep_scored s ON s.ticker = w.ticker AND s.k = w.k + 1
),
best AS (
  SELECT ticker, best_k, CASE WHEN best_k IS NOT NULL THEN f1 END AS f1,
    CASE WHEN best_k IS NOT NULL THEN auc END AS auc
  FROM walk WHERE k = 29
)"""

_MODEL_CHAIN = [*_FEATURE_CHAIN, _SPLIT, _NEIGHBORS]

FEATURE_VECTORS_SQL = _with(_FEATURE_CHAIN, f"SELECT ticker, date, [{', '.join(FEATURES)}] AS features, price_rise AS label FROM features")
NEAREST_NEIGHBORS_SQL = _with(_MODEL_CHAIN, "SELECT ticker, date, CAST(rank AS INTEGER) AS rank, neighbor_date, distance, neighbor_label FROM neighbors")
PREDICT_KNN_SQL = _with(_MODEL_CHAIN, """
SELECT CAST(k AS INTEGER) AS k, ticker, date, label AS price_rise, CASE WHEN 2 * votes > k THEN 1 ELSE 0 END AS predicted
FROM votes
WHERE k IN (4, 5) AND ticker IN (SELECT ticker FROM split WHERE NOT is_test GROUP BY ticker HAVING count(*) >= votes.k)""")
KNN_K_SWEEP_SQL = _with(_MODEL_CHAIN, "SELECT ticker, k, tn, fp, fn, tp, f1, auc FROM sweep_scored")
SELECT_KNN_K_SQL = _with(_MODEL_CHAIN, "SELECT ticker, best_k, f1, auc FROM best")


def _ks_pvalue_ctes(counts: str) -> list[str]:
    """Exact two-sample KS p-values from confusion counts in CTE ``counts`` (ticker, tn, fp, fn, tp)."""
    return [f"""
ks_in AS (
  SELECT ticker, tn + fp + fn + tp AS n, abs(fp - fn) AS h FROM {counts}
),
ks_terms AS (
  SELECT ticker, n, h, 1 AS m, CAST(n AS DOUBLE) / (n + 1) AS r FROM ks_in WHERE h > 0 AND n >= 1
  UNION ALL
  SELECT ticker, n, h, m + 1, r * (n - m) / (n + m + 1) FROM ks_terms
  WHERE m + 1 <= n AND m + 1 <= ceil(7 * sqrt(n)) + h
),
ks AS (
  SELECT i.ticker, CASE WHEN i.h = 0 THEN 1.0 ELSE
    least(1.0, greatest(0.0, 2 * coalesce((SELECT sum(CASE WHEN (t.m // t.h) % 2 = 1 THEN t.r ELSE -t.r END)
                                           FROM ks_terms t WHERE t.ticker = i.ticker AND t.m % t.h = 0), 0))) END AS ks_pvalue
  FROM ks_in i
)"""]


SIGNAL_KS_PVALUE_SQL = _with([*_SIGNAL_CHAIN, *_ks_pvalue_ctes("signal")], "SELECT ticker, ks_pvalue FROM ks")


def _report(counts: str, model: str, best: str | None) -> str:
    hyper = f"(SELECT best_k FROM {best} b WHERE b.ticker = c.ticker)" if best else "CAST(NULL AS INTEGER)"
    return f"""
SELECT '{model}' AS model, {hyper} AS best_hyperparameter, c.ticker,
  [[tn, fp], [fn, tp]] AS confusion_matrix,
  CASE WHEN tp + fp > 0 AND tn + fn > 0 THEN [0.0, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END, 1.0] ELSE [0.0, 1.0] END AS fpr,
  CASE WHEN tp + fp > 0 AND tn + fn > 0 THEN [0.0, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 1.0] ELSE [0.0, 1.0] END AS tpr,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  100.0 * (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tp + fp > 0 THEN 100.0 * tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) ELSE 0.0 END AS recall,
  abs(fp - fn) / (tn + fp + fn + tp) AS ks_stat, k.ks_pvalue
FROM {counts} c JOIN ks k ON k.ticker = c.ticker"""


SIGNAL_PERFORMANCE_TABLE_SQL = _with([*_SIGNAL_CHAIN, *_ks_pvalue_ctes("signal")], _report("signal", "Signal", None))

_KNN_COUNTS = """
knn_counts AS (
  SELECT s.ticker, s.tn, s.fp, s.fn, s.tp FROM sweep_scored s JOIN best b ON b.ticker = s.ticker AND b.best_k = s.k
)"""
KNN_PERFORMANCE_SQL = _with([*_MODEL_CHAIN, _KNN_COUNTS, *_ks_pvalue_ctes("knn_counts")],
                            _report("knn_counts", "KNN", "best"))

ORACLES.update({
    "feature_vectors": FEATURE_VECTORS_SQL,
    "nearest_neighbors": NEAREST_NEIGHBORS_SQL,
    "predict_knn": PREDICT_KNN_SQL,
    "knn_k_sweep": KNN_K_SWEEP_SQL,
    "select_knn_k": SELECT_KNN_K_SQL,
    "signal_ks_pvalue": SIGNAL_KS_PVALUE_SQL,
    "signal_performance_table": SIGNAL_PERFORMANCE_TABLE_SQL,
    "knn_performance": KNN_PERFORMANCE_SQL,
})


# Feature variants ------------------------------------------------------------------------------

_FILE_PANEL = f"""
fp_l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM price_file_lines
),
fp_b AS (
  SELECT file_name, line_no, string_split(text, ',') AS parts FROM fp_l
  WHERE line_no > 1 AND text <> '' AND NOT starts_with(text, '#')
),
fp_p AS (
  SELECT left(file_name, length(file_name) - 4) AS ticker,
    CASE WHEN regexp_matches(parts[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(parts[1] AS DATE) END AS date,
    line_no, {_num(2, 'open')}, {_num(3, 'high')}, {_num(4, 'low')}, {_num(5, 'close')}, {_num(6, 'volume')}
  FROM fp_b
  WHERE len(parts) = 6 AND {' AND '.join(_num_ok(i) for i in range(2, 7))}
),
panel AS (
  SELECT ticker, date, open AS adj_open, high AS adj_high, low AS adj_low, close AS adj_close, volume AS adj_volume
  FROM fp_p
  WHERE date IS NOT NULL AND ticker IN (SELECT symbol FROM listings)
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_no DESC) = 1
)"""

_FILE_FEATURES = [_FILE_PANEL, *_FEATURE_CHAIN[1:]]
_FILE_NAMES = ", ".join(
    f"{c} AS {c[4:]}" if c.startswith("adj_") and c != "adj_close_pct_chg" else
    ("adj_close_pct_chg AS close_pct_chg" if c == "adj_close_pct_chg" else c) for c in FEATURES)
BUILD_FILE_FEATURES_SQL = _with(_FILE_FEATURES, f"SELECT ticker, date, {_FILE_NAMES}, price_rise FROM features")

_SCALED_EXPANDING = f"""
scaled AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
    {_expand('adj_open')}, {_expand('adj_high')}, {_expand('adj_low')}, {_expand('adj_close')},
    {_expand('adj_volume')}
  FROM panel
)"""

_NEXT_LABEL = """
next_label AS (
  SELECT ticker, date, CASE WHEN lead(p) OVER w > p THEN 1 ELSE 0 END AS price_rise_next,
    lead(date) OVER w AS next_date
  FROM (SELECT ticker, date, last_value(CASE WHEN isfinite(adj_close) THEN adj_close END IGNORE NULLS)
          OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
        FROM panel) t
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)"""

_RAW_FORECAST = (_RAW.replace("    i.price_rise\n", "    nl.price_rise_next AS price_rise\n")
                 .replace("  LEFT JOIN context c ON c.date = s.date",
                          "  LEFT JOIN context c ON c.date = s.date\n"
                          "  JOIN next_label nl ON nl.ticker = s.ticker AND nl.date = s.date AND nl.next_date IS NOT NULL"))
_FORECAST_CHAIN = [_PANEL, _SCALED_EXPANDING, *_INDICATORS[2:], _DAILY, _CONTEXT, _NEXT_LABEL, _RAW_FORECAST,
                   _FILLED, _FEATURES]
FORECAST_FEATURES_SQL = _with(_FORECAST_CHAIN, f"SELECT ticker, date, {', '.join(FEATURES)}, price_rise AS price_rise_next FROM features")

ORACLES.update({
    "build_file_features": BUILD_FILE_FEATURES_SQL,
    "forecast_features": FORECAST_FEATURES_SQL,
})


# Universe screen (nearest-neighbour side) --------------------------------------------------------

_FILE_MODEL_CHAIN = [*_FILE_FEATURES, _SPLIT, _NEIGHBORS]

FILTER_MODEL_RESULTS_SQL = _with([*_FILE_MODEL_CHAIN, _KNN_COUNTS, *_ks_pvalue_ctes("knn_counts")],
                                 _report("knn_counts", "KNN", "best"))

BEST_K_DISTRIBUTION_SQL = _with(_FILE_MODEL_CHAIN, "SELECT best_k, count(*) AS n_tickers FROM best GROUP BY best_k")

DEGENERATE_TICKER_STATUS_SQL = _with(_FILE_MODEL_CHAIN, """
SELECT u.ticker,
  CASE WHEN coalesce(z.n_rows, 0) = 0 THEN 'no_feature_rows'
       WHEN z.train_classes = 1 THEN 'one_class'
       WHEN z.n_train < 29 THEN 'few_train_rows'
       WHEN b.best_k IS NULL THEN 'no_k_accepted'
       ELSE 'ok' END AS status,
  coalesce(z.n_rows, 0) AS n_rows, coalesce(z.n_train, 0) AS n_train
FROM (SELECT DISTINCT left(file_name, length(file_name) - 4) AS ticker FROM price_file_lines
      WHERE left(file_name, length(file_name) - 4) IN (SELECT symbol FROM listings)) u
LEFT JOIN (SELECT ticker, count(*) AS n_rows, count(*) FILTER (WHERE NOT is_test) AS n_train,
             count(DISTINCT CASE WHEN NOT is_test THEN price_rise END) AS train_classes
           FROM split GROUP BY ticker) z ON z.ticker = u.ticker
LEFT JOIN best b ON b.ticker = u.ticker""")

ORACLES.update({
    "filter_model_results": FILTER_MODEL_RESULTS_SQL,
    "best_k_distribution": BEST_K_DISTRIBUTION_SQL,
    "degenerate_ticker_status": DEGENERATE_TICKER_STATUS_SQL,
})


# Adjusted prices ----------------------------------------------------------------------------------

REBUILD_ADJUSTED_PRICES_SQL = _with([_PANEL], """
SELECT ticker, date, open / f AS adj_open, high / f AS adj_high, low / f AS adj_low, close / f AS adj_close,
  volume * f AS adj_volume, CASE WHEN adj_close <> 0 THEN close / f / adj_close END AS vendor_ratio
FROM (SELECT *, coalesce(product(event) OVER (PARTITION BY ticker ORDER BY date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS f
      FROM (SELECT *, CASE WHEN split_ratio > 0 THEN split_ratio ELSE 1 END
                    * CASE WHEN ex_dividend > 0 AND close > 0 THEN 1 + ex_dividend / close ELSE 1 END AS event
            FROM panel) e) t""")

ORACLES["rebuild_adjusted_prices"] = REBUILD_ADJUSTED_PRICES_SQL
