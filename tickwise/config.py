"""Defaults that the jobs share: watchlist, lookbacks, thresholds."""

# The watchlist used when a run request names no usable ticker, in order.
DEFAULT_WATCHLIST = ("QZK", "VLX", "NHZQA.CA", "ORBTX.CA", "4917.SR", "KWL.L", "ZPH.L")

TECHNICAL_MIN_BARS = 14     # fewer bars: the report prints "Insufficient data"
BANDS_MIN_BARS = 20         # Bollinger bands need a full 20-bar window
FORECAST_MIN_BARS = 30      # fewer bars: no forecast
REPORT_LOOKBACK = 30        # bars behind the report's technical snapshot
CHART_LOOKBACK = 90         # bars behind the dashboard charts
FORECAST_PERIODS = 30       # calendar days predicted after the last bar

RSI_WINDOW = 14
BB_WINDOW = 20
BB_K = 2.0
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_HIGH, RSI_LOW = 70.0, 30.0

SENTIMENT_ITEMS = 5         # headlines scored per feed
SENTIMENT_THRESHOLD = 0.15  # label bound, strict on both sides
NEWS_DISPLAY_ITEMS = 3      # headlines listed on the dashboard

PRICE_ALERT_THRESHOLD = 5.0  # percent
REFRESH_INTERVAL = "60 minutes"
