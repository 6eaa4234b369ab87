"""Default names and thresholds for the feed. Operators accept overrides as parameters."""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The topics that pollers publish to.
TICK_TOPIC = "stock_prices"
DEAD_LETTER_TOPIC = "stock_prices_dead_letter"
TOPIC_PARTITIONS = 3

# Gold bars: window duration and watermark delay for late ticks.
BAR_SECONDS = MINUTE
WATERMARK_SECONDS = 2 * MINUTE

# Per-bar volume anomaly thresholds: defaults for jobs without a thresholds table, and a fallback for unlisted symbols.
VOLUME_LIMITS = {
    "AAPL": 3_000_000,
    "GOOGL": 2_000_000,
    "MSFT": 3_000_000,
    "AMZN": 2_500_000,
    "TSLA": 4_000_000,
}
VOLUME_LIMIT = 1_000_000

# Maximum vendor API attempts per poll, and the error labels for a poll that returns no price.
MAX_ATTEMPTS = 3
ZERO_PRICE_ERROR = "ZeroPrice"
ZERO_PRICE_MESSAGE = "API returned zero price"

# Quality log: failure marker, alarm period and retention period.
FAILURE_MARKER = "DATA_QUALITY_FAILURE"
ALARM_SECONDS = 5 * MINUTE
LOG_RETENTION_SECONDS = 30 * DAY

TARGET_FILE_BYTES = 128 * 1024 * 1024
