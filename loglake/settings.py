"""Defaults shared by the loader, the audit and the lake maintenance jobs."""

# Time zone of the lake's folder layout (yyyy/MM/dd/HH folders use local time).
DEFAULT_TZ = "America/Los_Angeles"

# Instant at which the bundled lake snapshot was taken (2024-03-14 00:00 UTC).
# Jobs take ``now_ms`` so that reruns repeat; production callers pass the wall clock.
SNAPSHOT_NOW_MS = 1710374400000

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Audit counts are kept in epoch-aligned windows of this many minutes.
AUDIT_WINDOW_MINUTES = 10

# Source labels used when an event carries no header.
UNKNOWN_SERVER = "unknown_server"
UNKNOWN_SERVICE = "unknown_service"

# Compaction: input bytes per output file, and the default cap of files per day.
COMPACTION_BYTES_PER_FILE = 1_610_612_736
COMPACTION_DEFAULT_MAX_FILES = 24

# Retention windows, in local calendar days.
HOURLY_RETENTION_DAYS = 14
HOURLY_LOOKBACK_DAYS = 30
COMPACTION_WINDOW_DAYS = 15

# A lake file below this size counts as small.
SMALL_FILE_BYTES = 134_217_728

# The ad-log router's ten destination tables.
AD_LOG_TABLES = (
    "Errors", "Bots", "Cookies", "Clicks", "Rtb_video", "Actions",
    "Reminder", "impression_draft", "Interaction_tracker", "Cookie_matching",
)

# Field order of an ad-log line.
AD_LOG_FIELDS = (
    "event_type", "server_ts", "log_format", "user_agent", "user_id", "ip", "url",
    "placement_version_id", "request_id", "cookies", "modified_cookies", "ad_instance_id",
)

# Upper bound on rows of a settings table that is collected to the Spark driver.
MAX_CONTROL_ROWS = 100_000
