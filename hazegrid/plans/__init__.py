"""Named queries: each job and analysis with default settings, exposed as a function of (spark, data_dir).

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a matching
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from datetime import date, datetime, timezone

# Default settings: the as-of timestamp, the history date range, and the city to report on with its time zone.
AS_OF = datetime(2026, 1, 8, tzinfo=timezone.utc)
HISTORY_SINCE = date(2026, 1, 1)
HISTORY_UNTIL = date(2026, 3, 25)
CITY = "Tarvanpur"
LOCAL_ZONE = "Asia/Kolkata"

# The API's country id for India.
COUNTRY_ID = 9
