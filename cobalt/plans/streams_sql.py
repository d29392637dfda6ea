"""Reference SQL (DuckDB dialect) for the final results of the log-stream jobs.

A stream drained to its end must hold what a batch query over all lines computes, so each statement
reads the ``log_lines`` table whole. Sliding windows are 60 s long every 30 s: an arrival time in
microseconds ``us`` falls in the windows starting at ``us // 30 s * 30 s`` and 30 s before that.
"""

_RECORDS = "SELECT unnest(string_split(value, ' ')) AS log_entry, timestamp FROM log_lines"

_FIELDS = f"""
SELECT log_entry, timestamp, p[1] AS idx, p[2] AS hostname, p[3] AS time, p[4] AS method, p[5] AS url,
       p[6] AS responsecode, p[7] AS bytes
FROM (SELECT log_entry, timestamp, string_split(log_entry, ',') AS p FROM ({_RECORDS}))
"""

# Bytes as a lenient 32-bit integer: sign and digits, fraction dropped, NULL outside 32 bits.
_BYTES_INT = """CASE WHEN regexp_matches(bytes, '^[+-]?[0-9]+([.][0-9]*)?$')
  AND TRY_CAST(regexp_extract(bytes, '^([+-]?[0-9]+)', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647
  THEN TRY_CAST(regexp_extract(bytes, '^([+-]?[0-9]+)', 1) AS BIGINT) END"""

# The request's own time when it is only digits and fits a timestamp.
_REQUEST_EPOCH = """CASE WHEN regexp_matches(time, '^[0-9]+$')
  AND TRY_CAST(time AS BIGINT) <= 9223372036854 THEN TRY_CAST(time AS BIGINT) END"""


def _windowed(source: str) -> str:
    """Each row of ``source`` once per sliding window holding its arrival time, with bounds."""
    return f"""
SELECT s.*, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 60000000) AT TIME ZONE 'UTC' AS window_end
FROM (SELECT *, unnest([epoch_us(timestamp) // 30000000 * 30000000,
                        epoch_us(timestamp) // 30000000 * 30000000 - 30000000]) AS ws FROM ({source})) s
"""


STREAM_RECORDS = _RECORDS

STREAM_WATERMARKED = _RECORDS

STREAM_PARSED = _FIELDS

STREAM_PARSED_ARCHIVE = _FIELDS

STREAM_LINE_DEDUP = "SELECT DISTINCT value, timestamp FROM log_lines"

STREAM_MATCH_COUNTS = f"""
SELECT window_start, window_end, CAST(count(*) AS BIGINT) AS gif_count
FROM ({_windowed(_RECORDS)}) WHERE contains(log_entry, 'gif') GROUP BY 1, 2
"""

STREAM_HOST_BYTES = f"""
SELECT window_start, window_end, hostname, CAST(sum({_BYTES_INT}) AS BIGINT) AS total_bytes
FROM ({_windowed(_FIELDS)}) GROUP BY 1, 2, 3 ORDER BY total_bytes DESC NULLS LAST
"""

STREAM_HOST_SUCCESSES = f"""
SELECT hostname, CAST(count(*) AS BIGINT) AS correct_count FROM ({_FIELDS})
WHERE method = 'GET' AND responsecode = '200' GROUP BY 1
"""

STREAM_REQUESTS_PER_HOST_WINDOW = f"""
SELECT window_start, window_end, hostname, CAST(count(*) AS BIGINT) AS request_count
FROM ({_windowed(_FIELDS)}) WHERE hostname IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_RATE_ANOMALIES = f"SELECT * FROM ({STREAM_REQUESTS_PER_HOST_WINDOW}) WHERE request_count > 100"

STREAM_STATUS_CODE_TOP = f"""
SELECT window_start, window_end, rank, responsecode, request_count FROM (
  SELECT window_start, window_end, responsecode, request_count,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, responsecode COLLATE "C")
              AS INTEGER) AS rank
  FROM (SELECT window_start, window_end, responsecode, CAST(count(*) AS BIGINT) AS request_count
        FROM ({_windowed(_FIELDS)}) WHERE responsecode IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 3
"""

STREAM_WINDOW_TOP_HOSTS = f"""
SELECT window_start, window_end, rank, hostname, total_bytes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total_bytes DESC, hostname COLLATE "C")
              AS INTEGER) AS rank
  FROM ({STREAM_HOST_BYTES}) WHERE hostname IS NOT NULL AND total_bytes IS NOT NULL
) WHERE rank <= 3
"""

STREAM_REGEX_PARSE = """
WITH r AS (SELECT unnest(string_split(value, ' ')) AS log_entry, timestamp FROM log_lines),
m AS (
  SELECT *, string_split(log_entry, ',') AS p FROM r
  WHERE regexp_matches(log_entry, '^([0-9]+),([^,]+),([0-9]+),([A-Za-z]+),(/[^,]*),([0-9]{3}),([0-9]+|-)$')
)
SELECT TRY_CAST(p[1] AS BIGINT) AS idx, p[2] AS hostname, to_timestamp(TRY_CAST(p[3] AS BIGINT)) AS request_time,
       p[4] AS method, p[5] AS url, CAST(p[6] AS INTEGER) AS responsecode,
       CASE WHEN p[7] = '-' THEN NULL ELSE TRY_CAST(p[7] AS BIGINT) END AS bytes, timestamp AS arrival
FROM m
WHERE TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS BIGINT) <= 9223372036854
  AND (p[7] = '-' OR TRY_CAST(p[7] AS BIGINT) IS NOT NULL)
"""

STREAM_EVENT_TIME_COUNTS = f"""
SELECT to_timestamp(t // 60 * 60) AS window_start, to_timestamp(t // 60 * 60 + 60) AS window_end,
       CAST(count(*) AS BIGINT) AS request_count
FROM (SELECT {_REQUEST_EPOCH} AS t FROM ({_FIELDS})) WHERE t IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATE_RECORDS = f"""
SELECT date_trunc('hour', timestamp) AS arrival_hour, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(*) FILTER (WHERE delay_us > 3000000) AS BIGINT) AS late_count,
       CAST(max(delay_us) AS DOUBLE) / 1000000 AS max_delay_seconds
FROM (SELECT timestamp, CAST(epoch_us(timestamp) AS HUGEINT) - CAST(t AS HUGEINT) * 1000000 AS delay_us
      FROM (SELECT timestamp, {_REQUEST_EPOCH} AS t FROM ({_FIELDS})) WHERE t IS NOT NULL)
GROUP BY 1
"""

STREAM_RATE_BASELINE_ANOMALIES = f"""
WITH c AS (
  SELECT hostname, make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AT TIME ZONE 'UTC' AS window_start,
         CAST(count(*) AS BIGINT) AS request_count
  FROM ({_FIELDS}) WHERE hostname IS NOT NULL GROUP BY 1, 2
), s AS (SELECT hostname, avg(request_count) AS mean_count, stddev_pop(request_count) AS std_count FROM c GROUP BY 1)
SELECT c.hostname, c.window_start, c.request_count, s.mean_count, s.std_count
FROM c JOIN s USING (hostname) WHERE c.request_count > s.mean_count + 3 * s.std_count
"""

STREAM_HOST_SESSIONS = f"""
WITH r AS (SELECT hostname, timestamp, lag(timestamp) OVER (PARTITION BY hostname ORDER BY timestamp) AS before
           FROM ({_FIELDS}) WHERE hostname IS NOT NULL),
     s AS (SELECT hostname, timestamp, count(*) FILTER (before IS NULL OR timestamp - before >= INTERVAL 30 MINUTE)
             OVER (PARTITION BY hostname ORDER BY timestamp) AS visit FROM r)
SELECT hostname, min(timestamp) AS session_start, max(timestamp) AS session_end, CAST(count(*) AS BIGINT) AS request_count
FROM s GROUP BY hostname, visit
"""
