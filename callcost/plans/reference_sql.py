"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark plans.

Each statement reads the input tables as views named ``webhook_files``, ``event_types``,
``spend_index``, ``spend_objects`` and ``spend_downloads`` and states what a report returns
without sharing any code with the Spark plans. The booking fields are read with DuckDB's
JSON path functions (first occurrence of a repeated key, NULL for text that is not JSON).
"""

from __future__ import annotations

_INSTANT_RE = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)'"


def _instant(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {_INSTANT_RE}) THEN try_cast({expr} AS TIMESTAMPTZ) END)"


def _date_prefix(expr: str) -> str:
    return (
        f"CAST(try_strptime(regexp_extract({expr}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:[T ]|$)', 1), '%Y-%m-%d') AS DATE)"
    )


def _iso_date(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"


def _utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


# Booking fields of every landed file, and the booking table (paid-channel creations).
WEBHOOK_CTES = """
WITH docs AS (
  SELECT file_path, modified_at, CASE WHEN json_valid(raw_json) THEN raw_json END AS j
  FROM webhook_files
),
fields AS (
  SELECT file_path, modified_at,
    json_extract_string(j, '$.created_at') AS webhook_received_at,
    json_extract_string(j, '$.event') AS webhook_event_type,
    json_extract_string(j, '$.payload.email') AS invitee_email,
    json_extract_string(j, '$.payload.timezone') AS invitee_timezone,
    json_extract_string(j, '$.payload.scheduled_event.uri') AS event_uri,
    json_extract_string(j, '$.payload.scheduled_event.start_time') AS event_start_time,
    json_extract_string(j, '$.payload.scheduled_event.event_type') AS event_type_uri,
    json_extract_string(j, '$.payload.questions_and_answers[0].answer') AS phone_number,
    json_extract_string(j, '$.payload.tracking.utm_campaign') AS utm_campaign,
    json_extract_string(j, '$.payload.tracking.utm_source') AS utm_source,
    json_extract_string(j, '$.payload.tracking.utm_medium') AS utm_medium,
    json_extract_string(j, '$.payload.uri') AS invitee_uri
  FROM docs
),
paid AS (
  SELECT event_type_uri AS uri, marketing_channel FROM event_types WHERE marketing_channel IS NOT NULL
),
flat AS (
  SELECT f.*, p.marketing_channel AS marketing_campaign
  FROM fields f JOIN paid p ON f.event_type_uri = p.uri
  WHERE f.webhook_event_type = 'invitee.created'
),
cancels AS (
  SELECT f.*, p.marketing_channel
  FROM fields f JOIN paid p ON f.event_type_uri = p.uri
  WHERE f.webhook_event_type = 'invitee.canceled'
),
daily AS (
  SELECT {booking_date} AS booking_date, marketing_campaign AS source, COUNT(*) AS bookings_count
  FROM flat
  WHERE event_start_time IS NOT NULL AND marketing_campaign <> 'other'
  GROUP BY ALL
)
""".format(booking_date=_date_prefix("event_start_time"))

# Spend entries of every raw download past the empty-target mark, read like the Spark plan.
SPEND_CTES = """
WITH raw AS (
  SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM spend_downloads
),
arrays AS (
  SELECT *,
    CASE json_type(j) WHEN 'ARRAY' THEN json_extract(j, '$[*]')
                      WHEN 'OBJECT' THEN [CAST(j AS JSON)] END AS elems
  FROM raw
),
usable AS (
  SELECT * FROM arrays
  WHERE elems IS NOT NULL
    AND list_bool_and(list_transform(elems, lambda x: json_type(x) IN ('OBJECT', 'NULL')))
),
entries_all AS (
  SELECT
    json_extract_string(e, '$.date') AS spend_date,
    json_extract_string(e, '$.channel') AS marketing_channel,
    CASE WHEN json_type(e, '$.spend') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(e, '$.spend') AS DOUBLE) END AS daily_spend,
    source_file, file_url, file_size_bytes, download_timestamp
  FROM (SELECT *, unnest(elems) AS e FROM usable)
),
entries AS (
  SELECT * FROM entries_all WHERE download_timestamp > TIMESTAMPTZ '1900-01-01 00:00:00+00'
),
distinct_spend AS (
  SELECT DISTINCT spend_date, marketing_channel, daily_spend FROM entries
),
day_spend AS (
  SELECT {day} AS day, marketing_channel, SUM(daily_spend) AS spend
  FROM distinct_spend
  WHERE marketing_channel IS NOT NULL AND {day} IS NOT NULL
  GROUP BY ALL
)
""".format(day=_iso_date("spend_date"))


def _both(sql: str) -> str:
    """Both feeds: the webhook CTEs followed by the spend CTEs."""
    return WEBHOOK_CTES + "," + SPEND_CTES.strip()[len("WITH"):] + sql


BOOKINGS_BY_CHANNEL_SQL = WEBHOOK_CTES + """
SELECT marketing_campaign, COUNT(*) AS total_booked_calls FROM flat GROUP BY ALL
"""

DAILY_CALLS_BY_SOURCE_SQL = WEBHOOK_CTES + """
SELECT * FROM daily ORDER BY booking_date DESC NULLS LAST, source
"""

CAMPAIGN_SPEND_FLAT_SQL = SPEND_CTES + """
SELECT spend_date, marketing_channel, daily_spend, source_file, file_url, file_size_bytes, download_timestamp
FROM entries
"""

SPEND_HIGH_WATER_MARK_SQL = SPEND_CTES + """
SELECT MAX(download_timestamp) AS mark FROM entries
"""

DISTINCT_DAILY_SPEND_SQL = SPEND_CTES + """
SELECT * FROM distinct_spend
"""

SPEND_BY_CHANNEL_SQL = SPEND_CTES + """
SELECT marketing_channel, SUM(daily_spend) AS total_spend
FROM distinct_spend WHERE marketing_channel IS NOT NULL GROUP BY ALL
"""

COST_PER_BOOKING_BY_CHANNEL_SQL = _both("""
, spend AS (
  SELECT marketing_channel, SUM(daily_spend) AS total_spend
  FROM distinct_spend WHERE marketing_channel IS NOT NULL GROUP BY ALL
),
booked AS (SELECT marketing_campaign, COUNT(*) AS total_booked_calls FROM flat GROUP BY ALL)
SELECT COALESCE(b.marketing_campaign, s.marketing_channel) AS marketing_channel,
  CAST(b.total_booked_calls AS BIGINT) AS total_booked_calls,
  s.total_spend,
  CASE WHEN b.total_booked_calls > 0 THEN s.total_spend / b.total_booked_calls END AS cost_per_booking
FROM spend s FULL OUTER JOIN booked b ON s.marketing_channel = b.marketing_campaign
ORDER BY cost_per_booking DESC NULLS LAST
""")

DAILY_COST_PER_BOOKING_SQL = _both("""
, calls AS (SELECT booking_date AS day, source AS marketing_channel, bookings_count AS bookings
            FROM daily WHERE booking_date IS NOT NULL)
SELECT COALESCE(s.day, c.day) AS day, COALESCE(s.marketing_channel, c.marketing_channel) AS marketing_channel,
  CAST(c.bookings AS BIGINT) AS bookings, s.spend,
  CASE WHEN c.bookings > 0 THEN s.spend / c.bookings END AS cost_per_booking
FROM day_spend s FULL OUTER JOIN calls c ON s.day = c.day AND s.marketing_channel = c.marketing_channel
""")

WEEKLY_COST_PER_BOOKING_SQL = _both("""
, calls AS (SELECT booking_date AS day, source AS marketing_channel, bookings_count AS bookings
            FROM daily WHERE booking_date IS NOT NULL),
d AS (
  SELECT COALESCE(s.day, c.day) AS day, COALESCE(s.marketing_channel, c.marketing_channel) AS marketing_channel,
    c.bookings, s.spend
  FROM day_spend s FULL OUTER JOIN calls c ON s.day = c.day AND s.marketing_channel = c.marketing_channel
),
w AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, marketing_channel,
    CAST(SUM(bookings) AS BIGINT) AS bookings, SUM(spend) AS spend
  FROM d GROUP BY ALL
)
SELECT *, CASE WHEN bookings > 0 THEN spend / bookings END AS cost_per_booking FROM w
""")

SPEND_DAYS_WITHOUT_BOOKINGS_SQL = _both("""
, calls AS (SELECT booking_date AS day, source AS marketing_channel, bookings_count AS bookings
            FROM daily WHERE booking_date IS NOT NULL)
SELECT COALESCE(s.day, c.day) AS day, COALESCE(s.marketing_channel, c.marketing_channel) AS marketing_channel,
  CASE WHEN c.day IS NULL THEN 'spend_only' ELSE 'bookings_only' END AS side,
  s.spend, CAST(c.bookings AS BIGINT) AS bookings
FROM day_spend s FULL OUTER JOIN calls c ON s.day = c.day AND s.marketing_channel = c.marketing_channel
WHERE (s.day IS NULL) <> (c.day IS NULL)
""")

BOOKINGS_BY_UTM_SQL = WEBHOOK_CTES + """
, k AS (SELECT marketing_campaign, utm_source, utm_medium, utm_campaign, COUNT(*) AS bookings FROM flat GROUP BY ALL)
SELECT *, bookings / SUM(bookings) OVER (PARTITION BY marketing_campaign) AS share_of_channel FROM k
"""

CANCELLATIONS_BY_CHANNEL_DAY_SQL = WEBHOOK_CTES + """
SELECT {day} AS cancel_date, marketing_channel,
  COUNT(*) AS cancellations, COUNT(DISTINCT invitee_uri) AS distinct_invitees
FROM cancels GROUP BY ALL
""".format(day=_utc_date(_instant("webhook_received_at")))

NET_BOOKINGS_BY_CHANNEL_SQL = WEBHOOK_CTES + """
, c AS (SELECT DISTINCT invitee_uri FROM cancels WHERE invitee_uri IS NOT NULL)
SELECT marketing_campaign, COUNT(*) AS deliveries,
  COUNT(DISTINCT invitee_uri) AS distinct_invitees,
  COUNT(DISTINCT CASE WHEN invitee_uri IN (SELECT invitee_uri FROM c) THEN invitee_uri END) AS canceled_invitees,
  COUNT(DISTINCT invitee_uri)
    - COUNT(DISTINCT CASE WHEN invitee_uri IN (SELECT invitee_uri FROM c) THEN invitee_uri END) AS net_invitees
FROM flat GROUP BY ALL
"""

BOOKING_LEAD_TIME_BY_CHANNEL_SQL = WEBHOOK_CTES + """
, l AS (SELECT marketing_campaign,
          (epoch_us({start}) - epoch_us({created})) / 3600000000.0 AS lead_hours FROM flat)
SELECT marketing_campaign, COUNT(*) AS bookings, COUNT(lead_hours) AS usable,
  AVG(lead_hours) AS avg_lead_hours, MIN(lead_hours) AS min_lead_hours, MAX(lead_hours) AS max_lead_hours
FROM l GROUP BY ALL HAVING COUNT(lead_hours) > 0
""".format(start=_instant("event_start_time"), created=_instant("webhook_received_at"))

BOOKINGS_BY_WEEKDAY_HOUR_SQL = WEBHOOK_CTES + """
, s AS (SELECT marketing_campaign, timezone('UTC', {start}) AS t FROM flat)
SELECT marketing_campaign, CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
  COUNT(*) AS bookings
FROM s WHERE t IS NOT NULL GROUP BY ALL
""".format(start=_instant("event_start_time"))

BOOKINGS_BY_TIMEZONE_SQL = WEBHOOK_CTES + """
SELECT invitee_timezone, marketing_campaign, COUNT(*) AS bookings, COUNT(DISTINCT invitee_uri) AS distinct_invitees
FROM flat GROUP BY ALL
"""

TOP_MEETINGS_BY_BOOKINGS_SQL = WEBHOOK_CTES + """
, m AS (
  SELECT event_uri, MIN(marketing_campaign) AS marketing_campaign, COUNT(*) AS bookings,
    COUNT(DISTINCT invitee_uri) AS distinct_invitees
  FROM flat WHERE event_uri IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, event_uri) AS INTEGER) AS rank,
  event_uri, marketing_campaign, bookings, distinct_invitees
FROM m ORDER BY bookings DESC, event_uri LIMIT 10
"""

BOOKINGS_BY_EMAIL_DOMAIN_SQL = WEBHOOK_CTES + """
, e AS (SELECT marketing_campaign, lower(regexp_replace(invitee_email, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS email FROM flat)
SELECT CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1) END AS domain,
  marketing_campaign, COUNT(*) AS bookings, COUNT(DISTINCT email) AS distinct_emails
FROM e GROUP BY ALL
"""

ROLLING_7DAY_BOOKINGS_SQL = WEBHOOK_CTES + """
, d AS (SELECT source, booking_date AS day, bookings_count FROM daily WHERE booking_date IS NOT NULL),
span AS (SELECT source, MIN(day) AS lo, MAX(day) AS hi FROM d GROUP BY ALL),
cal AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (
  SELECT cal.source, cal.day, CAST(COALESCE(d.bookings_count, 0) AS BIGINT) AS bookings
  FROM cal LEFT JOIN d ON cal.source = d.source AND cal.day = d.day
)
SELECT source, day, bookings,
  CAST(SUM(bookings) OVER (PARTITION BY source ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
    AS bookings_7d
FROM filled
"""

BOOKING_DEDUP_SQL = WEBHOOK_CTES + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invitee_uri ORDER BY modified_at, file_path) AS rn,
    COUNT(*) OVER (PARTITION BY invitee_uri) AS n
  FROM flat WHERE invitee_uri IS NOT NULL
)
SELECT invitee_uri, marketing_campaign, event_uri, event_start_time, utm_source, utm_campaign, n AS deliveries
FROM ranked WHERE rn = 1
UNION ALL
SELECT invitee_uri, marketing_campaign, event_uri, event_start_time, utm_source, utm_campaign, 1 AS deliveries
FROM flat WHERE invitee_uri IS NULL
"""

EVENT_TYPE_COVERAGE_SQL = WEBHOOK_CTES + """
, u AS (
  SELECT event_type_uri, COUNT(*) AS files,
    CAST(SUM(CASE WHEN webhook_event_type = 'invitee.created' THEN 1 ELSE 0 END) AS BIGINT) AS created_files
  FROM fields GROUP BY ALL
)
SELECT u.event_type_uri, COALESCE(e.marketing_channel, 'other') AS marketing_channel,
  e.event_type_uri IS NOT NULL AS in_catalog, u.files, u.created_files
FROM u LEFT JOIN event_types e ON u.event_type_uri = e.event_type_uri
"""

WEBHOOK_ARRIVAL_LAG_SQL = WEBHOOK_CTES + """
, l AS (
  SELECT {landing} AS landing_date,
    (epoch_us(modified_at) - epoch_us({created})) / 1000000.0 AS lag
  FROM fields
)
SELECT landing_date, COUNT(*) AS files,
  CAST(SUM(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late_1h,
  CAST(SUM(CASE WHEN lag > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_1d,
  CAST(SUM(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early,
  MAX(lag) AS max_lag_seconds, AVG(lag) AS avg_lag_seconds
FROM l WHERE lag IS NOT NULL GROUP BY ALL
""".format(landing=_utc_date("modified_at"), created=_instant("webhook_received_at"))

WEBHOOK_REDELIVERIES_SQL = """
WITH f AS (SELECT * FROM webhook_files WHERE NOT regexp_full_match(raw_json, '\\s*'))
SELECT sha256(raw_json) AS raw_json_sha256, COUNT(*) AS copies,
  arg_min(file_path, (modified_at, file_path)) AS first_path,
  arg_min(file_path, (-epoch_us(modified_at), file_path)) AS last_path,
  MIN(modified_at) AS first_landed, MAX(modified_at) AS last_landed
FROM f GROUP BY raw_json HAVING COUNT(*) >= 2
"""

SPEND_RESTATEMENTS_SQL = SPEND_CTES + """
, d AS (SELECT DISTINCT spend_date, marketing_channel, daily_spend FROM entries
        WHERE marketing_channel IS NOT NULL AND daily_spend IS NOT NULL)
SELECT spend_date, marketing_channel, list_sort(list(daily_spend)) AS amounts,
  MIN(daily_spend) AS min_spend, MAX(daily_spend) AS max_spend, SUM(daily_spend) AS counted_total
FROM d GROUP BY ALL HAVING COUNT(*) >= 2
"""

SPEND_REPEAT_DOWNLOADS_SQL = """
SELECT file_url, COUNT(*) AS downloads, COUNT(DISTINCT raw_json) AS distinct_texts,
  CAST(SUM(CASE WHEN is_fallback_generated THEN 1 ELSE 0 END) AS BIGINT) AS fallback_downloads,
  MIN(download_timestamp) AS first_download, MAX(download_timestamp) AS last_download
FROM spend_downloads GROUP BY ALL
"""

SPEND_ENTRY_ANOMALIES_SQL = SPEND_CTES + """
SELECT spend_date, marketing_channel, daily_spend, source_file, download_timestamp,
  CASE WHEN marketing_channel IS NULL THEN 'null_channel'
       WHEN daily_spend IS NULL THEN 'null_spend'
       WHEN daily_spend < 0 THEN 'negative_spend'
       WHEN {d} IS NULL THEN 'bad_date' END AS reason
FROM entries
WHERE marketing_channel IS NULL OR daily_spend IS NULL OR daily_spend < 0 OR {d} IS NULL
""".format(d=_iso_date("spend_date"))

SPEND_BY_ACCOUNT_CHANNEL_SQL = SPEND_CTES + """
, d AS (SELECT DISTINCT regexp_extract(file_url, '^(.*/)', 1) AS account, spend_date, marketing_channel, daily_spend
        FROM entries WHERE marketing_channel IS NOT NULL)
SELECT account, marketing_channel, SUM(daily_spend) AS total_spend, COUNT(DISTINCT spend_date) AS days
FROM d GROUP BY ALL
"""

SPEND_INGEST_AUDIT_SQL = """
SELECT COUNT(*) AS total_files, CAST(SUM(file_size_bytes) AS BIGINT) AS total_size_bytes,
  SUM(file_size_bytes) / 1024.0 / 1024.0 AS total_size_mb,
  CAST(SUM(CASE WHEN is_fallback_generated THEN 1 ELSE 0 END) AS BIGINT) AS fallback_files
FROM spend_downloads
"""

# Index fetches: success, account base URL, and the listed entries.
INDEX_CTES = """
WITH valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM spend_index
),
fetches AS (
  SELECT *, regexp_extract(index_url, '^(.*/)', 1) AS base,
    http_status = 200 AND COALESCE(json_type(jb) = 'OBJECT', false) AS ok
  FROM valid
),
listed AS (
  SELECT fetch_id, account_id, fetched_at, base,
    unnest(CASE WHEN ok AND json_type(jb, '$.files') = 'ARRAY' THEN json_extract(jb, '$.files[*]') END) AS e
  FROM fetches
),
index_manifest AS (
  SELECT fetch_id, account_id,
    json_extract_string(e, '$.name') AS name,
    COALESCE(json_extract_string(e, '$.url'), base || json_extract_string(e, '$.name')) AS url,
    json_extract_string(e, '$.last_modified') AS last_modified,
    COALESCE(json_type(e, '$.fallback_generated') = 'BOOLEAN'
             AND json_extract_string(e, '$.fallback_generated') = 'true', false) AS is_fallback_generated,
    fetched_at
  FROM listed
),
fallback_manifest AS (
  SELECT fetch_id, account_id, CAST(k AS INTEGER) AS days_back,
    'spend_data_' || strftime(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(k AS INTEGER), '%Y-%m-%d') || '.json' AS name,
    base || 'spend_data_' || strftime(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(k AS INTEGER), '%Y-%m-%d') || '.json' AS url,
    true AS is_fallback_generated, fetched_at
  FROM fetches, range(1, 8) AS r(k) WHERE NOT ok
),
manifest AS (
  SELECT fetch_id, account_id, name, url, is_fallback_generated, fetched_at FROM index_manifest
  UNION ALL
  SELECT fetch_id, account_id, name, url, is_fallback_generated, fetched_at FROM fallback_manifest
),
fetched AS (
  SELECT m.*,
    CASE WHEN m.name IS NULL THEN 'no_name' WHEN o.object_url IS NULL THEN 'not_found' END AS error,
    CASE WHEN m.name IS NOT NULL AND o.object_url IS NOT NULL THEN o.body END AS body
  FROM manifest m LEFT JOIN spend_objects o ON o.object_url = m.url AND o.last_modified <= m.fetched_at
)
"""

SPEND_INDEX_MANIFEST_SQL = INDEX_CTES + """
SELECT fetch_id, account_id, name, url, last_modified, is_fallback_generated FROM index_manifest
"""

SPEND_FALLBACK_MANIFEST_SQL = INDEX_CTES + """
SELECT fetch_id, account_id, days_back, name, url, is_fallback_generated FROM fallback_manifest
"""

SPEND_FILE_FETCH_SQL = INDEX_CTES + """
SELECT fetch_id, name, url, is_fallback_generated, body, error FROM fetched
"""

SPEND_INGEST_RUN_SQL = INDEX_CTES + """
SELECT body AS raw_json, name AS source_file, url AS file_url, CAST(length(body) AS BIGINT) AS file_size_bytes,
  fetched_at AS download_timestamp, is_fallback_generated
FROM fetched WHERE error IS NULL
"""

SPEND_INDEX_HEALTH_SQL = """
WITH valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM spend_index
),
f AS (
  SELECT *, http_status = 200 AND COALESCE(json_type(jb) = 'OBJECT', false) AS ok,
    CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.files') = 'ARRAY'
         THEN json_array_length(jb, '$.files') END AS n_files
  FROM valid
)
SELECT account_id, COUNT(*) AS fetches,
  COUNT(*) FILTER (WHERE NOT ok) AS failed,
  COUNT(*) FILTER (WHERE ok AND COALESCE(n_files, 0) = 0) AS empty_listings,
  MAX(fetched_at) FILTER (WHERE ok) AS last_success_at,
  CAST(arg_max(http_status, (fetched_at, fetch_id)) AS INTEGER) AS last_status
FROM f GROUP BY ALL
"""

SPEND_OBJECTS_NEVER_DOWNLOADED_SQL = """
WITH latest AS (SELECT MAX(download_timestamp) AS t FROM spend_downloads)
SELECT o.object_url, o.account_id, o.object_name, o.last_modified,
  CASE WHEN l.t >= o.last_modified
       THEN CAST(floor((epoch_us(l.t) - epoch_us(o.last_modified)) / 86400000000.0) AS INTEGER) END AS days_waiting
FROM spend_objects o, latest l
WHERE o.object_url NOT IN (SELECT file_url FROM spend_downloads WHERE file_url IS NOT NULL)
"""

def _field_completeness_sql() -> str:
    from callcost.schemas import WEBHOOK_PATHS

    extracted = ",\n    ".join(f"json_extract_string(j, '{p}') AS {n}" for n, p in WEBHOOK_PATHS)
    counts = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS field, COUNT(*) AS files_total, COUNT({n}) AS files_non_null, "
        f"COUNT(*) FILTER (WHERE is_booking) AS bookings_total, "
        f"COUNT({n}) FILTER (WHERE is_booking) AS bookings_non_null FROM b"
        for n, _ in WEBHOOK_PATHS
    )
    return f"""
WITH docs AS (SELECT CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM webhook_files),
f AS (SELECT
    {extracted}
  FROM docs),
b AS (
  SELECT f.*, COALESCE(f.webhook_event_type = 'invitee.created' AND e.marketing_channel IS NOT NULL, false)
    AS is_booking
  FROM f LEFT JOIN event_types e ON f.event_type_uri = e.event_type_uri
)
{counts}
"""


WEBHOOK_FIELD_COMPLETENESS_SQL = _field_completeness_sql()

SPEND_CHANNEL_VARIANTS_SQL = SPEND_CTES + """
, known AS (SELECT DISTINCT marketing_channel AS k FROM event_types WHERE marketing_channel IS NOT NULL),
per AS (SELECT marketing_channel, COUNT(*) AS entries, SUM(daily_spend) AS total_spend FROM distinct_spend GROUP BY ALL),
norm AS (SELECT *, lower(regexp_replace(marketing_channel, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS normalized FROM per)
SELECT marketing_channel, normalized,
  COALESCE(normalized IN (SELECT k FROM known), false) AS matches_known_after_normalizing, entries, total_spend
FROM norm
WHERE marketing_channel IS NULL OR marketing_channel NOT IN (SELECT k FROM known)
"""

_LATEST_CTE = """
, eligible AS (
  SELECT * FROM entries
  WHERE download_timestamp IS NOT NULL AND marketing_channel IS NOT NULL AND daily_spend IS NOT NULL
),
latest AS (
  SELECT spend_date, marketing_channel,
    arg_max({'daily_spend': daily_spend, 'download_timestamp': download_timestamp, 'source_file': source_file},
            (download_timestamp, source_file, daily_spend)) AS w,
    COUNT(DISTINCT daily_spend) AS versions
  FROM eligible GROUP BY ALL
)
"""

SPEND_LATEST_BY_DAY_SQL = SPEND_CTES + _LATEST_CTE + """
SELECT spend_date, marketing_channel, w.daily_spend AS daily_spend, w.download_timestamp AS download_timestamp,
  w.source_file AS source_file, versions
FROM latest
"""

COST_PER_BOOKING_LATEST_SPEND_SQL = _both(_LATEST_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invitee_uri ORDER BY modified_at, file_path) AS rn FROM flat
),
kept AS (SELECT marketing_campaign FROM ranked WHERE invitee_uri IS NULL OR rn = 1),
booked AS (SELECT marketing_campaign, COUNT(*) AS bookings FROM kept GROUP BY ALL),
spend AS (SELECT marketing_channel, SUM(w.daily_spend) AS total_spend FROM latest GROUP BY ALL)
SELECT COALESCE(s.marketing_channel, b.marketing_campaign) AS marketing_channel,
  CAST(b.bookings AS BIGINT) AS bookings, s.total_spend,
  CASE WHEN b.bookings > 0 THEN s.total_spend / b.bookings END AS cost_per_booking
FROM spend s FULL OUTER JOIN booked b ON s.marketing_channel = b.marketing_campaign
""")

INVITEE_CURRENT_STATE_SQL = WEBHOOK_CTES + """
, ev AS (
  SELECT f.*, CASE WHEN webhook_event_type = 'invitee.canceled' THEN 1 ELSE 0 END AS is_cancel,
    COALESCE(epoch_us({created}), -9223372036854775807) AS t
  FROM fields f
  WHERE webhook_event_type IN ('invitee.created', 'invitee.canceled') AND invitee_uri IS NOT NULL
),
won AS (
  SELECT invitee_uri, COUNT(*) AS deliveries,
    arg_max({{'state': CASE WHEN is_cancel = 1 THEN 'canceled' ELSE 'booked' END, 'event_uri': event_uri,
              'event_start_time': event_start_time, 'invitee_email': invitee_email,
              'event_type_uri': event_type_uri, 'last_event_at': webhook_received_at}},
            (t, is_cancel, file_path)) AS w
  FROM ev GROUP BY invitee_uri
)
SELECT invitee_uri, w.state AS state, w.event_uri AS event_uri, w.event_start_time AS event_start_time,
  w.invitee_email AS invitee_email, w.event_type_uri AS event_type_uri,
  COALESCE(e.marketing_channel, 'other') AS marketing_channel, deliveries, w.last_event_at AS last_event_at
FROM won LEFT JOIN event_types e ON won.w.event_type_uri = e.event_type_uri
""".format(created=_instant("webhook_received_at"))

CANCELLATION_RATE_BY_CHANNEL_WEEK_SQL = WEBHOOK_CTES + """
, booked AS (
  SELECT DISTINCT CAST(date_trunc('week', {d}) AS DATE) AS week_start, marketing_campaign, invitee_uri
  FROM flat WHERE {d} IS NOT NULL AND invitee_uri IS NOT NULL
),
c AS (SELECT DISTINCT invitee_uri FROM cancels WHERE invitee_uri IS NOT NULL)
SELECT week_start, marketing_campaign, COUNT(*) AS booked_invitees,
  COUNT(c.invitee_uri) AS canceled_invitees, COUNT(c.invitee_uri) / COUNT(*) AS cancellation_rate
FROM booked LEFT JOIN c ON booked.invitee_uri = c.invitee_uri
GROUP BY ALL
""".format(d=_date_prefix("event_start_time"))

SPEND_FILE_QUARANTINE_SQL = """
WITH raw AS (
  SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM spend_downloads
),
typed AS (
  SELECT *, json_type(j) AS kind,
    CASE json_type(j) WHEN 'ARRAY' THEN json_extract(j, '$[*]') END AS elems
  FROM raw
)
SELECT source_file, file_url, download_timestamp, is_fallback_generated,
  CASE WHEN regexp_full_match(raw_json, '[[:space:]]*') THEN 'empty'
       WHEN j IS NULL THEN 'not_json'
       WHEN kind = 'ARRAY' AND len(elems) = 0 THEN 'empty_array'
       WHEN kind = 'ARRAY' THEN 'bad_element'
       ELSE 'not_array' END AS reason
FROM typed
WHERE j IS NULL
   OR kind NOT IN ('ARRAY', 'OBJECT')
   OR (kind = 'ARRAY' AND (len(elems) = 0
       OR NOT list_bool_and(list_transform(elems, lambda x: json_type(x) IN ('OBJECT', 'NULL')))))
"""

SPEND_FETCH_FAILURES_SQL = INDEX_CTES + """
SELECT fetch_id, account_id, bool_or(is_fallback_generated) AS is_fallback,
  COUNT(*) AS listed, COUNT(*) FILTER (WHERE error IS NULL) AS fetched,
  COUNT(*) FILTER (WHERE error IS NOT NULL) AS failed,
  COALESCE(list(name ORDER BY name NULLS FIRST) FILTER (WHERE error IS NOT NULL), []) AS failed_names
FROM fetched GROUP BY fetch_id, account_id
"""

WEBHOOK_QUARANTINE_SQL = """
WITH v AS (
  SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM webhook_files
),
f AS (
  SELECT *, json_type(j) AS kind FROM v
)
SELECT file_path,
  CASE WHEN regexp_full_match(raw_json, '[[:space:]]*') THEN 'empty'
       WHEN kind IS NULL THEN 'not_json'
       WHEN kind <> 'OBJECT' THEN 'not_object'
       ELSE 'no_event' END AS reason,
  file_size_bytes, modified_at
FROM f
WHERE regexp_full_match(raw_json, '[[:space:]]*') OR kind IS NULL OR kind <> 'OBJECT'
   OR COALESCE(json_type(j, '$.event'), 'NULL') <> 'VARCHAR'
"""

MONTHLY_LAYER_REFRESH_SQL = _both("""
, days AS (
  SELECT modified_at AS t FROM webhook_files UNION ALL SELECT download_timestamp FROM spend_downloads
),
refreshes AS (
  SELECT DISTINCT timezone('UTC', date_trunc('month', timezone('UTC', t)) + INTERVAL 1 MONTH) AS refreshed_at
  FROM days WHERE t IS NOT NULL
),
booked AS (
  SELECT refreshed_at, marketing_campaign AS marketing_channel, COUNT(*) AS total_booked_calls
  FROM refreshes JOIN flat ON modified_at < refreshed_at GROUP BY ALL
),
spent AS (
  SELECT refreshed_at, marketing_channel, SUM(daily_spend) AS total_spend
  FROM (SELECT DISTINCT refreshed_at, spend_date, marketing_channel, daily_spend
        FROM refreshes JOIN entries ON download_timestamp < refreshed_at)
  WHERE marketing_channel IS NOT NULL GROUP BY ALL
)
SELECT refreshed_at, marketing_channel, CAST(total_booked_calls AS BIGINT) AS total_booked_calls, total_spend,
  CASE WHEN total_booked_calls > 0 THEN total_spend / total_booked_calls END AS cost_per_booking
FROM booked FULL OUTER JOIN spent USING (refreshed_at, marketing_channel)
""")

# The archive's checksums and data files are left to hand-worked tests: DuckDB has no CRC-32.
RAW_WEBHOOKS_DAYS_SQL = """
SELECT {day} AS landing_date, COUNT(*) AS files, CAST(SUM(file_size_bytes) AS BIGINT) AS total_bytes
FROM webhook_files GROUP BY ALL
""".format(day=_utc_date("modified_at"))

COST_PER_BOOKING_STREAM_SQL = COST_PER_BOOKING_BY_CHANNEL_SQL.replace(
    "SELECT DISTINCT spend_date, marketing_channel, daily_spend FROM entries\n",
    "SELECT DISTINCT spend_date, marketing_channel, daily_spend FROM entries_all\n")

INVITEE_IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE" + WEBHOOK_CTES.strip()[len("WITH"):] + """,
people AS (
  SELECT DISTINCT invitee_uri,
    NULLIF(lower(regexp_replace(invitee_email, '^[[:space:]]+|[[:space:]]+$', '', 'g')), '') AS email,
    regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
  FROM flat WHERE invitee_uri IS NOT NULL
),
keyed AS (
  SELECT invitee_uri, 'e:' || email AS k FROM people WHERE email IS NOT NULL
  UNION
  SELECT invitee_uri, 'p:' || digits AS k FROM people WHERE length(digits) BETWEEN 7 AND 15
),
usable AS (SELECT k FROM keyed GROUP BY k HAVING COUNT(DISTINCT invitee_uri) <= 20),
links AS (
  SELECT DISTINCT a.invitee_uri AS src, b.invitee_uri AS dst
  FROM keyed a JOIN keyed b ON a.k = b.k
  WHERE a.k IN (SELECT k FROM usable)
),
nodes AS (SELECT DISTINCT invitee_uri FROM people),
reach(node, root) AS (
  SELECT invitee_uri, invitee_uri FROM nodes
  UNION
  SELECT l.dst, reach.root FROM reach JOIN links l ON reach.node = l.src
),
labelled AS (SELECT node, MIN(root) AS cluster_id FROM reach GROUP BY node)
SELECT node AS invitee_uri, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM labelled
"""

TOUCH_ATTRIBUTION_BY_CHANNEL_SQL = INVITEE_IDENTITY_CLUSTERS_SQL.rsplit("SELECT node AS invitee_uri", 1)[0] + """,
kept AS (
  SELECT invitee_uri, marketing_campaign, {created} AS made
  FROM flat WHERE invitee_uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY modified_at, file_path) = 1
),
touches AS (
  SELECT cluster_id, marketing_campaign AS marketing_channel,
    row_number() OVER (PARTITION BY cluster_id ORDER BY made NULLS LAST, invitee_uri) AS place,
    COUNT(*) OVER (PARTITION BY cluster_id) AS n
  FROM kept JOIN labelled ON node = invitee_uri
)
SELECT marketing_channel, COUNT(DISTINCT cluster_id) AS persons, COUNT(*) FILTER (place = 1) AS first_touch,
  COUNT(*) FILTER (place = n) AS last_touch, SUM(1.0::DOUBLE / n) AS linear_credit
FROM touches GROUP BY ALL
""".format(created=_instant("webhook_received_at"))

BOOKING_FUNNEL_BY_CHANNEL_SQL = WEBHOOK_CTES + """
, cohort AS (
  SELECT invitee_uri, marketing_campaign, {day} AS day FROM flat WHERE invitee_uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY modified_at, file_path) = 1
),
moved AS (
  SELECT json_extract_string(j, '$.payload.uri') AS uri FROM docs
  WHERE json_extract_string(j, '$.event') IN ('invitee.created', 'invitee.canceled')
    AND json_extract_string(j, '$.payload.rescheduled') = 'true'
),
absent AS (
  SELECT json_extract_string(j, '$.payload.uri') AS uri
  FROM (SELECT CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM no_show_files)
  WHERE json_extract_string(j, '$.event') = 'invitee_no_show.created'
)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, marketing_campaign AS marketing_channel, COUNT(*) AS bookings,
  COUNT(*) FILTER (invitee_uri IN (SELECT invitee_uri FROM fields
    WHERE webhook_event_type = 'invitee.canceled' AND invitee_uri IS NOT NULL)) AS canceled,
  COUNT(*) FILTER (invitee_uri IN (SELECT uri FROM moved WHERE uri IS NOT NULL)) AS rescheduled,
  COUNT(*) FILTER (invitee_uri IN (SELECT uri FROM absent WHERE uri IS NOT NULL)) AS no_shows
FROM cohort GROUP BY ALL
""".format(day=_date_prefix("event_start_time"))

SPEND_FETCH_RETRY_REPORT_SQL = INDEX_CTES + """
, failed AS (SELECT url, MIN(fetched_at) AS first_failed_at FROM fetched WHERE error = 'not_found' GROUP BY url),
arrived AS (
  SELECT url, first_failed_at, MIN(fetched_at) AS arrived_at FROM failed JOIN fetched USING (url)
  WHERE error IS NULL AND fetched_at > first_failed_at GROUP BY ALL
)
SELECT a.url, first_failed_at, arrived_at, COUNT(DISTINCT fetch_id) AS failed_runs,
  (epoch_us(arrived_at) - epoch_us(first_failed_at)) / 3600000000.0::DOUBLE AS delay_hours,
  CAST({arrived} - CAST(try_strptime(regexp_extract(a.url, '(?:^|/)spend_data_(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1),
    '%Y-%m-%d') AS DATE) AS INTEGER) AS lookback_days
FROM arrived a JOIN fetched f ON f.url = a.url AND error = 'not_found' AND fetched_at < arrived_at GROUP BY ALL
""".format(arrived=_utc_date("arrived_at"))

# The reasons are those of the two quarantine statements.
LAYER_RECONCILIATION_SQL = _both("""
, held AS ({webhook_quarantine}),
refused AS ({spend_quarantine}),
fates AS (
  SELECT 'webhook' AS feed, {landed} AS landed_on,
    COALESCE(reason, CASE WHEN webhook_event_type IS DISTINCT FROM 'invitee.created' THEN 'other_event'
                          WHEN uri IS NOT NULL THEN 'loaded' ELSE 'unmapped_type' END) AS fate,
    COUNT(*) AS files
  FROM fields LEFT JOIN (SELECT file_path, reason FROM held) USING (file_path) LEFT JOIN paid ON event_type_uri = uri GROUP BY ALL
  UNION ALL
  SELECT 'spend', {downloaded}, CASE WHEN download_timestamp > TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN 'loaded' ELSE 'not_loaded' END,
    COUNT(*)
  FROM usable WHERE len(elems) > 0 GROUP BY ALL
  UNION ALL
  SELECT 'spend', {downloaded}, reason, COUNT(*) FROM refused GROUP BY ALL
),
entry_rows AS (SELECT {downloaded} AS landed_on, COUNT(*) AS n FROM entries GROUP BY ALL)
SELECT feed, f.landed_on, fate, files,
  CAST(CASE WHEN fate <> 'loaded' THEN 0 WHEN feed = 'webhook' THEN files ELSE n END AS BIGINT) AS silver_rows
FROM fates f LEFT JOIN entry_rows e ON f.feed = 'spend' AND f.landed_on IS NOT DISTINCT FROM e.landed_on
""".format(webhook_quarantine=WEBHOOK_QUARANTINE_SQL, spend_quarantine=SPEND_FILE_QUARANTINE_SQL,
           landed=_utc_date("modified_at"), downloaded=_utc_date("download_timestamp")))

COST_PER_BOOKING_BY_UTM_CAMPAIGN_SQL = WEBHOOK_CTES + """
, bodies AS (SELECT CASE WHEN json_valid(body) THEN body END AS j FROM campaign_spend_objects),
arrays AS (
  SELECT CASE json_type(j) WHEN 'ARRAY' THEN json_extract(j, '$[*]') WHEN 'OBJECT' THEN [CAST(j AS JSON)] END AS elems FROM bodies
),
campaign_entries AS (
  SELECT unnest(elems) AS e FROM arrays
  WHERE elems IS NOT NULL AND list_bool_and(list_transform(elems, lambda x: json_type(x) IN ('OBJECT', 'NULL')))
),
spent AS (
  SELECT lower(trim(json_extract_string(e, '$.utm_campaign'))) AS utm_campaign,
    SUM(CASE WHEN json_type(e, '$.spend') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        THEN CAST(json_extract(e, '$.spend') AS DOUBLE) END) AS total_spend
  FROM campaign_entries GROUP BY ALL
),
booked AS (SELECT lower(trim(utm_campaign)) AS utm_campaign, COUNT(*) AS total_booked_calls FROM flat GROUP BY ALL)
SELECT utm_campaign, total_booked_calls, total_spend, total_spend / total_booked_calls AS cost_per_booking
FROM (SELECT * FROM booked WHERE utm_campaign <> '') FULL OUTER JOIN (SELECT * FROM spent WHERE utm_campaign <> '') USING (utm_campaign)
"""

BOOKING_ANSWERS_SQL = WEBHOOK_CTES + """
, answered AS (
  SELECT file_path, invitee_uri, marketing_campaign, json_extract(j, '$.payload.questions_and_answers[*]') AS elems
  FROM flat JOIN docs USING (file_path) WHERE json_type(j, '$.payload.questions_and_answers') = 'ARRAY'
),
numbered AS (SELECT *, unnest(range(len(elems))) AS i FROM answered)
SELECT file_path, invitee_uri, marketing_campaign AS marketing_channel, CAST(i AS INTEGER) AS position,
  json_extract_string(elems[i + 1], '$.question') AS question, json_extract_string(elems[i + 1], '$.answer') AS answer
FROM numbered
"""

REFERENCE_SQL: dict[str, str] = {
    "cost_per_booking_by_utm_campaign": COST_PER_BOOKING_BY_UTM_CAMPAIGN_SQL,
    "booking_answers": BOOKING_ANSWERS_SQL,
    "touch_attribution_by_channel": TOUCH_ATTRIBUTION_BY_CHANNEL_SQL,
    "booking_funnel_by_channel": BOOKING_FUNNEL_BY_CHANNEL_SQL,
    "spend_fetch_retry_report": SPEND_FETCH_RETRY_REPORT_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "cost_per_booking_stream": COST_PER_BOOKING_STREAM_SQL,
    "monthly_layer_refresh": MONTHLY_LAYER_REFRESH_SQL,
    "invitee_identity_clusters": INVITEE_IDENTITY_CLUSTERS_SQL,
    "spend_file_quarantine": SPEND_FILE_QUARANTINE_SQL,
    "spend_fetch_failures": SPEND_FETCH_FAILURES_SQL,
    "webhook_quarantine": WEBHOOK_QUARANTINE_SQL,
    "cancellation_rate_by_channel_week": CANCELLATION_RATE_BY_CHANNEL_WEEK_SQL,
    "spend_channel_variants": SPEND_CHANNEL_VARIANTS_SQL,
    "spend_latest_by_day": SPEND_LATEST_BY_DAY_SQL,
    "cost_per_booking_latest_spend": COST_PER_BOOKING_LATEST_SPEND_SQL,
    "invitee_current_state": INVITEE_CURRENT_STATE_SQL,
    "webhook_field_completeness": WEBHOOK_FIELD_COMPLETENESS_SQL,
    "bookings_by_channel": BOOKINGS_BY_CHANNEL_SQL,
    "daily_calls_by_source": DAILY_CALLS_BY_SOURCE_SQL,
    "campaign_spend_flat": CAMPAIGN_SPEND_FLAT_SQL,
    "spend_high_water_mark": SPEND_HIGH_WATER_MARK_SQL,
    "distinct_daily_spend": DISTINCT_DAILY_SPEND_SQL,
    "spend_by_channel": SPEND_BY_CHANNEL_SQL,
    "cost_per_booking_by_channel": COST_PER_BOOKING_BY_CHANNEL_SQL,
    "daily_cost_per_booking": DAILY_COST_PER_BOOKING_SQL,
    "weekly_cost_per_booking": WEEKLY_COST_PER_BOOKING_SQL,
    "spend_days_without_bookings": SPEND_DAYS_WITHOUT_BOOKINGS_SQL,
    "bookings_by_utm": BOOKINGS_BY_UTM_SQL,
    "cancellations_by_channel_day": CANCELLATIONS_BY_CHANNEL_DAY_SQL,
    "net_bookings_by_channel": NET_BOOKINGS_BY_CHANNEL_SQL,
    "booking_lead_time_by_channel": BOOKING_LEAD_TIME_BY_CHANNEL_SQL,
    "bookings_by_weekday_hour": BOOKINGS_BY_WEEKDAY_HOUR_SQL,
    "bookings_by_timezone": BOOKINGS_BY_TIMEZONE_SQL,
    "top_meetings_by_bookings": TOP_MEETINGS_BY_BOOKINGS_SQL,
    "bookings_by_email_domain": BOOKINGS_BY_EMAIL_DOMAIN_SQL,
    "rolling_7day_bookings": ROLLING_7DAY_BOOKINGS_SQL,
    "booking_dedup": BOOKING_DEDUP_SQL,
    "event_type_coverage": EVENT_TYPE_COVERAGE_SQL,
    "webhook_arrival_lag": WEBHOOK_ARRIVAL_LAG_SQL,
    "webhook_redeliveries": WEBHOOK_REDELIVERIES_SQL,
    "spend_restatements": SPEND_RESTATEMENTS_SQL,
    "spend_repeat_downloads": SPEND_REPEAT_DOWNLOADS_SQL,
    "spend_entry_anomalies": SPEND_ENTRY_ANOMALIES_SQL,
    "spend_by_account_channel": SPEND_BY_ACCOUNT_CHANNEL_SQL,
    "spend_ingest_audit": SPEND_INGEST_AUDIT_SQL,
    "spend_index_manifest": SPEND_INDEX_MANIFEST_SQL,
    "spend_fallback_manifest": SPEND_FALLBACK_MANIFEST_SQL,
    "spend_file_fetch": SPEND_FILE_FETCH_SQL,
    "spend_ingest_run": SPEND_INGEST_RUN_SQL,
    "spend_index_health": SPEND_INDEX_HEALTH_SQL,
    "spend_objects_never_downloaded": SPEND_OBJECTS_NEVER_DOWNLOADED_SQL,
    "invitee_state_stream": INVITEE_CURRENT_STATE_SQL,
}
