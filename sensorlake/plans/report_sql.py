"""Reference SQL for the report jobs, written for DuckDB over the landing tables.

Each constant states, as plain SQL over views named ``customer_landing``,
``accelerometer_landing`` and ``step_trainer_landing``, what the job of the
same name returns.  The tests run both and compare the results as bags.  The
column ``user`` is always quoted, since ``user`` alone is a SQL function.
"""

# The consent chain shared by most statements below.
CONSENT_CHAIN = """
WITH customer_trusted AS (
    SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL
), accelerometer_trusted AS (
    SELECT a.* FROM accelerometer_landing a JOIN customer_trusted c ON a."user" = c.email
), customer_curated AS (
    SELECT c.* FROM customer_trusted c
    WHERE EXISTS (SELECT 1 FROM accelerometer_landing a WHERE a."user" = c.email)
), step_trainer_trusted AS (
    SELECT s.* FROM step_trainer_landing s JOIN customer_curated c ON s.serialNumber = c.serialNumber
), training AS (
    SELECT a."user", a.timeStamp, s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z
    FROM step_trainer_trusted s JOIN accelerometer_trusted a ON s.sensorReadingTime = a.timeStamp
), accelerometer_trusted_semi AS (
    SELECT a.* FROM accelerometer_landing a
    WHERE EXISTS (SELECT 1 FROM customer_trusted c WHERE c.email = a."user")
), step_trainer_trusted_semi AS (
    SELECT s.* FROM step_trainer_landing s
    WHERE EXISTS (SELECT 1 FROM customer_curated c WHERE c.serialNumber = s.serialNumber)
), accelerometer_trusted_since_consent AS (
    SELECT a.* FROM accelerometer_landing a
    WHERE EXISTS (SELECT 1 FROM customer_trusted c
                  WHERE c.email = a."user" AND c.shareWithResearchAsOfDate <= a.timeStamp)
), training_semi AS (
    SELECT a."user", a.timeStamp, s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z
    FROM step_trainer_trusted_semi s JOIN accelerometer_trusted_semi a ON s.sensorReadingTime = a.timeStamp
), owner_pairs AS (
    SELECT DISTINCT email, serialNumber FROM customer_curated
    WHERE email IS NOT NULL AND serialNumber IS NOT NULL
), training_owner_matched AS (
    SELECT a."user", a.timeStamp, s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.x, a.y, a.z
    FROM step_trainer_trusted_semi s
    JOIN accelerometer_trusted_semi a ON s.sensorReadingTime = a.timeStamp
    JOIN owner_pairs o ON o.email = a."user" AND o.serialNumber = s.serialNumber
)
"""

CUSTOMER_TRUSTED_SQL = CONSENT_CHAIN + "SELECT * FROM customer_trusted"
CUSTOMER_UNCONSENTED_SQL = "SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NULL"
ACCELEROMETER_TRUSTED_SQL = CONSENT_CHAIN + "SELECT * FROM accelerometer_trusted"
CUSTOMER_CURATED_SQL = CONSENT_CHAIN + "SELECT * FROM customer_curated"
STEP_TRAINER_TRUSTED_SQL = CONSENT_CHAIN + "SELECT * FROM step_trainer_trusted"
TRAINING_SQL = CONSENT_CHAIN + "SELECT * FROM training"
ACCELEROMETER_TRUSTED_SEMI_SQL = CONSENT_CHAIN + "SELECT * FROM accelerometer_trusted_semi"
STEP_TRAINER_TRUSTED_SEMI_SQL = CONSENT_CHAIN + "SELECT * FROM step_trainer_trusted_semi"
ACCELEROMETER_TRUSTED_SINCE_CONSENT_SQL = CONSENT_CHAIN + "SELECT * FROM accelerometer_trusted_since_consent"
TRAINING_SEMI_SQL = CONSENT_CHAIN + "SELECT * FROM training_semi"
TRAINING_OWNER_MATCHED_SQL = CONSENT_CHAIN + "SELECT * FROM training_owner_matched"

READINGS_PER_USER_SQL = CONSENT_CHAIN + """
SELECT "user", count(*) AS total_readings FROM training GROUP BY "user"
"""

SENSOR_MEANS_PER_USER_SQL = CONSENT_CHAIN + """
SELECT "user", avg(x) AS avg_x, avg(y) AS avg_y, avg(z) AS avg_z,
       avg(distanceFromObject) AS avg_distance
FROM training GROUP BY "user"
"""

AXIS_NULL_SUMMARY_SQL = CONSENT_CHAIN + """
SELECT count(*) AS total_records,
       CAST(sum(CASE WHEN x IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_x,
       CAST(sum(CASE WHEN y IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_y,
       CAST(sum(CASE WHEN z IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_z
FROM training
"""

TRAINING_ROWS_PER_SERIAL_SQL = CONSENT_CHAIN + """
SELECT serialNumber, count(*) AS training_rows, count(DISTINCT "user") AS paired_users
FROM training GROUP BY serialNumber
"""

DISTINCT_USERS_SQL = 'SELECT DISTINCT "user" FROM accelerometer_landing'

TABLE_ROW_COUNTS_SQL = CONSENT_CHAIN + """
SELECT 'customer_landing' AS table_name, count(*) AS row_count FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', count(*) FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'customer_trusted', count(*) FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customer_curated', count(*) FROM customer_curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', count(*) FROM training
"""

NON_EMPTY_CHECK_SQL = f"""
SELECT table_name, row_count AS total_rows, row_count > 0 AS passed
FROM ({TABLE_ROW_COUNTS_SQL}) t
"""

COLUMN_NULL_COUNTS_SQL = """
SELECT CAST(count_if("user" IS NULL) AS BIGINT) AS "user",
       CAST(count_if(timeStamp IS NULL) AS BIGINT) AS timeStamp,
       CAST(count_if(x IS NULL) AS BIGINT) AS x,
       CAST(count_if(y IS NULL) AS BIGINT) AS y,
       CAST(count_if(z IS NULL) AS BIGINT) AS z
FROM accelerometer_landing
"""

CONSENT_BREAKDOWN_SQL = """
SELECT count(*) AS total,
       CAST(count_if(shareWithResearchAsOfDate IS NOT NULL) AS BIGINT) AS with_consent,
       CAST(count_if(shareWithResearchAsOfDate IS NULL) AS BIGINT) AS without_consent
FROM customer_landing
"""


def _null_rows(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
            f'CAST(count_if("{c}" IS NULL) AS BIGINT) AS null_count FROM {table}'
        )
    return "\nUNION ALL ".join(parts)


_CUSTOMER_COLS = [
    "customerName", "email", "phone", "birthDay", "serialNumber",
    "registrationDate", "lastUpdateDate", "shareWithResearchAsOfDate", "shareWithPublicAsOfDate",
]
_ACCEL_COLS = ["user", "timeStamp", "x", "y", "z"]
_STEP_COLS = ["sensorReadingTime", "serialNumber", "distanceFromObject"]
_TRAINING_COLS = ["user", "timeStamp", "sensorReadingTime", "serialNumber", "distanceFromObject", "x", "y", "z"]

NULL_PROFILE_SQL = f"""
SELECT table_name, column_name, total_rows, null_count,
       100 * null_count / total_rows AS null_pct,
       100 * null_count / total_rows > 10 AS warning
FROM ({_null_rows('customer_landing', _CUSTOMER_COLS)}
      UNION ALL {_null_rows('accelerometer_landing', _ACCEL_COLS)}
      UNION ALL {_null_rows('step_trainer_landing', _STEP_COLS)}) t
WHERE total_rows > 0
"""

DATA_QUALITY_REPORT_SQL = CONSENT_CHAIN + f""", machine_learning_curated AS (SELECT * FROM training),
counts AS ({_null_rows('customer_trusted', _CUSTOMER_COLS)}
           UNION ALL {_null_rows('machine_learning_curated', _TRAINING_COLS)})
SELECT table_name, total_rows, true AS passed, column_name, null_count,
       100 * null_count / total_rows AS null_pct, 100 * null_count / total_rows > 10 AS warning
FROM counts WHERE total_rows > 0
UNION ALL
SELECT DISTINCT table_name, total_rows, false, NULL, NULL, NULL, NULL FROM counts WHERE total_rows = 0
"""

PRIVACY_AUDIT_SQL = CONSENT_CHAIN + """
SELECT l.landing_total, l.with_consent, l.without_consent, t.trusted_total, t.trusted_unconsented,
       t.trusted_unconsented = 0 AND t.trusted_total = l.with_consent AS passed
FROM (SELECT count(*) AS landing_total,
             CAST(count_if(shareWithResearchAsOfDate IS NOT NULL) AS BIGINT) AS with_consent,
             CAST(count_if(shareWithResearchAsOfDate IS NULL) AS BIGINT) AS without_consent
      FROM customer_landing) l,
     (SELECT count(*) AS trusted_total,
             CAST(count_if(shareWithResearchAsOfDate IS NULL) AS BIGINT) AS trusted_unconsented
      FROM customer_trusted) t
"""

LINEAGE_REPORT_SQL = CONSENT_CHAIN + """
SELECT (SELECT count(*) FROM customer_landing) AS landing_rows,
       (SELECT count(*) FROM customer_landing WHERE shareWithResearchAsOfDate IS NULL) AS unconsented_rows,
       (SELECT count(*) FROM customer_trusted) AS trusted_rows,
       (SELECT count(*) FROM customer_curated) AS curated_rows,
       (SELECT count(*) FROM training) AS training_rows
"""

CRITICAL_FIELD_CHECK_SQL = CONSENT_CHAIN + """
SELECT column_name, null_count, CASE WHEN null_count = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT 'user' AS column_name, CAST(count_if("user" IS NULL) AS BIGINT) AS null_count FROM training
      UNION ALL SELECT 'timeStamp', CAST(count_if(timeStamp IS NULL) AS BIGINT) FROM training
      UNION ALL SELECT 'sensorReadingTime', CAST(count_if(sensorReadingTime IS NULL) AS BIGINT) FROM training
      UNION ALL SELECT 'serialNumber', CAST(count_if(serialNumber IS NULL) AS BIGINT) FROM training) t
"""

PROMOTION_COUNTS_SQL = CONSENT_CHAIN + """
SELECT 'customer' AS entity, (SELECT count(*) FROM customer_landing) AS rows_in,
       (SELECT count(*) FROM customer_trusted) AS rows_out
UNION ALL SELECT 'accelerometer', (SELECT count(*) FROM accelerometer_landing),
       (SELECT count(*) FROM accelerometer_trusted)
UNION ALL SELECT 'step_trainer', (SELECT count(*) FROM step_trainer_landing),
       (SELECT count(*) FROM step_trainer_trusted)
"""

DATA_QUALITY_VALIDATION_SQL = CONSENT_CHAIN + """
SELECT l.landing_total, l.landing_with_consent, l.landing_without_consent,
       t.trusted_total, t.trusted_unconsented,
       t.trusted_unconsented = 0 AND t.trusted_total = l.landing_with_consent AS privacy_passed,
       (SELECT count(*) FROM customer_curated) AS curated_rows,
       m.training_rows, m.null_user, m.null_timeStamp, m.null_sensorReadingTime, m.null_serialNumber
FROM (SELECT count(*) AS landing_total,
             CAST(count_if(shareWithResearchAsOfDate IS NOT NULL) AS BIGINT) AS landing_with_consent,
             CAST(count_if(shareWithResearchAsOfDate IS NULL) AS BIGINT) AS landing_without_consent
      FROM customer_landing) l,
     (SELECT count(*) AS trusted_total,
             CAST(count_if(shareWithResearchAsOfDate IS NULL) AS BIGINT) AS trusted_unconsented
      FROM customer_trusted) t,
     (SELECT count(*) AS training_rows,
             CAST(count_if("user" IS NULL) AS BIGINT) AS null_user,
             CAST(count_if(timeStamp IS NULL) AS BIGINT) AS null_timeStamp,
             CAST(count_if(sensorReadingTime IS NULL) AS BIGINT) AS null_sensorReadingTime,
             CAST(count_if(serialNumber IS NULL) AS BIGINT) AS null_serialNumber
      FROM training) m
"""

CONSENT_VARIANT_COUNTS_SQL = CONSENT_CHAIN + """
SELECT 'accelerometer_trusted' AS variant, count(*) AS row_count FROM accelerometer_trusted
UNION ALL SELECT 'accelerometer_trusted_semi', count(*) FROM accelerometer_trusted_semi
UNION ALL SELECT 'accelerometer_trusted_since_consent', count(*) FROM accelerometer_trusted_since_consent
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'step_trainer_trusted_semi', count(*) FROM step_trainer_trusted_semi
UNION ALL SELECT 'curated_zone_build', count(*) FROM training
UNION ALL SELECT 'training_semi', count(*) FROM training_semi
UNION ALL SELECT 'training_owner_matched', count(*) FROM training_owner_matched
"""

CROSS_USER_PAIRS_SQL = CONSENT_CHAIN + """
SELECT count(*) AS training_rows,
       CAST(count_if(o.email IS NOT NULL) AS BIGINT) AS owner_rows,
       count(*) - CAST(count_if(o.email IS NOT NULL) AS BIGINT) AS cross_user_rows
FROM training t LEFT JOIN owner_pairs o ON o.email = t."user" AND o.serialNumber = t.serialNumber
"""

PRE_CONSENT_READINGS_SQL = CONSENT_CHAIN + """
SELECT a."user", count(*) AS readings,
       CAST(count_if(a.timeStamp IS NOT NULL AND a.timeStamp < e.earliest) AS BIGINT) AS before_consent
FROM accelerometer_landing a
JOIN (SELECT email, min(shareWithResearchAsOfDate) AS earliest FROM customer_trusted
      WHERE email IS NOT NULL GROUP BY email) e ON e.email = a."user"
GROUP BY a."user"
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = CONSENT_CHAIN + """
SELECT d.email, d.records, d.distinct_serials,
       (SELECT count(*) FROM accelerometer_landing a WHERE a."user" = d.email) AS landing_readings
FROM (SELECT email, count(*) AS records, count(DISTINCT serialNumber) AS distinct_serials
      FROM customer_trusted WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2) d
"""

SHARED_SERIAL_AUDIT_SQL = CONSENT_CHAIN + """
SELECT c.serialNumber, c.curated_emails, u.unconsented_emails,
       (SELECT count(*) FROM step_trainer_trusted s WHERE s.serialNumber = c.serialNumber) AS trusted_readings
FROM (SELECT serialNumber, count(DISTINCT email) AS curated_emails FROM customer_curated
      WHERE serialNumber IS NOT NULL GROUP BY serialNumber) c
JOIN (SELECT serialNumber, count(DISTINCT email) AS unconsented_emails FROM customer_landing
      WHERE shareWithResearchAsOfDate IS NULL AND serialNumber IS NOT NULL GROUP BY serialNumber) u
  ON u.serialNumber = c.serialNumber
"""

ORPHAN_READINGS_SQL = """
SELECT 'accelerometer' AS feed,
       CAST(count_if(a."user" IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM customer_landing c WHERE c.email = a."user")) AS BIGINT) AS orphan_rows,
       count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.email = a."user")
                           THEN a."user" END) AS orphan_keys,
       CAST(count_if(a."user" IS NULL) AS BIGINT) AS null_key_rows
FROM accelerometer_landing a
UNION ALL
SELECT 'step_trainer',
       CAST(count_if(s.serialNumber IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM customer_landing c WHERE c.serialNumber = s.serialNumber)) AS BIGINT),
       count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.serialNumber = s.serialNumber)
                           THEN s.serialNumber END),
       CAST(count_if(s.serialNumber IS NULL) AS BIGINT)
FROM step_trainer_landing s
"""

SQL_OVER_VIEWS_SQL = CONSENT_CHAIN + """
SELECT "user", count(*) AS readings FROM accelerometer_trusted GROUP BY "user"
"""

# Stored and published copies read back unchanged.
PARQUET_ROUND_TRIP_SQL = "SELECT * FROM customer_landing"
CSV_EXPORT_SQL = TRAINING_SQL
CURATED_ZONE_BUILD_SQL = TRAINING_SQL
CATALOG_SCAN_SQL = CUSTOMER_TRUSTED_SQL
CATALOG_SINK_SQL = ACCELEROMETER_TRUSTED_SQL

CATALOG_SINK_APPEND_SQL = CONSENT_CHAIN + """
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
       shareWithResearchAsOfDate, CAST(NULL AS BIGINT) AS shareWithPublicAsOfDate
FROM customer_trusted
UNION ALL
SELECT * FROM customer_curated
"""

TRUSTED_ZONE_BUILD_SQL = CONSENT_CHAIN + """
SELECT 'customer_trusted' AS table_name, count(*) AS row_count FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customer_curated', count(*) FROM customer_curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
"""

# Sessions split where the next instant is more than five minutes later.
EXERCISE_SESSIONS_SQL = CONSENT_CHAIN + """
, phone AS (SELECT "user", timeStamp AS t, count(*) AS n FROM accelerometer_trusted_semi WHERE timeStamp IS NOT NULL GROUP BY ALL
), device AS (
    SELECT o.email AS "user", s.sensorReadingTime AS t, count(*) AS m
    FROM step_trainer_trusted_semi s JOIN owner_pairs o USING (serialNumber) GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY "user" ORDER BY t) > 300000 THEN 1 ELSE 0 END AS starts FROM phone
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY t) AS session FROM marked)
SELECT "user", min(t) AS session_start, max(t) AS session_end, max(t) - min(t) AS duration_ms,
       sum(n)::BIGINT AS phone_readings, coalesce(sum(m), 0)::BIGINT AS device_readings
FROM numbered LEFT JOIN device USING ("user", t) GROUP BY "user", session
"""

NEAR_MISS_PAIRS_SQL = CONSENT_CHAIN + """
, device AS (SELECT row_number() OVER () AS id, * FROM step_trainer_trusted_semi
), near AS (
    SELECT d.id, d.serialNumber, min(abs(a.timeStamp - d.sensorReadingTime)) AS nearest, count(*) AS pairs
    FROM device d JOIN owner_pairs o ON o.serialNumber = d.serialNumber
    JOIN accelerometer_trusted_semi a ON a."user" = o.email AND a.timeStamp BETWEEN d.sensorReadingTime - 3 AND d.sensorReadingTime + 3
    GROUP BY ALL
)
SELECT serialNumber, count(*) AS near_miss_readings, sum(pairs)::BIGINT AS near_miss_pairs FROM near WHERE nearest > 0 GROUP BY serialNumber
"""

FAULTY_CLOCK_READINGS_SQL = CONSENT_CHAIN + """
, faulty AS (
    SELECT row_number() OVER () AS id, "user", timeStamp AS t FROM accelerometer_landing
    WHERE "user" IS NOT NULL AND (timeStamp = 0 OR timeStamp BETWEEN 1000000000 AND 9999999999)
), lost AS (
    SELECT f.id, count(*) AS pairs FROM faulty f JOIN owner_pairs o ON o.email = f."user"
    JOIN step_trainer_trusted_semi s ON s.serialNumber = o.serialNumber AND s.sensorReadingTime BETWEEN f.t * 1000 AND f.t * 1000 + 999
    WHERE f.t > 0 GROUP BY f.id
)
SELECT "user", count(*) FILTER (t = 0) AS zero_readings, count(*) FILTER (t > 0) AS seconds_readings, coalesce(sum(pairs), 0)::BIGINT AS lost_pairs
FROM faulty LEFT JOIN lost USING (id) GROUP BY "user"
"""

REGISTRATIONS = """
WITH each AS (
    SELECT email, registrationDate, bool_or(shareWithResearchAsOfDate IS NOT NULL) AS consented
    FROM customer_landing WHERE email IS NOT NULL AND registrationDate IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, lag(consented) OVER w AS before, lead(registrationDate) OVER w AS until, row_number() OVER (w ROWS UNBOUNDED PRECEDING) AS place
    FROM each WINDOW w AS (PARTITION BY email ORDER BY registrationDate)
)
"""

CONSENT_HISTORY_SQL = REGISTRATIONS + """
SELECT email, registrationDate, consented,
       CASE WHEN place = 1 THEN 'first' WHEN consented = before THEN 'unchanged' WHEN consented THEN 'granted' ELSE 'withdrawn' END AS change,
       (SELECT count(*) FROM accelerometer_landing a WHERE consented AND a."user" = email
            AND a.timeStamp >= registrationDate AND (until IS NULL OR a.timeStamp < until)) AS admitted_readings
FROM placed
"""

TRAINING_DAILY_PUBLISH_SQL = CONSENT_CHAIN + """
SELECT CASE WHEN timeStamp BETWEEN -62135596800000 AND 253402300799999
            THEN DATE '1970-01-01' + CAST(floor(timeStamp / 86400000) AS INTEGER) END AS reading_day, count(*) AS row_count
FROM training GROUP BY 1
"""

STORED_COUNTS = """
SELECT 'customer_trusted' AS table_name, count(*) AS row_count FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customer_curated', count(*) FROM customer_curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', count(*) FROM training
"""

ZONE_TABLES_CATALOG_SQL = CONSENT_CHAIN + STORED_COUNTS

# The same chain over the customer records that are left, for the counts after the erasure.
CONSENT_WITHDRAWAL_PURGE_SQL = f"""
WITH before AS ({CONSENT_CHAIN}{STORED_COUNTS}), withdrawn AS (
    {REGISTRATIONS} SELECT email FROM placed GROUP BY email HAVING bool_or(consented) AND NOT arg_max(consented, registrationDate)
), remaining AS (
    SELECT * FROM customer_landing c WHERE NOT EXISTS (SELECT 1 FROM withdrawn w WHERE w.email = c.email)
), after AS ({CONSENT_CHAIN.replace("customer_landing", "remaining")}{STORED_COUNTS})
SELECT table_name, b.row_count AS rows_before, a.row_count AS rows_after, b.row_count - a.row_count AS rows_removed
FROM before b JOIN after a USING (table_name)
"""

# All columns but main_frequency.
MOVEMENT_FEATURES_SQL = CONSENT_CHAIN + """
, phone AS (
    SELECT "user", timeStamp AS t, x * x + y * y + z * z AS strength FROM accelerometer_trusted_semi
    WHERE timeStamp IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
), placed AS (SELECT "user", t, strength, unnest([t // 5000 * 5000, t // 5000 * 5000 - 5000]) AS window_start FROM phone
), instants AS (SELECT "user", window_start, t, count(*) AS n, sum(strength) AS total, max(strength) AS most FROM placed GROUP BY ALL
), marked AS (
    SELECT *, most > lag(most) OVER w AND most > lead(most) OVER w AS peak FROM instants WINDOW w AS (PARTITION BY "user", window_start ORDER BY t)
), moved AS (
    SELECT "user", window_start, sum(n)::BIGINT AS readings, sum(total) / sum(n) AS energy, count(*) FILTER (peak) AS peaks FROM marked GROUP BY ALL
), distances AS (
    SELECT o.email AS "user", unnest([sensorReadingTime // 5000 * 5000, sensorReadingTime // 5000 * 5000 - 5000]) AS window_start, distanceFromObject AS d
    FROM step_trainer_trusted_semi JOIN owner_pairs o USING (serialNumber) WHERE sensorReadingTime IS NOT NULL AND distanceFromObject >= 0
), ranges AS (SELECT "user", window_start, min(d) AS min_distance, max(d) AS max_distance FROM distances GROUP BY ALL)
SELECT "user", window_start, readings, energy, peaks, min_distance, max_distance FROM moved LEFT JOIN ranges USING ("user", window_start)
"""

# Exact counts; the report estimates them.
ACTIVE_USERS_SQL = """
WITH used AS (SELECT DISTINCT "user" AS u, date '1970-01-01' + (timeStamp // 86400000)::INT AS day FROM accelerometer_landing WHERE "user" IS NOT NULL AND timeStamp IS NOT NULL
), days AS (SELECT DISTINCT day, unnest([1, 7, 28]) AS range_days FROM used)
SELECT d.day, d.range_days, count(DISTINCT u)::DOUBLE AS active_users
FROM days d JOIN used ON used.day BETWEEN d.day - (d.range_days - 1)::INT AND d.day GROUP BY ALL
"""

BALANCE_PROGRESS_SQL = CONSENT_CHAIN + """
, phone AS (
    SELECT "user", timeStamp AS t, x, y, z FROM accelerometer_trusted_semi
    WHERE timeStamp != 0 AND timeStamp NOT BETWEEN 1000000000 AND 9999999999
      AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
), marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY "user" ORDER BY t) > 300000 THEN 1 ELSE 0 END AS starts FROM phone
), placed AS (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY t) AS session FROM marked
), sways AS (
    SELECT "user", min(t) AS start, sqrt(var_pop(x) + var_pop(y) + var_pop(z)) AS sway FROM placed GROUP BY "user", session HAVING max(t) > min(t)
), numbered AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY start) AS number FROM sways)
SELECT "user", count(*) AS sessions, count(DISTINCT start // 86400000) AS exercise_days, arg_min(sway, number) AS first_sway,
       arg_max(sway, number) AS latest_sway, CASE WHEN count(*) > 1 THEN regr_slope(sway, number) END AS sway_trend
FROM numbered GROUP BY "user"
"""

CUSTOMER_MASTER_SQL = """
WITH records AS (
    SELECT DISTINCT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain FROM customer_landing
    WHERE trim(email, ' ') != ''
), latest AS (SELECT plain, max(coalesce(registrationDate, -1e18)) AS registered FROM records GROUP BY plain
), consented AS (
    SELECT plain, bool_and(shareWithResearchAsOfDate IS NOT NULL) AS consented FROM records JOIN latest USING (plain)
    WHERE coalesce(registrationDate, -1e18) = registered GROUP BY plain
), regained AS (
    SELECT translate(trim("user", ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, count(*) AS n FROM accelerometer_landing
    WHERE "user" IS NOT NULL AND "user" NOT IN (SELECT email FROM records) GROUP BY ALL
), named AS (
    SELECT plain, column_name, value, row_number() OVER (PARTITION BY plain, column_name ORDER BY lastUpdateDate DESC NULLS LAST, value DESC) AS place
    FROM (SELECT plain, lastUpdateDate, unnest(['customerName', 'phone', 'birthDay']) AS column_name, unnest([customerName, phone, birthDay]) AS value FROM records)
    WHERE value != ''
)
SELECT r.plain AS email, count(*) AS records,
       (SELECT value FROM named n WHERE n.plain = r.plain AND column_name = 'customerName' AND place = 1) AS customerName,
       (SELECT value FROM named n WHERE n.plain = r.plain AND column_name = 'phone' AND place = 1) AS phone,
       (SELECT value FROM named n WHERE n.plain = r.plain AND column_name = 'birthDay' AND place = 1) AS birthDay,
       coalesce(list_sort(list(DISTINCT serialNumber) FILTER (serialNumber IS NOT NULL)), []) AS serialNumbers,
       any_value(consented) AS consented, coalesce(any_value(g.n), 0) AS regained_readings
FROM records r JOIN consented c ON c.plain = r.plain LEFT JOIN regained g ON g.plain = r.plain GROUP BY r.plain
"""

PERSONAL_DATA_EXPORT_SQL = """
WITH holders AS (SELECT DISTINCT email, serialNumber FROM customer_landing WHERE email IS NOT NULL AND serialNumber IS NOT NULL
), shared AS (SELECT serialNumber FROM holders GROUP BY serialNumber HAVING count(*) > 1
), found AS (
    SELECT 'customer_landing' AS source_table, * FROM customer_landing WHERE email IS NOT NULL
    UNION ALL BY NAME
    SELECT 'accelerometer_landing' AS source_table, "user" AS email, timeStamp, x, y, z FROM accelerometer_landing WHERE "user" IN (SELECT email FROM holders UNION SELECT email FROM customer_landing)
    UNION ALL BY NAME
    SELECT 'step_trainer_landing' AS source_table, h.email, s.* FROM step_trainer_landing s JOIN holders h ON h.serialNumber = s.serialNumber
    WHERE s.serialNumber NOT IN (SELECT serialNumber FROM shared)
       OR EXISTS (SELECT 1 FROM accelerometer_landing a WHERE a."user" = h.email AND a.timeStamp = s.sensorReadingTime)
)
SELECT email, source_table, customerName, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate,
       shareWithPublicAsOfDate, timeStamp, x, y, z, sensorReadingTime, distanceFromObject
FROM found
"""
