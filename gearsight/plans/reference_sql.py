"""Reference SQL for the batch jobs, in a portable dialect (DuckDB).

Each constant states, over the stored tables registered as views under
their own names, what one job returns. Tests run these statements in DuckDB
and compare the rows with what the Spark jobs produce.

The shared blocks restate the parsing rules: fields match by exact name; a
number of the wrong JSON type, a missing field or null is NULL; text that is
not a JSON object yields all NULLs; timestamps are instants.
"""

from __future__ import annotations

_CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]


def _number(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(j, '$.{field}') AS DOUBLE) END AS {field}"
    )


def _decoded(keep: str = "") -> str:
    """The decode CTEs; ``keep`` lists message columns carried along, each followed by a comma."""
    return (
        "decoded AS (\n"
        f"  SELECT {keep}value,\n"
        "    coalesce(json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS parsed,\n"
        "    CASE WHEN coalesce(json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false)\n"
        "         THEN TRY_CAST(value AS JSON) END AS j\n"
        "  FROM turbine_messages\n"
        "),\n"
        "fields AS (\n"
        f"  SELECT {keep}value, parsed,\n"
        "    CASE WHEN json_type(j, '$.ID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ID') AS BIGINT) END AS ID,\n"
        + "".join(f"    {_number(c)},\n" for c in _CHANNELS)
        + "    CASE WHEN json_type(j, '$.TIMESTAMP') = 'VARCHAR'\n"
        "         THEN TRY_CAST(json_extract_string(j, '$.TIMESTAMP') AS TIMESTAMPTZ) END AS TIMESTAMP\n"
        "  FROM decoded\n"
        ")"
    )


_DECODED = _decoded()

_CH = ", ".join(_CHANNELS)

# Messages parsed into readings (silver).
SILVER_CTE = f"WITH {_DECODED},\nsilver AS (SELECT ID, {_CH}, TIMESTAMP FROM fields)"

# Readings labelled by ID (gold), and gold without readings before 2020 (retained).
GOLD_CTE = (
    SILVER_CTE
    + f",\ngold AS (\n  SELECT r.ID, {', '.join('r.' + c for c in _CHANNELS)}, r.TIMESTAMP, s.STATUS\n"
    "  FROM silver r LEFT JOIN turbine_status s ON r.ID = s.ID\n)"
    ",\nretained AS (\n  SELECT * FROM gold\n"
    "  WHERE TIMESTAMP IS NULL OR TIMESTAMP >= TIMESTAMPTZ '2020-01-01 00:00:00+00'\n)"
)

DECODED_PAYLOADS = f"WITH {_DECODED}\nSELECT value, parsed, ID, {_CH}, TIMESTAMP FROM fields"

FLATTENED_PAYLOADS = SILVER_CTE + f"\nSELECT {_CH}, ID, TIMESTAMP FROM silver"

SILVER_READINGS = SILVER_CTE + "\nSELECT * FROM silver"

GOLD_READINGS = GOLD_CTE + "\nSELECT * FROM gold"

RETAINED_GOLD = GOLD_CTE + "\nSELECT * FROM retained"

RETAINED_SILVER = (
    SILVER_CTE
    + "\nSELECT * FROM silver WHERE NOT coalesce(year(TIMESTAMP AT TIME ZONE 'UTC') < 2020, false)"
)

READINGS_PER_YEAR = (
    SILVER_CTE + "\nSELECT CAST(year(TIMESTAMP AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n\n"
    "FROM silver GROUP BY 1"
)

COUNT_BY_STATUS = (
    GOLD_CTE
    + "\nSELECT STATUS, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share\n"
    "FROM retained GROUP BY STATUS"
)

CHANNEL_SPREAD_BY_STATUS = (
    GOLD_CTE
    + "\nSELECT STATUS, count(*) AS n, stddev_samp(AN8) AS an8_stddev, stddev_samp(AN9) AS an9_stddev,\n"
    "  stddev_samp(AN10) AS an10_stddev\nFROM retained GROUP BY STATUS"
)

PROFILE_BY_STATUS = (
    GOLD_CTE
    + ",\nlong AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT STATUS, '{c}' AS channel, {c} AS v FROM retained WHERE STATUS IS NOT NULL" for c in _CHANNELS
    )
    + "\n)\nSELECT STATUS, channel, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,\n"
    "  min(v) AS min, max(v) AS max\nFROM long GROUP BY STATUS, channel"
)

CHANNEL_HISTOGRAM_AN9 = (
    GOLD_CTE
    + "\nSELECT STATUS, CAST(floor(AN9 / 0.25) AS BIGINT) AS bin, CAST(CAST(floor(AN9 / 0.25) AS BIGINT) * 0.25 AS DOUBLE) AS lower,\n"
    "  count(*) AS n\nFROM retained WHERE STATUS IS NOT NULL AND AN9 IS NOT NULL GROUP BY 1, 2, 3"
)

DAMAGED_READINGS = GOLD_CTE + "\nSELECT * FROM retained WHERE STATUS = 'damaged'"

TRAINING_ELIGIBILITY = (
    GOLD_CTE
    + "\nSELECT CASE WHEN ID IS NULL THEN 'no_id' WHEN STATUS IS NULL THEN 'no_label'\n"
    f"  WHEN {' OR '.join(c + ' IS NULL' for c in _CHANNELS)} THEN 'missing_channel'\n"
    "  ELSE 'eligible' END AS reason, count(*) AS n\nFROM retained GROUP BY 1"
)

_ELIGIBLE = f"retained WHERE STATUS IS NOT NULL AND {' AND '.join(c + ' IS NOT NULL' for c in _CHANNELS)}"

ASSEMBLED_FEATURES = (
    GOLD_CTE
    + f"\nSELECT ID, [{_CH}] AS features\nFROM retained WHERE {' AND '.join(c + ' IS NOT NULL' for c in _CHANNELS)}"
)

SCALED_FEATURES = (
    GOLD_CTE
    + f",\neligible AS (SELECT * FROM {_ELIGIBLE}),\n"
    "sd AS (SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in _CHANNELS) + " FROM eligible)\n"
    "SELECT ID, ["
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in _CHANNELS)
    + "] AS scaled\nFROM eligible, sd"
)

STATUS_LABEL_INDEX = (
    GOLD_CTE
    + ",\ncounts AS (SELECT STATUS, count(*) AS n FROM retained WHERE STATUS IS NOT NULL GROUP BY STATUS)\n"
    "SELECT STATUS, n, CAST(row_number() OVER (ORDER BY n DESC, STATUS) - 1 AS DOUBLE) AS label FROM counts"
)

_RULE = "CASE WHEN greatest(abs(AN8), abs(AN9), abs(AN10)) > 1 THEN 1.0 ELSE 0.0 END"

DECODED_RULE_PREDICTIONS = (
    GOLD_CTE
    + ",\ncounts AS (SELECT STATUS, count(*) AS n FROM retained WHERE STATUS IS NOT NULL GROUP BY STATUS),\n"
    "labels AS (SELECT STATUS, CAST(row_number() OVER (ORDER BY n DESC, STATUS) - 1 AS DOUBLE) AS label FROM counts),\n"
    f"predicted AS (SELECT ID, CAST({_RULE} AS DOUBLE) AS prediction FROM retained WHERE STATUS IS NOT NULL)\n"
    "SELECT p.ID, p.prediction, l.STATUS AS predicted_status FROM predicted p LEFT JOIN labels l ON p.prediction = l.label"
)

RULE_ACCURACY = (
    GOLD_CTE
    + "\nSELECT count(*) AS n,\n"
    f"  avg(CASE WHEN {_RULE} = CASE WHEN STATUS = 'damaged' THEN 1.0 ELSE 0.0 END THEN 1.0 ELSE 0.0 END) AS accuracy\n"
    "FROM retained WHERE STATUS IS NOT NULL"
)

RULE_ACCURACY_ONLY = (
    GOLD_CTE
    + "\nSELECT CAST(avg(CASE WHEN "
    + _RULE
    + " = CASE WHEN STATUS = 'damaged' THEN 1.0 ELSE 0.0 END THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS accuracy\n"
    "FROM retained WHERE STATUS IS NOT NULL"
)

# Mann-Whitney form of the area under the ROC curve, ties counting one half.
PEAK_AMPLITUDE_AUROC = (
    GOLD_CTE
    + ",\nscored AS (\n  SELECT greatest(abs(AN8), abs(AN9), abs(AN10)) AS score,\n"
    "    CASE WHEN STATUS = 'damaged' THEN 1 ELSE 0 END AS label\n"
    "  FROM retained WHERE STATUS IS NOT NULL AND greatest(abs(AN8), abs(AN9), abs(AN10)) IS NOT NULL\n),\n"
    "by_score AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY score),\n"
    "ranked AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score) - neg AS neg_below FROM by_score)\n"
    "SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL\n"
    "  ELSE CAST(sum(pos * (neg_below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auroc\n"
    "FROM ranked"
)

STREAM_BATCH_GOLD_COUNTS = (
    GOLD_CTE
    + "\nSELECT *, count(*) AS stream_n, count(*) AS batch_n FROM gold GROUP BY ALL"
)

FILE_LABELS = (
    "SELECT file_name, substr(file_name, 1, 1) AS prefix,\n"
    "  CASE WHEN substr(file_name, 1, 1) = 'D' THEN 'damaged' ELSE 'healthy' END AS STATUS, count(*) AS lines\n"
    "FROM sensor_files GROUP BY file_name"
)

SENSOR_LINES = f"SELECT file_name, line_no, {_CH} FROM sensor_files"

TABLE_ROW_COUNTS = (
    "SELECT 'turbine_messages' AS table_name, count(*) AS rows FROM turbine_messages\n"
    "UNION ALL SELECT 'turbine_status', count(*) FROM turbine_status\n"
    "UNION ALL SELECT 'sensor_files', count(*) FROM sensor_files"
)

LABEL_COLUMNS = "SELECT ID, STATUS FROM turbine_status"

EVEN_ID_LABELS = "SELECT ID, STATUS FROM turbine_status WHERE ID % 2 = 0"

MESSAGE_ROWS = "SELECT key, value FROM turbine_messages"

ROWS_PER_MESSAGE_FILE = "SELECT file_name, count(*) AS rows FROM turbine_messages GROUP BY file_name"

LATER_HALF_MESSAGES = (
    "WITH names AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS r, count(*) OVER () AS k\n"
    "               FROM (SELECT DISTINCT file_name FROM turbine_messages))\n"
    "SELECT m.key, m.value FROM turbine_messages m JOIN names n USING (file_name) WHERE n.r > n.k // 2"
)

WEIGHT_TEXT = "SELECT run_id, printf('%.10f', accuracy) AS text FROM training_runs WHERE accuracy IS NOT NULL"

RUNS_BY_AUROC = (
    "SELECT run_id, auroc,\n"
    "  CAST(row_number() OVER (ORDER BY auroc DESC, start_time DESC NULLS LAST, run_id DESC) AS INTEGER) AS rank\n"
    "FROM training_runs WHERE auroc IS NOT NULL"
)

FINISHED_TURBINE_RUNS = (
    "SELECT run_id, model, auroc, start_time, model_path FROM training_runs\n"
    "WHERE model = 'turbine_gbt' AND run_status = 'FINISHED' AND auroc > 0"
)

BEST_RUN_PER_TAG = (
    "SELECT model, run_id, auroc, model_path FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY model ORDER BY auroc DESC, start_time DESC, run_id DESC) AS r\n"
    "  FROM training_runs WHERE run_status = 'FINISHED' AND auroc > 0) WHERE r = 1"
)

MODEL_VERSIONS = (
    "SELECT seq, model, CAST(row_number() OVER (PARTITION BY model ORDER BY seq) AS INTEGER) AS version, run_id\n"
    "FROM model_promotions"
)

MODEL_STAGES = (
    "SELECT model, version, run_id, model_path,\n"
    "  CASE WHEN version = max(version) OVER (PARTITION BY model) THEN 'Production' ELSE 'Archived' END AS stage\n"
    "FROM (SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY seq) AS INTEGER) AS version\n"
    "      FROM model_promotions)"
)

PRODUCTION_MODEL = (
    "SELECT model, version, run_id, model_path, registered_at FROM (\n"
    "  SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY seq) AS INTEGER) AS version,\n"
    "    row_number() OVER (PARTITION BY model ORDER BY seq DESC) AS newest\n"
    "  FROM model_promotions WHERE model = 'turbine_gbt_sl') WHERE newest = 1"
)

TABLE_PROPERTIES = (
    "SELECT * FROM (VALUES ('autoOptimize.optimizeWrite', 'true'), ('autoOptimize.autoCompact', 'true')) AS t(key, value)\n"
    "WHERE (SELECT count(*) FROM turbine_status) >= 0"
)

LATEST_READING_PER_ID = (
    SILVER_CTE
    + ",\nranked AS (\n  SELECT *, count(*) OVER (PARTITION BY ID) AS versions,\n"
    "    row_number() OVER (PARTITION BY ID ORDER BY TIMESTAMP DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _CHANNELS)
    + ") AS r\n  FROM (SELECT DISTINCT * FROM silver WHERE ID IS NOT NULL)\n)\n"
    f"SELECT ID, {_CH}, TIMESTAMP, versions FROM ranked WHERE r = 1"
)

HOT_MESSAGE_KEYS = (
    "SELECT key, n, share, rank FROM (\n"
    "  SELECT key, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,\n"
    "    CAST(row_number() OVER (ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank\n"
    "  FROM turbine_messages GROUP BY key) WHERE rank <= 10"
)

DUPLICATE_DELIVERIES = (
    "SELECT CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,\n"
    "  CAST(sum(copies) - count(*) AS BIGINT) AS repeats\n"
    "FROM (SELECT key, value, count(*) AS copies FROM turbine_messages GROUP BY key, value)"
)

# Delay of each dated reading behind the latest time of all earlier shards
# (by name), counted per power-of-two range of whole seconds.
ARRIVAL_LATENESS = (
    f"WITH {_decoded('file_name, ')},\n"
    "dated AS (SELECT file_name, TIMESTAMP FROM fields WHERE TIMESTAMP IS NOT NULL),\n"
    "shards AS (\n"
    "  SELECT file_name, max(max(TIMESTAMP)) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)\n"
    "    AS high_water\n"
    "  FROM dated GROUP BY file_name\n"
    "),\n"
    "delays AS (\n"
    "  SELECT CASE WHEN epoch_us(s.high_water) > epoch_us(d.TIMESTAMP)\n"
    "    THEN epoch_us(s.high_water) - epoch_us(d.TIMESTAMP) ELSE 0 END AS delay_us\n"
    "  FROM dated d JOIN shards s USING (file_name)\n"
    "),\n"
    "secs AS (SELECT delay_us, delay_us // 1000000 AS s FROM delays),\n"
    "powered AS (\n"
    "  SELECT delay_us > 0 AS late, s,\n"
    "    CASE WHEN s > 0 THEN length(bin(s)) - 1 END AS p\n"
    "  FROM secs\n"
    "),\n"
    "buckets AS (\n"
    "  SELECT late,\n"
    "    CAST(CASE WHEN NOT late OR s = 0 THEN 0 ELSE (1::BIGINT << p) END AS BIGINT) AS lower_s,\n"
    "    CAST(CASE WHEN NOT late THEN 0 WHEN s = 0 THEN 1 ELSE (1::BIGINT << (p + 1)) END AS BIGINT) AS upper_s,\n"
    "    count(*) AS n\n"
    "  FROM powered GROUP BY 1, 2, 3\n"
    ")\n"
    "SELECT late, lower_s, upper_s, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share,\n"
    "  CAST(sum(n) OVER (ORDER BY late, upper_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)\n"
    "    / sum(n) OVER () AS admitted_share\n"
    "FROM buckets"
)

# Reading IDs: the file's position in name order (from 0) times 2^32, plus the line number.
ASSIGNED_READING_IDS = (
    "SELECT file_name, CAST(line_no AS BIGINT) AS line_no,\n"
    "  CAST((dense_rank() OVER (ORDER BY file_name) - 1) * 4294967296 + line_no AS BIGINT) AS ID\n"
    "FROM sensor_files"
)

_PAIRS = [(a, b) for i, a in enumerate(_CHANNELS) for b in _CHANNELS[i + 1 :]]

# Pearson correlation of each channel pair per labelled status, over rows with both channels present.
CHANNEL_CORRELATION_BY_STATUS = (
    GOLD_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT STATUS, '{a}' AS channel_a, '{b}' AS channel_b,\n"
        f"  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, corr({a}, {b}) AS corr\n"
        "FROM retained WHERE STATUS IS NOT NULL GROUP BY STATUS"
        for a, b in _PAIRS
    )
)

_UTC = "TIMESTAMP AT TIME ZONE 'UTC'"
_LONG = " UNION ALL ".join(f"SELECT {_UTC} AS t, '{c}' AS channel, {c} AS v FROM silver WHERE {c} IS NOT NULL" for c in _CHANNELS)

# Largest difference between a month's and the baseline year's shares of values up to any value of either.
CHANNEL_DRIFT_BY_MONTH = (
    SILVER_CTE
    + f""",
vals AS (SELECT channel, v, CASE WHEN year(t) > 2020 THEN date_trunc('month', t)::DATE END AS month
         FROM ({_LONG}) WHERE year(t) >= 2020),
months AS (SELECT month, channel, count(*) AS n FROM vals WHERE month IS NOT NULL GROUP BY ALL),
base AS (SELECT channel, count(*) AS n FROM vals WHERE month IS NULL GROUP BY ALL),
counts AS (SELECT channel, v, month, count(*) AS n FROM vals GROUP BY ALL),
points AS (SELECT m.month, m.channel, p.v, coalesce(sum(o.n), 0) AS own, coalesce(sum(b.n), 0) AS based
           FROM months m JOIN (SELECT DISTINCT channel, v FROM vals) p USING (channel)
           LEFT JOIN counts o ON o.channel = m.channel AND o.month = m.month AND o.v = p.v
           LEFT JOIN counts b ON b.channel = m.channel AND b.month IS NULL AND b.v = p.v GROUP BY ALL),
shares AS (SELECT month, channel, sum(own) OVER w AS own, sum(based) OVER w AS based FROM points
           WINDOW w AS (PARTITION BY month, channel ORDER BY v))
SELECT s.month, s.channel, any_value(m.n) AS n, max(abs(s.own / m.n - s.based / b.n)) AS drift
FROM shares s JOIN months m USING (month, channel) LEFT JOIN base b USING (channel) GROUP BY s.month, s.channel"""
)

DAILY_LEVELS = (
    SILVER_CTE
    + f"""
SELECT t::DATE AS day, channel, count(*) AS n, sqrt(avg(v * v)) AS rms, max(abs(v)) AS peak
FROM ({_LONG}) WHERE t >= TIMESTAMP '2020-01-01' GROUP BY ALL"""
)

PRODUCTION_AT_READING = (
    SILVER_CTE
    + f""",
taken AS (SELECT row_number() OVER () AS i, ID, TIMESTAMP FROM silver),
named AS (SELECT *, row_number() OVER (ORDER BY seq)::INT AS version FROM model_promotions WHERE model = 'turbine_gbt_sl'),
latest AS (SELECT i, max(p.seq) AS seq FROM taken JOIN named p ON p.registered_at <= {_UTC} GROUP BY i)
SELECT ID, TIMESTAMP, p.seq, version, run_id, model_path, registered_at
FROM taken LEFT JOIN latest USING (i) LEFT JOIN named p ON p.seq = latest.seq"""
)

DISTINCT_MESSAGES = "SELECT DISTINCT key, value FROM turbine_messages"
