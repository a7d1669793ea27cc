"""Reference SQL for DuckDB, stating what each exact query returns.

The tests run each statement in DuckDB over the same Parquet tables
(registered as views under their table names) and compare the result with
the Spark job's.  The statements are written independently of the Spark
code: they restate the validation rules in DuckDB's dialect, with the same
strict patterns, because DuckDB's own casts are as lenient as Spark's.
Queries whose results are approximate or depend on a trained model have no
statement here.
"""

from __future__ import annotations

from ledgerflow import feed

# Characters trimmed from feed texts: space, tab, CR, LF.
_WS = "(' ' || chr(9) || chr(13) || chr(10))"
_DATE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"
_AMOUNT = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _req(c: str) -> str:
    return f"CASE WHEN trim({c}, {_WS}) NOT IN ('', 'NULL') THEN trim({c}, {_WS}) END AS {c}_norm"


def _opt(c: str) -> str:
    return f"CASE WHEN trim({c}, {_WS}) <> 'NULL' THEN trim({c}, {_WS}) END AS {c}_norm"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}_norm, {_DATE}) AND substr({c}_norm, 1, 4) <> '0000' "
        f"THEN try_cast({c}_norm AS DATE) END AS {c}_typed"
    )


# Every raw row with norms, parsed values, missing flags and reasons.
VALIDATED_CTES = f"""
n AS (
  SELECT *,
    {_req('transaction_id')}, {_req('customer_id')}, {_opt('signup_date')}, {_req('purchase_date')},
    {_req('amount')}, {_req('item_category')}, {_opt('is_returned')}
  FROM txn_raw
),
t AS (
  SELECT *,
    signup_date_norm IS NULL AS signup_date_was_missing,
    is_returned_norm IS NULL AS is_returned_was_missing,
    {_date('purchase_date')}, {_date('signup_date')},
    CASE WHEN regexp_full_match(amount_norm, {_AMOUNT}) THEN try_cast(amount_norm AS DECIMAL(38,9)) END AS amount_typed,
    CASE WHEN lower(is_returned_norm) = 'true' THEN true WHEN lower(is_returned_norm) = 'false' THEN false END
      AS is_returned_typed
  FROM n
),
v AS (
  SELECT *, list_filter([
    CASE WHEN transaction_id_norm IS NULL THEN 'transaction_id_missing' END,
    CASE WHEN customer_id_norm IS NULL THEN 'customer_id_missing' END,
    CASE WHEN purchase_date_norm IS NULL THEN 'purchase_date_missing' END,
    CASE WHEN purchase_date_norm IS NOT NULL AND purchase_date_typed IS NULL THEN 'purchase_date_unparseable' END,
    CASE WHEN amount_norm IS NULL THEN 'amount_missing' END,
    CASE WHEN amount_norm IS NOT NULL AND amount_typed IS NULL THEN 'amount_unparseable' END,
    CASE WHEN amount_typed <= 0 THEN 'amount_not_positive' END,
    CASE WHEN item_category_norm IS NULL THEN 'item_category_missing' END,
    CASE WHEN signup_date_norm IS NOT NULL AND signup_date_typed IS NULL THEN 'signup_date_unparseable' END,
    CASE WHEN is_returned_norm IS NOT NULL AND is_returned_typed IS NULL THEN 'is_returned_unparseable' END,
    CASE WHEN signup_date_typed > purchase_date_typed THEN 'signup_date_after_purchase' END
  ], lambda x: x IS NOT NULL) AS rejection_reasons
  FROM t
),
c AS (
  SELECT transaction_id_norm AS transaction_id, customer_id_norm AS customer_id,
    coalesce(signup_date_typed, purchase_date_typed) AS signup_date, purchase_date_typed AS purchase_date,
    amount_typed AS amount, item_category_norm AS item_category, coalesce(is_returned_typed, false) AS is_returned,
    CAST(date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) AS BIGINT)
      AS days_to_first_purchase,
    signup_date_was_missing, is_returned_was_missing, source_file, ingested_at
  FROM v WHERE len(rejection_reasons) = 0
),
r AS (
  SELECT transaction_id, customer_id, signup_date, purchase_date, amount, item_category, is_returned,
    signup_date_was_missing, is_returned_was_missing, rejection_reasons
  FROM v WHERE len(rejection_reasons) > 0
)
"""

_CLEAN_COLS = (
    "transaction_id, customer_id, signup_date, purchase_date, amount, item_category, is_returned, "
    "days_to_first_purchase, signup_date_was_missing, is_returned_was_missing"
)
_RAW_COLS = "transaction_id, customer_id, signup_date, purchase_date, amount, item_category, is_returned"


def _with(body: str) -> str:
    return f"WITH {VALIDATED_CTES}\n{body}"


NORMALIZED_FEED = _with(
    f"""SELECT {_RAW_COLS}, transaction_id_norm, customer_id_norm, signup_date_norm, purchase_date_norm,
  amount_norm, item_category_norm, is_returned_norm, signup_date_was_missing, is_returned_was_missing,
  source_file, ingested_at FROM t"""
)

TYPED_FEED = _with(
    "SELECT transaction_id, purchase_date_typed, signup_date_typed, amount_typed, is_returned_typed, ingested_at FROM t"
)

SILVER_VALIDATED = _with(
    f"SELECT {_RAW_COLS}, signup_date_was_missing, is_returned_was_missing, rejection_reasons FROM v"
)

SILVER_CLEAN = _with(f"SELECT {_CLEAN_COLS} FROM c")

SILVER_REJECTED = _with("SELECT * FROM r")

REASON_HISTOGRAM = _with(
    """SELECT reason AS rejection_reason, count(*) AS rejected_rows
FROM (SELECT unnest(rejection_reasons) AS reason FROM r) GROUP BY reason"""
)

LAYER_RECONCILIATION = _with(
    """SELECT (SELECT count(*) FROM txn_raw) AS bronze_rows, (SELECT count(*) FROM c) AS cleaned_rows,
  (SELECT count(*) FROM r) AS rejected_rows,
  (SELECT count(*) FILTER (WHERE signup_date_was_missing) FROM c) AS cleaned_signup_imputations,
  (SELECT count(*) FILTER (WHERE is_returned_was_missing) FROM c) AS cleaned_return_imputations"""
)

MISSINGNESS_PROFILE = _with(
    """, s AS (SELECT signup_date_was_missing AS sm, is_returned_was_missing AS rm, len(rejection_reasons) = 0 AS ok,
  CASE WHEN len(rejection_reasons) = 0 THEN
    date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) END AS gap FROM v)
SELECT 'signup_missing' AS condition, count(*) FILTER (WHERE sm) AS raw_rows, count(*) FILTER (WHERE sm AND ok) AS clean_rows,
  count(*) FILTER (WHERE sm AND NOT ok) AS rejected_rows, CAST(NULL AS BIGINT) AS observed_zero_gaps,
  CAST(NULL AS BIGINT) AS imputed_zero_gaps FROM s
UNION ALL SELECT 'return_missing', count(*) FILTER (WHERE rm), count(*) FILTER (WHERE rm AND ok),
  count(*) FILTER (WHERE rm AND NOT ok), NULL, NULL FROM s
UNION ALL SELECT 'both_missing', count(*) FILTER (WHERE sm AND rm), count(*) FILTER (WHERE sm AND rm AND ok),
  count(*) FILTER (WHERE sm AND rm AND NOT ok), NULL, NULL FROM s
UNION ALL SELECT 'zero_gap', NULL, count(*) FILTER (WHERE gap = 0), NULL,
  count(*) FILTER (WHERE gap = 0 AND NOT sm), count(*) FILTER (WHERE gap = 0 AND sm) FROM s"""
)

KEYS_DISJOINT = _with(
    """SELECT k AS transaction_id, count(*) FILTER (WHERE side = 'c') AS clean_rows,
  count(*) FILTER (WHERE side = 'r') AS rejected_rows
FROM (SELECT transaction_id AS k, 'c' AS side FROM c
      UNION ALL SELECT CASE WHEN trim(transaction_id, """
    + _WS
    + """) NOT IN ('', 'NULL') THEN trim(transaction_id, """
    + _WS
    + """) END, 'r' FROM r)
WHERE k IS NOT NULL GROUP BY k
HAVING count(*) FILTER (WHERE side = 'c') > 0 AND count(*) FILTER (WHERE side = 'r') > 0"""
)

KEYS_COVERAGE = _with(
    """SELECT transaction_id_norm AS transaction_id, 'lost' AS direction FROM (
  SELECT transaction_id_norm FROM t EXCEPT SELECT transaction_id FROM c
  EXCEPT SELECT transaction_id_norm FROM v WHERE len(rejection_reasons) > 0)"""
)

DUPLICATE_TRANSACTION_IDS = _with(
    f"""SELECT transaction_id_norm AS transaction_id, count(*) AS rows,
  count(DISTINCT ({_RAW_COLS})) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  count(DISTINCT source_file) AS files
FROM t WHERE transaction_id_norm IS NOT NULL GROUP BY transaction_id_norm HAVING count(*) >= 2"""
)

_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _RAW_COLS.split(", "))
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _RAW_COLS.split(", "))

RESENT_KEYED_DIFF = _with(
    f""", ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at ASC, {_ORDER_ASC}) AS fa,
    row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at DESC, {_ORDER_DESC}) AS la,
    count(*) OVER (PARTITION BY transaction_id_norm) AS n
  FROM t WHERE transaction_id_norm IS NOT NULL),
f AS (SELECT * FROM ranked WHERE fa = 1 AND n >= 2), l AS (SELECT * FROM ranked WHERE la = 1 AND n >= 2),
pairs AS (SELECT f.transaction_id_norm AS k,
  [f.customer_id, f.signup_date, f.purchase_date, f.amount, f.item_category, f.is_returned] AS o,
  [l.customer_id, l.signup_date, l.purchase_date, l.amount, l.item_category, l.is_returned] AS nw
  FROM f JOIN l USING (transaction_id_norm))
SELECT k AS transaction_id, name AS column_name, o[i] AS old_value, nw[i] AS new_value
FROM pairs, (SELECT unnest(range(1, 7)) AS i,
  unnest(['customer_id', 'signup_date', 'purchase_date', 'amount', 'item_category', 'is_returned']) AS name) cols
WHERE o[i] IS DISTINCT FROM nw[i]"""
)

JOIN_FANOUT = _with(
    """SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS duplicated_keys,
  CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_on_duplicated_keys,
  CAST(coalesce(sum(n * n), 0) AS BIGINT) AS self_join_rows
FROM (SELECT transaction_id_norm, count(*) AS n FROM t WHERE transaction_id_norm IS NOT NULL GROUP BY 1)"""
)

BRONZE_PROFILE = """SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_transaction_ids,
  count(*) FILTER (WHERE signup_date = 'NULL') AS signup_literal_null_rows,
  count(*) FILTER (WHERE is_returned = 'NULL') AS returned_literal_null_rows,
  count(*) FILTER (WHERE signup_date IS NULL) AS signup_sql_null_rows,
  count(*) FILTER (WHERE is_returned IS NULL) AS returned_sql_null_rows
FROM txn_raw"""


def _blank(c: str) -> str:
    return f"CAST(coalesce(trim({c}, {_WS}) = '', false) AS INT)"


def _padded(c: str) -> str:
    return f"CAST(coalesce(trim({c}, {_WS}) <> '' AND trim({c}, {_WS}) <> {c}, false) AS INT)"


_FEED = _RAW_COLS.split(", ")

HYGIENE_PROFILE = f"""WITH g AS (
  SELECT count(*) AS n FROM txn_raw GROUP BY {_RAW_COLS})
SELECT CAST((SELECT sum({' + '.join(_blank(c) for c in _FEED)}) FROM txn_raw) AS BIGINT) AS blank_fields,
  CAST((SELECT sum({' + '.join(_padded(c) for c in _FEED)}) FROM txn_raw) AS BIGINT) AS padded_fields,
  CAST((SELECT sum(n - 1) FROM g) AS BIGINT) AS duplicated_rows,
  (SELECT count(*) FILTER (WHERE n > 1) FROM g) AS duplicated_groups"""

ENTITY_PROFILE = _with(
    """, pc AS (
  SELECT customer_id_norm AS cust, count(*) FILTER (WHERE len(rejection_reasons) = 0) AS clean_rows,
    count(DISTINCT CASE WHEN len(rejection_reasons) = 0 AND NOT signup_date_was_missing THEN signup_date_typed END)
      AS signups,
    count(DISTINCT CASE WHEN len(rejection_reasons) = 0 THEN item_category_norm END) AS categories
  FROM v WHERE customer_id_norm IS NOT NULL GROUP BY 1)
SELECT count(*) AS raw_distinct_customers, count(*) FILTER (WHERE clean_rows > 0) AS clean_distinct_customers,
  count(*) FILTER (WHERE clean_rows > 1) AS repeat_customers, CAST(coalesce(max(clean_rows), 0) AS BIGINT)
    AS max_rows_per_customer,
  count(*) FILTER (WHERE signups > 1) AS customers_multi_signup,
  count(*) FILTER (WHERE categories > 1) AS customers_multi_category
FROM pc"""
)

CUSTOMER_SIGNUP_CONFLICTS = _with(
    """SELECT customer_id, count(DISTINCT signup_date) AS signup_dates, min(signup_date) AS first_signup,
  max(signup_date) AS last_signup, count(*) AS rows
FROM c WHERE NOT signup_date_was_missing GROUP BY customer_id HAVING count(DISTINCT signup_date) >= 2"""
)

CUSTOMER_SUMMARY = _with(
    """SELECT customer_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount,
  min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
  count(*) FILTER (WHERE is_returned) AS returned_transactions, count(DISTINCT item_category) AS distinct_categories
FROM c GROUP BY customer_id"""
)

RETURN_RATES_BY_CATEGORY = _with(
    """SELECT item_category, count(*) AS rows, count(*) FILTER (WHERE NOT is_returned_was_missing) AS known_rows,
  count(*) FILTER (WHERE is_returned) / count(*) AS return_rate_after_defaulting,
  CASE WHEN count(*) FILTER (WHERE NOT is_returned_was_missing) > 0 THEN
    count(*) FILTER (WHERE is_returned AND NOT is_returned_was_missing)
      / count(*) FILTER (WHERE NOT is_returned_was_missing) END AS return_rate_when_known
FROM c GROUP BY item_category"""
)

CATEGORY_VALIDITY_PROFILE = _with(
    """SELECT item_category_norm AS item_category, count(*) AS raw_rows,
  count(*) FILTER (WHERE len(rejection_reasons) = 0) AS clean_rows,
  count(*) FILTER (WHERE len(rejection_reasons) > 0) AS rejected_rows,
  avg(CAST(amount_typed AS DOUBLE)) FILTER (WHERE len(rejection_reasons) = 0) AS clean_mean_amount
FROM v GROUP BY item_category_norm"""
)

DAILY_INTAKE = _with(
    """SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, count(*) AS received_rows,
  count(*) FILTER (WHERE len(rejection_reasons) = 0) AS clean_rows,
  count(*) FILTER (WHERE len(rejection_reasons) > 0) AS rejected_rows, count(DISTINCT source_file) AS files
FROM v GROUP BY 1"""
)

LATE_ARRIVALS = _with(
    """, lagged AS (SELECT strftime(purchase_date, '%Y-%m') AS purchase_month,
  CAST(date_diff('day', purchase_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS BIGINT) AS lag FROM c)
SELECT purchase_month, count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag) FILTER (WHERE lag > 7) AS max_lag_days,
  count(*) AS all_rows
FROM lagged GROUP BY purchase_month HAVING count(*) FILTER (WHERE lag > 7) > 0"""
)

FILE_QUALITY_REPORT = _with(
    """, reasons AS (
  SELECT source_file, reason, count(*) AS n FROM (SELECT source_file, unnest(rejection_reasons) AS reason FROM v)
  GROUP BY 1, 2),
top AS (SELECT source_file, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, reason ASC) AS rk FROM reasons) WHERE rk = 1)
SELECT v.source_file, count(*) AS rows, count(*) FILTER (WHERE len(rejection_reasons) = 0) AS clean_rows,
  count(*) FILTER (WHERE len(rejection_reasons) > 0) AS rejected_rows, any_value(top.reason) AS top_reason,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v LEFT JOIN top USING (source_file) GROUP BY v.source_file"""
)

DISTINCT_FEATURE_VECTORS = _with(
    """, p AS (SELECT amount, item_category, count(*) AS n FROM c GROUP BY amount, item_category)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_vectors,
  count(*) FILTER (WHERE n > 1) AS repeated_vectors,
  CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeated,
  CAST(coalesce(sum(n * n) FILTER (WHERE amount IS NOT NULL AND item_category IS NOT NULL), 0) AS BIGINT)
    AS self_join_rows
FROM p"""
)

MODEL_INPUT_GUARD = _with(
    """SELECT 'min_rows' AS "check", CAST(greatest(4 - count(*), 0) AS BIGINT) AS violations,
  greatest(4 - count(*), 0) = 0 AS passed FROM c
UNION ALL SELECT 'min_distinct_vectors', CAST(greatest(4 - count(*), 0) AS BIGINT), greatest(4 - count(*), 0) = 0
  FROM (SELECT DISTINCT amount, item_category FROM c)
UNION ALL SELECT 'valid_features', count(*), count(*) = 0 FROM c
  WHERE amount IS NULL OR item_category IS NULL OR amount <= 0"""
)

SILVER_PUBLISH_GATE = """SELECT "check", CAST(0 AS BIGINT) AS violations, true AS passed FROM (VALUES
  ('validated_retains_raw'), ('split_is_complete'), ('clean_required_fields'), ('clean_business_rules')) t("check")"""

CSV_HEADER_CHECK = """WITH h AS (
  SELECT file_name, feed_header,
    CASE WHEN length(content) > 0 THEN
      CASE WHEN suffix(split_part(content, chr(10), 1), chr(13))
        THEN left(split_part(content, chr(10), 1), length(split_part(content, chr(10), 1)) - 1)
        ELSE split_part(content, chr(10), 1) END END AS found
  FROM feed_files, (SELECT string_agg(column_name, ',' ORDER BY ordinal) AS feed_header FROM feed_columns))
SELECT file_name, found, coalesce(found = feed_header, false) AS header_ok FROM h"""

MANIFEST_RECONCILIATION = """WITH d AS (
  SELECT file_name, CAST(greatest(len(list_filter(
      list_transform(string_split(content, chr(10)), lambda x: CASE WHEN suffix(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END),
      lambda x: x <> '')) - 1, 0) AS BIGINT) AS actual_rows,
    sha256(content) AS actual_sha256
  FROM feed_files),
m AS (
  SELECT file_name, count(DISTINCT (declared_rows, declared_sha256)) > 1 AS conflict,
    CASE WHEN count(DISTINCT (declared_rows, declared_sha256)) = 1 THEN any_value(declared_rows) END AS declared_rows,
    CASE WHEN count(DISTINCT (declared_rows, declared_sha256)) = 1 THEN any_value(declared_sha256) END
      AS declared_sha256
  FROM load_manifest GROUP BY file_name)
SELECT coalesce(d.file_name, m.file_name) AS file_name, d.actual_rows, m.declared_rows, d.actual_sha256,
  m.declared_sha256,
  CASE WHEN m.conflict THEN 'manifest_conflict' WHEN d.file_name IS NULL THEN 'not_delivered'
    WHEN m.file_name IS NULL THEN 'not_listed'
    WHEN d.actual_rows IS DISTINCT FROM m.declared_rows THEN 'row_count_mismatch'
    WHEN d.actual_sha256 IS DISTINCT FROM m.declared_sha256 THEN 'checksum_mismatch' ELSE 'ok' END AS status
FROM d FULL OUTER JOIN m ON d.file_name = m.file_name"""

# Scoring with the published model: z-scored amount, one indicator per
# category named in any centroid's weights.
_SCORED = _with(
    """, stats AS (SELECT mean, stddev FROM model_feature_info WHERE input = 'amount'),
cats AS (SELECT DISTINCT w.category AS category FROM model_centroids, unnest(categorical_value) AS u(w)
  WHERE feature = 'item_category'),
cent AS (SELECT centroid_id, any_value(numerical_value) FILTER (WHERE feature = 'amount') AS m,
  any_value(categorical_value) FILTER (WHERE feature = 'item_category') AS w
  FROM model_centroids GROUP BY centroid_id),
rows AS (SELECT row_number() OVER () AS rid, c.*,
  CASE WHEN stats.stddev IS NULL OR stats.stddev = 0 THEN 0.0
    ELSE (CAST(amount AS DOUBLE) - stats.mean) / stats.stddev END AS z FROM c, stats),
d AS (
  SELECT rid, cent.centroid_id,
    sqrt((z - coalesce(cent.m, 0)) * (z - coalesce(cent.m, 0)) + (
      SELECT sum(power((CASE WHEN rows.item_category = cats.category THEN 1.0 ELSE 0.0 END)
        - coalesce((SELECT x.value FROM unnest(cent.w) AS u(x) WHERE x.category = cats.category LIMIT 1), 0.0), 2))
      FROM cats)) AS distance
  FROM rows, cent),
best AS (SELECT rid, arg_min(centroid_id, (distance, centroid_id)) AS cluster_id,
  min(distance) AS distance FROM d GROUP BY rid)
"""
)

GOLD_SEGMENTS_GIVEN_MODEL = (
    _SCORED
    + f"SELECT {', '.join('rows.' + c for c in _CLEAN_COLS.split(', '))}, CAST(best.cluster_id AS BIGINT) AS cluster_id "
    "FROM rows JOIN best USING (rid)"
)

ASSIGNED_DISTANCE = (
    _SCORED + "SELECT rows.transaction_id, CAST(best.cluster_id AS BIGINT) AS cluster_id, best.distance "
    "FROM rows JOIN best USING (rid)"
)

KMEANS_EVALUATE_GIVEN_MODEL = (
    _SCORED
    + """, per AS (SELECT cluster_id, avg(distance) AS s, sum(distance * distance) AS sd2, count(*) AS n
  FROM best GROUP BY cluster_id),
vec AS (SELECT cent.centroid_id, coalesce(cent.m, 0.0) AS m, cent.w FROM cent),
pair AS (
  SELECT a.centroid_id AS i, b.centroid_id AS j,
    sqrt((a.m - b.m) * (a.m - b.m) + (SELECT sum(power(
      coalesce((SELECT x.value FROM unnest(a.w) AS u(x) WHERE x.category = cats.category LIMIT 1), 0.0)
      - coalesce((SELECT x.value FROM unnest(b.w) AS u(x) WHERE x.category = cats.category LIMIT 1), 0.0), 2))
      FROM cats)) AS dist
  FROM vec a, vec b WHERE a.centroid_id <> b.centroid_id),
worst AS (SELECT p1.cluster_id, max((p1.s + p2.s) / pair.dist) AS r
  FROM per p1 JOIN per p2 ON p1.cluster_id <> p2.cluster_id
  JOIN pair ON pair.i = p1.cluster_id AND pair.j = p2.cluster_id GROUP BY p1.cluster_id)
SELECT CASE WHEN (SELECT count(*) FROM per) >= 2 THEN (SELECT avg(r) FROM worst) END AS davies_bouldin_index,
  (SELECT sum(sd2) / sum(n) FROM per) AS mean_squared_distance"""
)

CATEGORY_MIX = (
    _SCORED
    + """, g AS (SELECT best.cluster_id, rows.item_category, count(*) AS transaction_count
  FROM rows JOIN best USING (rid) GROUP BY 1, 2)
SELECT CAST(cluster_id AS BIGINT) AS cluster_id, item_category, transaction_count,
  transaction_count / sum(transaction_count) OVER (PARTITION BY cluster_id) AS share_of_cluster FROM g"""
)

CUSTOMER_DOMINANT_CLUSTER = (
    _SCORED
    + """, g AS (SELECT rows.customer_id, best.cluster_id, count(*) AS n FROM rows JOIN best USING (rid) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, cluster_id ASC) AS rk,
  sum(n) OVER (PARTITION BY customer_id) AS total, count(*) OVER (PARTITION BY customer_id) AS k FROM g)
SELECT customer_id, CAST(total AS BIGINT) AS transactions, k AS clusters, CAST(cluster_id AS BIGINT) AS dominant_cluster_id,
  n / total AS dominant_share FROM ranked WHERE rk = 1"""
)


# Re-derivation audit: clean rows against the raw rows with their id, and
# rejected rows against the raw rows with the same raw id text.
LINEAGE_AUDIT = _with(
    """, cpairs AS (
  SELECT c.transaction_id AS k, list_value(
      c.customer_id IS DISTINCT FROM d.customer_id,
      c.signup_date IS DISTINCT FROM d.signup_date, c.purchase_date IS DISTINCT FROM d.purchase_date,
      c.amount IS DISTINCT FROM d.amount, c.item_category IS DISTINCT FROM d.item_category,
      c.is_returned IS DISTINCT FROM d.is_returned,
      c.days_to_first_purchase IS DISTINCT FROM d.days_to_first_purchase,
      c.signup_date_was_missing IS DISTINCT FROM d.signup_date_was_missing,
      c.is_returned_was_missing IS DISTINCT FROM d.is_returned_was_missing) AS diff
  FROM c JOIN (
    SELECT transaction_id_norm AS transaction_id, customer_id_norm AS customer_id,
      coalesce(signup_date_typed, purchase_date_typed) AS signup_date, purchase_date_typed AS purchase_date,
      amount_typed AS amount, item_category_norm AS item_category, coalesce(is_returned_typed, false) AS is_returned,
      CAST(date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) AS BIGINT)
        AS days_to_first_purchase, signup_date_was_missing, is_returned_was_missing FROM t) d
  ON c.transaction_id = d.transaction_id),
rpairs AS (
  SELECT r.transaction_id AS k, list_value(
      r.customer_id IS DISTINCT FROM t.customer_id, r.signup_date IS DISTINCT FROM t.signup_date,
      r.purchase_date IS DISTINCT FROM t.purchase_date, r.amount IS DISTINCT FROM t.amount,
      r.item_category IS DISTINCT FROM t.item_category, r.is_returned IS DISTINCT FROM t.is_returned,
      r.signup_date_was_missing IS DISTINCT FROM t.signup_date_was_missing,
      r.is_returned_was_missing IS DISTINCT FROM t.is_returned_was_missing) AS diff
  FROM r JOIN t ON r.transaction_id = t.transaction_id),
cnames AS (SELECT unnest(['customer_id', 'signup_date', 'purchase_date', 'amount', 'item_category', 'is_returned',
  'days_to_first_purchase', 'signup_date_was_missing', 'is_returned_was_missing']) AS name,
  unnest(range(1, 10)) AS i),
rnames AS (SELECT unnest(['customer_id', 'signup_date', 'purchase_date', 'amount', 'item_category', 'is_returned',
  'signup_date_was_missing', 'is_returned_was_missing']) AS name, unnest(range(1, 9)) AS i)
SELECT 'clean' AS side, k AS transaction_id, name AS column_name, count(*) AS mismatched_pairs
FROM cpairs, cnames WHERE diff[i] GROUP BY k, name
UNION ALL
SELECT 'rejected', k, name, count(*) FROM rpairs, rnames WHERE diff[i] GROUP BY k, name"""
)


def _strict_date(c: str) -> str:
    return f"(regexp_full_match({c}, {_DATE}) AND substr({c}, 1, 4) <> '0000' AND try_cast({c} AS DATE) IS NOT NULL)"


BRONZE_CONTRACT_REPORT = f"""WITH checks AS (
  SELECT 'schema' AS "check", CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 'no_sql_null', count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL
    OR signup_date IS NULL OR purchase_date IS NULL OR amount IS NULL OR item_category IS NULL OR is_returned IS NULL)
    FROM txn_raw
  UNION ALL SELECT 'no_null_marker', count(*) FILTER (WHERE transaction_id = 'NULL' OR customer_id = 'NULL'
    OR purchase_date = 'NULL' OR amount = 'NULL' OR item_category = 'NULL') FROM txn_raw
  UNION ALL SELECT 'not_blank', count(*) FILTER (WHERE trim(transaction_id, {_WS}) = ''
    OR trim(customer_id, {_WS}) = '' OR trim(item_category, {_WS}) = '') FROM txn_raw
  UNION ALL SELECT 'unique_ids', count(*) - count(DISTINCT transaction_id) FROM txn_raw
  UNION ALL SELECT 'signup_parseable', count(*) FILTER (WHERE signup_date <> 'NULL'
    AND NOT {_strict_date('signup_date')}) FROM txn_raw
  UNION ALL SELECT 'purchase_parseable', count(*) FILTER (WHERE purchase_date IS NULL
    OR NOT {_strict_date('purchase_date')}) FROM txn_raw
  UNION ALL SELECT 'amount_parseable', count(*) FILTER (WHERE amount IS NULL OR NOT regexp_full_match(amount, {_AMOUNT})
    OR try_cast(amount AS DECIMAL(38,9)) IS NULL) FROM txn_raw
  UNION ALL SELECT 'returned_values', count(*) FILTER (WHERE is_returned NOT IN ('TRUE', 'FALSE', 'NULL')) FROM txn_raw)
SELECT "check", violations, violations = 0 AS passed FROM checks"""

# Delivered files split into lines (one trailing CR removed, final empty
# line dropped) and checked against the expected header and record shape.
_FIELD = """(?:"(?:[^"]|"")*"|[^,"]*)"""
_FILES = f"""WITH hdr AS (SELECT string_agg(column_name, ',' ORDER BY ordinal) AS h FROM feed_columns),
split AS (
  SELECT file_name, arrived_at, content,
    list_transform(string_split(content, chr(10)),
      lambda x: CASE WHEN suffix(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END) AS parts
  FROM feed_files),
lines AS (
  SELECT file_name, arrived_at, content,
    CASE WHEN length(content) = 0 THEN []::VARCHAR[]
      WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS ls
  FROM split),
files AS (
  SELECT file_name, arrived_at, content, ls[1] AS header, ls[2:] AS recs,
    list_position(list_transform(ls[2:], lambda l: NOT regexp_full_match(l, '{_FIELD}(?:,{_FIELD})*')), true)
      AS bad_quote,
    list_position(list_transform(ls[2:], lambda l: len(regexp_extract_all(',' || l, ',({_FIELD})', 1)) <> 7), true)
      AS bad_count
  FROM lines),
judged AS (
  SELECT files.*, CASE WHEN length(content) = 0 THEN 'empty_file'
      WHEN header IS DISTINCT FROM hdr.h THEN 'header_mismatch'
      WHEN coalesce(bad_quote, 0) > 0 THEN 'bad_quoting'
      WHEN coalesce(bad_count, 0) > 0 THEN 'wrong_field_count' END AS reason
  FROM files, hdr)
"""

CSV_QUARANTINE = (
    _FILES
    + """SELECT file_name, arrived_at, reason,
  CAST(CASE reason WHEN 'bad_quoting' THEN bad_quote WHEN 'wrong_field_count' THEN bad_count END AS BIGINT) AS bad_record
FROM judged WHERE reason IS NOT NULL"""
)


def _unquote(i: int) -> str:
    f = f"fs[{i}]"
    return (
        f"CASE WHEN prefix({f}, '\"') THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') "
        f"WHEN {f} = '' THEN NULL ELSE {f} END"
    )


BRONZE_LOAD_FILES = (
    _FILES
    + f""", recs AS (
  SELECT file_name, unnest(recs) AS line, unnest(range(1, len(recs) + 1)) AS n FROM judged WHERE reason IS NULL),
fields AS (SELECT file_name, n, regexp_extract_all(',' || line, ',({_FIELD})', 1) AS fs FROM recs)
SELECT {', '.join(_unquote(i) + ' AS ' + c for i, c in enumerate(_RAW_COLS.split(', '), start=1))},
  file_name AS source_file, CAST(n AS BIGINT) AS record_number FROM fields"""
)

GOLD_RESCORE = (
    _SCORED.replace("cent AS (SELECT centroid_id,", "cent0 AS (SELECT centroid_id,", 1).replace(
        "FROM model_centroids GROUP BY centroid_id),",
        """FROM model_centroids GROUP BY centroid_id),
cent AS (SELECT * FROM cent0),
swapped AS (SELECT c.centroid_id, CASE c.centroid_id WHEN 1 THEN (SELECT m FROM cent0 WHERE centroid_id = 2)
    WHEN 2 THEN (SELECT m FROM cent0 WHERE centroid_id = 1) ELSE c.m END AS m, c.w FROM cent0 c),""",
        1,
    )
    + """, d2 AS (
  SELECT rid, swapped.centroid_id,
    sqrt((z - coalesce(swapped.m, 0)) * (z - coalesce(swapped.m, 0)) + (
      SELECT sum(power((CASE WHEN rows.item_category = cats.category THEN 1.0 ELSE 0.0 END)
        - coalesce((SELECT x.value FROM unnest(swapped.w) AS u(x) WHERE x.category = cats.category LIMIT 1), 0.0), 2))
      FROM cats)) AS distance
  FROM rows, swapped),
best2 AS (SELECT rid, arg_min(centroid_id, (distance, centroid_id)) AS cluster_id FROM d2 GROUP BY rid)
SELECT CAST(best.cluster_id AS BIGINT) AS old_cluster_id, CAST(best2.cluster_id AS BIGINT) AS new_cluster_id,
  count(*) AS rows FROM best JOIN best2 USING (rid) GROUP BY 1, 2"""
)


def _differs(a: str, b: str, cols: list[str]) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in cols)


_CLEAN_LIST = _CLEAN_COLS.split(", ")
_REJ_LIST = _RAW_COLS.split(", ") + ["signup_date_was_missing", "is_returned_was_missing"]

# The thirteen Silver assertions over the split of the raw feed.
SILVER_ASSERTIONS_REPORT = _with(
    f""", d AS (
  SELECT transaction_id_norm AS transaction_id, customer_id_norm AS customer_id,
    coalesce(signup_date_typed, purchase_date_typed) AS signup_date, purchase_date_typed AS purchase_date,
    amount_typed AS amount, item_category_norm AS item_category, coalesce(is_returned_typed, false) AS is_returned,
    CAST(date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) AS BIGINT)
      AS days_to_first_purchase, signup_date_was_missing, is_returned_was_missing FROM t),
rn AS (SELECT CASE WHEN trim(transaction_id, {_WS}) NOT IN ('', 'NULL') THEN trim(transaction_id, {_WS}) END AS k FROM r),
outs AS (SELECT transaction_id AS k FROM c UNION SELECT k FROM rn),
checks AS (
  SELECT 1 AS o, 'clean_schema' AS "check", CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 2, 'rejected_schema', 0
  UNION ALL SELECT 3, 'clean_not_null', count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL
    OR signup_date IS NULL OR purchase_date IS NULL OR amount IS NULL OR item_category IS NULL OR is_returned IS NULL
    OR days_to_first_purchase IS NULL OR signup_date_was_missing IS NULL OR is_returned_was_missing IS NULL) FROM c
  UNION ALL SELECT 4, 'clean_rules', count(*) FILTER (WHERE amount <= 0 OR signup_date > purchase_date
    OR days_to_first_purchase IS DISTINCT FROM date_diff('day', signup_date, purchase_date)
    OR days_to_first_purchase < 0) FROM c
  UNION ALL SELECT 5, 'clean_unique_ids', count(*) - count(DISTINCT transaction_id) FROM c
  UNION ALL SELECT 6, 'rejected_unique_ids', count(transaction_id) - count(DISTINCT transaction_id) FROM r
  UNION ALL SELECT 7, 'row_counts', abs((SELECT count(*) FROM txn_raw) - (SELECT count(*) FROM c) - (SELECT count(*) FROM r))
  UNION ALL SELECT 8, 'ids_disjoint', count(*) FROM (SELECT DISTINCT transaction_id FROM c
    INTERSECT SELECT k FROM rn WHERE k IS NOT NULL)
  UNION ALL SELECT 9, 'ids_lost', count(*) FROM (SELECT transaction_id_norm FROM t EXCEPT SELECT k FROM outs)
  UNION ALL SELECT 10, 'ids_invented', count(*) FROM (SELECT k FROM outs EXCEPT SELECT transaction_id_norm FROM t)
  UNION ALL SELECT 11, 'reasons_populated', count(*) FILTER (WHERE len(rejection_reasons) = 0
    OR list_contains(list_transform(rejection_reasons, lambda x: x IS NULL), true)) FROM r
  UNION ALL SELECT 12, 'clean_lineage', count(*) FROM c JOIN d ON c.transaction_id = d.transaction_id
    WHERE {_differs('c', 'd', _CLEAN_LIST)}
  UNION ALL SELECT 13, 'rejected_lineage', count(*) FROM r JOIN t ON r.transaction_id = t.transaction_id
    WHERE {_differs('r', 't', _REJ_LIST)})
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""
)

# The five Gold gate checks over the clean snapshot and its scores.
GOLD_PUBLISH_GATE = (
    _SCORED
    + f""", g AS (SELECT rows.*, best.cluster_id FROM rows JOIN best USING (rid)),
sd AS (SELECT DISTINCT {_CLEAN_COLS} FROM c), gd AS (SELECT DISTINCT {_CLEAN_COLS} FROM g),
checks AS (
  SELECT 'valid_features' AS "check", count(*) FILTER (WHERE amount IS NULL OR item_category IS NULL OR amount <= 0)
    AS violations FROM c
  UNION ALL SELECT 'row_count', abs((SELECT count(*) FROM g) - (SELECT count(*) FROM c))
  UNION ALL SELECT 'gold_not_null', count(*) FILTER (WHERE cluster_id IS NULL OR transaction_id IS NULL) FROM g
  UNION ALL SELECT 'gold_unique_ids', count(*) - count(DISTINCT transaction_id) FROM g
  UNION ALL SELECT 'rows_equal', (SELECT count(*) FROM (SELECT * FROM sd EXCEPT SELECT * FROM gd))
    + (SELECT count(*) FROM (SELECT * FROM gd EXCEPT SELECT * FROM sd)))
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""
)


# Structure and use of the stored model.
MODEL_CHECK = (
    _SCORED
    + """, used AS (SELECT DISTINCT cluster_id FROM best),
checks AS (
  SELECT 'feature_list' AS "check", CASE WHEN
      (SELECT list_sort(list(DISTINCT feature)) FROM model_centroids) = ['amount', 'item_category']
      AND (SELECT list_sort(list(DISTINCT input)) FROM model_feature_info) = ['amount', 'item_category']
    THEN 0 ELSE 1 END AS violations
  UNION ALL SELECT 'centroid_count', abs(count(DISTINCT centroid_id) - 4) FROM model_centroids
  UNION ALL SELECT 'centroid_rows', count(*) FROM (SELECT centroid_id FROM model_centroids GROUP BY centroid_id
    HAVING count(*) FILTER (WHERE feature = 'amount') <> 1 OR count(*) FILTER (WHERE feature = 'item_category') <> 1
      OR count(*) <> 2)
  UNION ALL SELECT 'weight_sums', count(*) FILTER (WHERE categorical_value IS NULL
    OR abs(list_sum(list_transform(categorical_value, lambda w: coalesce(w.value, 0.0))) - 1.0) > 1e-6
    OR list_contains(list_transform(categorical_value, lambda w: w.value < 0), true))
    FROM model_centroids WHERE feature = 'item_category'
  UNION ALL SELECT 'unused_centroids', count(*) FROM (SELECT DISTINCT centroid_id FROM model_centroids
    WHERE centroid_id NOT IN (SELECT cluster_id FROM used))
  UNION ALL SELECT 'statistics_valid', CASE WHEN count(*) FILTER (WHERE stddev > 0) > 0 THEN 0 ELSE 1 END
    FROM model_feature_info WHERE input = 'amount')
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""
)

# Current clean feature statistics beside the model's stored ones.
FEATURE_DRIFT = _with(
    """, cats AS (SELECT DISTINCT w.category AS category FROM model_centroids, unnest(categorical_value) AS u(w)
  WHERE feature = 'item_category'),
cur AS (SELECT CAST(min(amount) AS DOUBLE) AS amin, CAST(max(amount) AS DOUBLE) AS amax,
  CAST(avg(amount) AS DOUBLE) AS amean, stddev_samp(CAST(amount AS DOUBLE)) AS astd,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) AS anull,
  CAST(count(DISTINCT item_category) AS DOUBLE) AS ccount,
  CAST(count(*) FILTER (WHERE item_category IS NULL) AS DOUBLE) AS cnull,
  CAST(count(*) FILTER (WHERE item_category IS NOT NULL AND item_category NOT IN (SELECT category FROM cats)) AS DOUBLE)
    AS unseen FROM c),
a AS (SELECT * FROM model_feature_info WHERE input = 'amount'),
ic AS (SELECT * FROM model_feature_info WHERE input = 'item_category'),
rows AS (
  SELECT 'amount' AS input, 'min' AS statistic, amin AS current, (SELECT min FROM a) AS trained FROM cur
  UNION ALL SELECT 'amount', 'max', amax, (SELECT max FROM a) FROM cur
  UNION ALL SELECT 'amount', 'mean', amean, (SELECT mean FROM a) FROM cur
  UNION ALL SELECT 'amount', 'stddev', astd, (SELECT stddev FROM a) FROM cur
  UNION ALL SELECT 'amount', 'null_count', anull, (SELECT CAST(null_count AS DOUBLE) FROM a) FROM cur
  UNION ALL SELECT 'item_category', 'category_count', ccount, (SELECT CAST(category_count AS DOUBLE) FROM ic) FROM cur
  UNION ALL SELECT 'item_category', 'null_count', cnull, (SELECT CAST(null_count AS DOUBLE) FROM ic) FROM cur
  UNION ALL SELECT 'item_category', 'unseen_category_rows', unseen, 0.0 FROM cur)
SELECT input, statistic, current, trained, current - trained AS difference FROM rows"""
)


NEAREST_CENTROIDS = (
    _SCORED
    + f""", ranked AS (SELECT rid, list(struct_pack(centroid_id := CAST(centroid_id AS BIGINT), distance := distance)
    ORDER BY distance, centroid_id) AS all_d FROM d GROUP BY rid)
SELECT {', '.join('rows.' + c for c in _CLEAN_COLS.split(', '))}, CAST(best.cluster_id AS BIGINT) AS centroid_id,
  ranked.all_d[1:5] AS nearest_centroids_distance
FROM rows JOIN best USING (rid) JOIN ranked USING (rid)"""
)

CENTROIDS_REPORT = """WITH s AS (SELECT mean, stddev FROM model_feature_info WHERE input = 'amount'),
m AS (SELECT centroid_id, feature, numerical_value,
  CASE WHEN categorical_value IS NULL THEN NULL
    ELSE list_sort(categorical_value) END AS categorical_value FROM model_centroids)
SELECT true AS standardized, centroid_id, feature, numerical_value, categorical_value FROM m
UNION ALL
SELECT false, centroid_id, feature, numerical_value * s.stddev + s.mean, categorical_value FROM m, s"""

# The twelve Gold assertions; Gold here is the clean rows scored with the
# published model.
GOLD_ASSERTIONS_REPORT = (
    _SCORED
    + f""", g AS (SELECT rows.*, CAST(best.cluster_id AS BIGINT) AS cluster_id, best.distance AS dist
    FROM rows JOIN best USING (rid)),
ids AS (SELECT DISTINCT centroid_id FROM model_centroids),
per AS (SELECT cluster_id, avg(dist) AS s FROM g GROUP BY cluster_id),
checks AS (
  SELECT 1 AS o, 'gold_schema' AS "check", CAST(0 AS BIGINT) AS violations
  UNION ALL SELECT 2, 'gold_not_null', count(*) FILTER (WHERE cluster_id IS NULL) FROM g
  UNION ALL SELECT 3, 'row_count', abs((SELECT count(*) FROM g) - (SELECT count(*) FROM c))
  UNION ALL SELECT 4, 'unique_ids', count(*) - count(DISTINCT transaction_id) FROM g
  UNION ALL SELECT 5, 'clean_ids_in_gold', count(*) FROM (SELECT transaction_id FROM c EXCEPT SELECT transaction_id FROM g)
  UNION ALL SELECT 6, 'gold_ids_in_clean', count(*) FROM (SELECT transaction_id FROM g EXCEPT SELECT transaction_id FROM c)
  UNION ALL SELECT 7, 'keyed_diff', count(*) FROM c JOIN g ON c.transaction_id = g.transaction_id
    WHERE {_differs('c', 'g', [x for x in _CLEAN_LIST if x != 'transaction_id'])}
  UNION ALL SELECT 8, 'feature_list', CASE WHEN (SELECT list_sort(list(DISTINCT feature)) FROM model_centroids)
    = ['amount', 'item_category'] THEN 0 ELSE 1 END
  UNION ALL SELECT 9, 'centroid_count', abs((SELECT count(*) FROM ids) - 4)
  UNION ALL SELECT 10, 'unknown_cluster_ids', count(*) FILTER (WHERE cluster_id NOT IN (SELECT centroid_id FROM ids)) FROM g
  UNION ALL SELECT 11, 'unused_centroids', count(*) FROM ids WHERE centroid_id NOT IN (SELECT cluster_id FROM g)
  UNION ALL SELECT 12, 'metrics_valid', CASE WHEN (SELECT count(*) FROM per) >= 2 THEN 0 ELSE 1 END)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""
)


# Streaming and incremental jobs end in the same tables as these batch
# statements, whatever the micro-batch sizes.
STREAMING_SILVER_ROUTING = _with(f"SELECT {_CLEAN_COLS}, source_file, ingested_at FROM c")

STREAMING_DAILY_REASON_COUNTS = _with(
    """SELECT purchase_date_typed AS purchase_day, reason AS rejection_reason, count(*) AS rejected_rows
FROM (SELECT purchase_date_typed, unnest(rejection_reasons) AS reason FROM v) GROUP BY 1, 2"""
)

STREAMING_DEDUP_FIRST_SEEN = _with(
    f"""SELECT transaction_id_norm AS transaction_key, {_RAW_COLS}, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at ASC, {_ORDER_ASC}) AS rn
  FROM t WHERE transaction_id_norm IS NOT NULL) WHERE rn = 1"""
)

SILVER_UPSERT_LATEST = _with(
    f""", latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at DESC, {_ORDER_DESC}) AS rn
    FROM v WHERE transaction_id_norm IS NOT NULL) WHERE rn = 1 AND len(rejection_reasons) = 0)
SELECT transaction_id_norm AS transaction_id, customer_id_norm AS customer_id,
  coalesce(signup_date_typed, purchase_date_typed) AS signup_date, purchase_date_typed AS purchase_date,
  amount_typed AS amount, item_category_norm AS item_category, coalesce(is_returned_typed, false) AS is_returned,
  CAST(date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) AS BIGINT)
    AS days_to_first_purchase, signup_date_was_missing, is_returned_was_missing, ingested_at AS last_ingested_at
FROM latest"""
)

SILVER_BY_PURCHASE_MONTH = _with(f"SELECT {_CLEAN_COLS}, strftime(purchase_date, '%Y-%m') AS purchase_month FROM c")

STREAMING_SEGMENT_SCORING = (
    _SCORED
    + f"SELECT {', '.join('rows.' + c for c in _CLEAN_COLS.split(', '))}, CAST(best.cluster_id AS BIGINT) AS cluster_id, "
    "rows.ingested_at FROM rows JOIN best USING (rid)"
)


# Gold kept from the upserted clean table: newest clean version per id, scored.
_LATEST_CLEAN = f"""lc AS (
  SELECT transaction_id_norm AS transaction_id, customer_id_norm AS customer_id,
    coalesce(signup_date_typed, purchase_date_typed) AS signup_date, purchase_date_typed AS purchase_date,
    amount_typed AS amount, item_category_norm AS item_category, coalesce(is_returned_typed, false) AS is_returned,
    CAST(date_diff('day', coalesce(signup_date_typed, purchase_date_typed), purchase_date_typed) AS BIGINT)
      AS days_to_first_purchase, signup_date_was_missing, is_returned_was_missing
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at DESC, {_ORDER_DESC}) AS rn
        FROM v WHERE transaction_id_norm IS NOT NULL) WHERE rn = 1 AND len(rejection_reasons) = 0),
"""
GOLD_FROM_LATEST = (
    _SCORED.replace("rows AS (SELECT row_number() OVER () AS rid, c.*,", _LATEST_CLEAN + "rows AS (SELECT row_number() OVER () AS rid, lc.*,", 1)
    .replace("ELSE (CAST(amount AS DOUBLE) - stats.mean) / stats.stddev END AS z FROM c, stats)",
             "ELSE (CAST(amount AS DOUBLE) - stats.mean) / stats.stddev END AS z FROM lc, stats)", 1)
    + f"SELECT {', '.join('rows.' + c for c in _CLEAN_COLS.split(', '))}, CAST(best.cluster_id AS BIGINT) AS cluster_id "
    "FROM rows JOIN best USING (rid)"
)


# Appending in arrival order keeps only the first delivery of each content.
BRONZE_INCREMENTAL_APPEND = f"""WITH loaded AS ({BRONZE_LOAD_FILES}),
firsts AS (
  SELECT file_name, arrived_at FROM (
    SELECT file_name, arrived_at,
      row_number() OVER (PARTITION BY sha256(content) ORDER BY arrived_at, file_name) AS rn
    FROM feed_files) WHERE rn = 1)
SELECT loaded.*, firsts.arrived_at AS loaded_at FROM loaded JOIN firsts ON loaded.source_file = firsts.file_name"""

_CLEAN = ", ".join(feed.CLEAN_NAMES)

SILVER_ROWS_EQUAL_ROWS = f"""
SELECT 'silver' AS side, * FROM (SELECT {_CLEAN} FROM branch_clean EXCEPT SELECT {_CLEAN} FROM branch_segments)
UNION ALL
SELECT 'gold', * FROM (SELECT {_CLEAN} FROM branch_segments EXCEPT SELECT {_CLEAN} FROM branch_clean)
"""

_OTHERS = [c for c in feed.CLEAN_NAMES if c != feed.KEY]

KEYED_DIFF_ROWS = f"""
WITH g AS (SELECT row_number() OVER () AS r, * FROM branch_segments),
pairs AS (
  SELECT g.r, list_filter([{", ".join(f"CASE WHEN bool_or(g.{c} IS DISTINCT FROM s.{c}) THEN '{c}' END" for c in _OTHERS)}], lambda c: c IS NOT NULL) AS differing_columns,
    count(*) AS silver_rows, count(*) FILTER (WHERE {" AND ".join(f"g.{c} IS NOT DISTINCT FROM s.{c}" for c in _OTHERS)}) AS equal_silver_rows
  FROM g JOIN branch_clean s USING (transaction_id) GROUP BY g.r)
SELECT {_CLEAN}, cluster_id, differing_columns, silver_rows, equal_silver_rows FROM g JOIN pairs USING (r) WHERE len(differing_columns) > 0
"""

BRANCH_GOLD_REPAIR = f"""
WITH u AS (SELECT cluster_id, item_category, amount::DOUBLE AS a FROM branch_segments WHERE amount > 0 AND item_category IS NOT NULL),
stats AS (SELECT avg(a) AS mean, stddev_samp(a) AS s FROM u),
cent AS (SELECT cluster_id, count(*) AS n, avg(CASE WHEN s > 0 THEN (a - mean) / s ELSE 0 END) AS center FROM u, stats GROUP BY cluster_id),
shares AS (SELECT cluster_id, item_category, count(*) / any_value(n) AS p FROM u JOIN cent USING (cluster_id) GROUP BY ALL),
squares AS (SELECT cluster_id, sum(p * p) AS q FROM shares GROUP BY cluster_id),
wanted AS (SELECT DISTINCT amount, item_category FROM branch_clean WHERE amount > 0 AND item_category IS NOT NULL),
scored AS (
  SELECT w.amount, w.item_category, arg_min(c.cluster_id, (
    pow(CASE WHEN s > 0 THEN (w.amount::DOUBLE - mean) / s ELSE 0 END - center, 2) + q - 2 * coalesce(p, 0), c.cluster_id)) AS near
  FROM wanted w CROSS JOIN stats CROSS JOIN cent c JOIN squares USING (cluster_id)
    LEFT JOIN shares h ON h.cluster_id = c.cluster_id AND h.item_category = w.item_category GROUP BY ALL),
votes AS (SELECT transaction_id, amount, item_category, cluster_id, count(*) AS n FROM branch_segments GROUP BY ALL),
known AS (SELECT transaction_id, amount, item_category, arg_min(cluster_id, (-n, cluster_id)) AS known FROM votes GROUP BY ALL)
SELECT {", ".join(f"b.{c}" for c in feed.CLEAN_NAMES)}, coalesce(known, near) AS cluster_id,
  CASE WHEN known IS NOT NULL THEN 'kept' WHEN near IS NOT NULL THEN 'scored' ELSE 'unscorable' END AS cluster_source
FROM branch_clean b
  LEFT JOIN known k ON k.transaction_id = b.transaction_id AND k.amount IS NOT DISTINCT FROM b.amount AND k.item_category IS NOT DISTINCT FROM b.item_category
  LEFT JOIN scored s ON s.amount = b.amount AND s.item_category = b.item_category
"""

TRANSACTION_HISTORY = _with(
    f""", o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id_norm ORDER BY ingested_at, {_ORDER_ASC}) AS n
  FROM v WHERE transaction_id_norm IS NOT NULL),
s AS (SELECT *, row(customer_id, signup_date, purchase_date, amount, item_category, is_returned) AS x FROM o),
m AS (SELECT b.*, CASE WHEN a.n IS NOT NULL AND a.x IS NOT DISTINCT FROM b.x THEN 0 ELSE 1 END AS starts
      FROM s b LEFT JOIN s a ON a.transaction_id_norm = b.transaction_id_norm AND a.n = b.n - 1),
w AS (SELECT *, sum(starts) OVER (PARTITION BY transaction_id_norm ORDER BY n) AS version FROM m),
g AS (SELECT transaction_id_norm AS transaction_id, CAST(version AS BIGINT) AS version, arg_min(x, n) AS x,
        min(ingested_at) AS valid_from, count(*) AS received_rows, arg_min(rejection_reasons, n) AS rejection_reasons
      FROM w GROUP BY ALL)
SELECT transaction_id, version, x[1], x[2], x[3], x[4], x[5], x[6], valid_from,
  lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to, received_rows, rejection_reasons FROM g"""
)

MONTHLY_SALES_REPORT = f"""WITH l AS ({SILVER_UPSERT_LATEST}),
t AS (
  SELECT date_trunc('month', purchase_date) AS m, item_category, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    sum(amount) AS sales, coalesce(sum(amount) FILTER (WHERE is_returned), 0) AS returned
  FROM l GROUP BY GROUPING SETS ((m, item_category), (m)))
SELECT strftime(t.m, '%Y-%m') AS purchase_month, t.item_category, t.transactions, t.customers, t.sales, t.returned, t.sales - p.sales AS sales_change,
  (SELECT min(purchase_date) FROM l) <= t.m AND (SELECT max(purchase_date) FROM l) >= last_day(t.m) AS month_is_complete
FROM t LEFT JOIN t p ON p.m = t.m - INTERVAL 1 MONTH AND p.item_category IS NOT DISTINCT FROM t.item_category"""

CATEGORY_SPELLINGS = _with(
    r""", d AS (SELECT item_category, count(*) AS clean_rows,
  trim(regexp_replace(lower(nfc_normalize(item_category)), '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS same
  FROM c GROUP BY item_category)
SELECT item_category, clean_rows, first_value(item_category) OVER (PARTITION BY same ORDER BY clean_rows DESC, item_category) AS preferred_category,
  count(*) OVER (PARTITION BY same) AS spellings,
  item_category IN (SELECT w.category FROM model_centroids, unnest(categorical_value) AS u(w)) AS in_model
FROM d"""
)

ORACLES = {
    "transaction_history": TRANSACTION_HISTORY,
    "monthly_sales_report": MONTHLY_SALES_REPORT,
    "category_spellings": CATEGORY_SPELLINGS,
    "normalized_feed": NORMALIZED_FEED,
    "typed_feed": TYPED_FEED,
    "silver_validated": SILVER_VALIDATED,
    "silver_clean": SILVER_CLEAN,
    "silver_rejected": SILVER_REJECTED,
    "reason_histogram": REASON_HISTOGRAM,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "missingness_profile": MISSINGNESS_PROFILE,
    "keys_disjoint": KEYS_DISJOINT,
    "keys_coverage": KEYS_COVERAGE,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS,
    "resent_keyed_diff": RESENT_KEYED_DIFF,
    "join_fanout": JOIN_FANOUT,
    "entity_profile": ENTITY_PROFILE,
    "customer_signup_conflicts": CUSTOMER_SIGNUP_CONFLICTS,
    "customer_summary": CUSTOMER_SUMMARY,
    "return_rates_by_category": RETURN_RATES_BY_CATEGORY,
    "category_validity_profile": CATEGORY_VALIDITY_PROFILE,
    "daily_intake": DAILY_INTAKE,
    "late_arrivals": LATE_ARRIVALS,
    "file_quality_report": FILE_QUALITY_REPORT,
    "distinct_feature_vectors": DISTINCT_FEATURE_VECTORS,
    "model_input_guard": MODEL_INPUT_GUARD,
    "silver_publish_gate": SILVER_PUBLISH_GATE,
    "gold_segments_given_model": GOLD_SEGMENTS_GIVEN_MODEL,
    "assigned_distance": ASSIGNED_DISTANCE,
    "kmeans_evaluate_given_model": KMEANS_EVALUATE_GIVEN_MODEL,
    "category_mix": CATEGORY_MIX,
    "customer_dominant_cluster": CUSTOMER_DOMINANT_CLUSTER,
    "lineage_audit": LINEAGE_AUDIT,
    "gold_rescore": GOLD_RESCORE,
    "silver_assertions_report": SILVER_ASSERTIONS_REPORT,
    "gold_publish_gate": GOLD_PUBLISH_GATE,
    "model_check": MODEL_CHECK,
    "feature_drift": FEATURE_DRIFT,
    "nearest_centroids": NEAREST_CENTROIDS,
    "centroids_report": CENTROIDS_REPORT,
    "gold_assertions_report": GOLD_ASSERTIONS_REPORT,
    "silver_rows_equal_rows": SILVER_ROWS_EQUAL_ROWS,
    "keyed_diff_rows": KEYED_DIFF_ROWS,
    "branch_gold_repair": BRANCH_GOLD_REPAIR,
}
