-- Shared CTEs of the reference SQL: raw feed -> bronze -> silver, in DuckDB.
-- Composed as "WITH <these CTEs> <a query>" by txlens.plans.sql.reference_sql.
-- Missing-value tokens of the export: empty text and the pandas CSV defaults.
missing_tokens(token) AS (
  VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
         ('nan'), ('null')
),
raw AS (
  SELECT
    CASE WHEN transaction_id IN (SELECT token FROM missing_tokens) THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN account_id IN (SELECT token FROM missing_tokens) THEN NULL ELSE account_id END AS account_id,
    CASE WHEN merchant_id IN (SELECT token FROM missing_tokens) THEN NULL ELSE merchant_id END AS merchant_id,
    CASE WHEN device_id IN (SELECT token FROM missing_tokens) THEN NULL ELSE device_id END AS device_id,
    CASE WHEN transaction_amount IN (SELECT token FROM missing_tokens) THEN NULL ELSE transaction_amount END AS transaction_amount,
    CASE WHEN transaction_type IN (SELECT token FROM missing_tokens) THEN NULL ELSE transaction_type END AS transaction_type,
    CASE WHEN transaction_date IN (SELECT token FROM missing_tokens) THEN NULL ELSE transaction_date END AS transaction_date,
    CASE WHEN transaction_duration IN (SELECT token FROM missing_tokens) THEN NULL ELSE transaction_duration END AS transaction_duration,
    CASE WHEN channel IN (SELECT token FROM missing_tokens) THEN NULL ELSE channel END AS channel,
    CASE WHEN customer_age IN (SELECT token FROM missing_tokens) THEN NULL ELSE customer_age END AS customer_age,
    CASE WHEN customer_occupation IN (SELECT token FROM missing_tokens) THEN NULL ELSE customer_occupation END AS customer_occupation,
    CASE WHEN account_balance IN (SELECT token FROM missing_tokens) THEN NULL ELSE account_balance END AS account_balance,
    CASE WHEN previous_transaction_date IN (SELECT token FROM missing_tokens) THEN NULL ELSE previous_transaction_date END AS previous_transaction_date,
    CASE WHEN location IN (SELECT token FROM missing_tokens) THEN NULL ELSE location END AS location,
    CASE WHEN ip_address IN (SELECT token FROM missing_tokens) THEN NULL ELSE ip_address END AS ip_address,
    CASE WHEN login_attempts IN (SELECT token FROM missing_tokens) THEN NULL ELSE login_attempts END AS login_attempts,
    source_file,
    arrived_at
  FROM bank_feed
),
amount_kept AS (
  SELECT * FROM raw WHERE TRY_CAST(trim(transaction_amount) AS DECIMAL(38,10)) >= 0
),
complete_kept AS (
  SELECT * FROM amount_kept
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND merchant_id IS NOT NULL
    AND device_id IS NOT NULL AND transaction_amount IS NOT NULL AND transaction_type IS NOT NULL
    AND transaction_date IS NOT NULL AND transaction_duration IS NOT NULL AND channel IS NOT NULL
    AND customer_age IS NOT NULL AND customer_occupation IS NOT NULL AND account_balance IS NOT NULL
    AND previous_transaction_date IS NOT NULL AND location IS NOT NULL AND ip_address IS NOT NULL
    AND login_attempts IS NOT NULL
),
bronze AS (
  SELECT transaction_id, account_id, merchant_id, device_id, transaction_amount, transaction_type,
         transaction_date, transaction_duration, channel, customer_age, customer_occupation,
         account_balance, previous_transaction_date, location, ip_address, login_attempts,
         min(source_file) AS source_file
  FROM complete_kept
  GROUP BY ALL
),
typed_rows AS (
  SELECT
    transaction_id,
    account_id,
    TRY_CAST(trim(transaction_amount) AS DECIMAL(10,2)) AS amount,
    merchant_id,
    transaction_type,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN TRY_CAST(trim(transaction_duration) AS DECIMAL(38,0)) BETWEEN 0 AND 2147483647
         THEN CAST(TRY_CAST(trim(transaction_duration) AS DECIMAL(38,0)) AS INTEGER) END AS duration,
    channel
  FROM bronze
),
typed AS (
  SELECT DISTINCT * FROM typed_rows
),
locations AS (
  SELECT CAST(row_number() OVER (ORDER BY ip_address, city) AS BIGINT) AS location_id, ip_address, city
  FROM (SELECT DISTINCT ip_address, location AS city FROM bronze) AS pairs
),
accounts AS (
  SELECT
    account_id,
    max(CASE WHEN logins BETWEEN -2147483648 AND 2147483647 THEN CAST(logins AS INTEGER) END) AS login_attempts,
    CAST(max(CASE WHEN age BETWEEN 0 AND 255 THEN CAST(age AS INTEGER) END) AS SMALLINT) AS age,
    max(customer_occupation) AS occupation,
    max(TRY_CAST(trim(account_balance) AS DECIMAL(15,2))) AS balance
  FROM (
    SELECT *, TRY_CAST(trim(login_attempts) AS DECIMAL(38,0)) AS logins,
              TRY_CAST(trim(customer_age) AS DECIMAL(38,0)) AS age
    FROM bronze
  ) AS b
  GROUP BY account_id
),
tx_location AS (
  SELECT b.transaction_id, min(l.location_id) AS location_id
  FROM bronze AS b
  JOIN locations AS l ON l.ip_address = b.ip_address AND l.city = b.location
  GROUP BY b.transaction_id
),
silver AS (
  SELECT t.transaction_id, t.account_id, t.amount, t.merchant_id, t.transaction_type, t.ts,
         t.duration, t.channel, x.location_id
  FROM typed AS t
  LEFT JOIN tx_location AS x ON x.transaction_id = t.transaction_id
),
silver_ordered AS (
  SELECT *,
         hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS secs,
         row_number() OVER (ORDER BY transaction_id, account_id, amount, merchant_id, transaction_type,
                                     ts, duration, channel, location_id) AS rid
  FROM silver
),
-- Per-account history, ordered by ts (nulls first), transaction_id, amount.
history AS (
  SELECT *,
         lag(ts) OVER w AS prev_ts,
         min(ts) OVER f AS block_start,
         sum(amount) OVER f AS frame_sum,
         count(amount) OVER f AS frame_n,
         count(transaction_id) OVER f AS frame_ids
  FROM silver_ordered
  WINDOW w AS (PARTITION BY account_id ORDER BY ts ASC NULLS FIRST, transaction_id, amount),
         f AS (PARTITION BY account_id ORDER BY ts ASC NULLS FIRST, transaction_id, amount
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
bursts AS (
  SELECT *,
         CASE WHEN frame_n > 0 THEN
           CAST(CAST((2 * CAST(frame_sum * 100 AS HUGEINT) * 10000 + frame_n) // (2 * frame_n) AS DECIMAL(20,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))
         END AS avg_amount,
         date_sub('hour', block_start, ts) AS span_hours
  FROM history
),
burst_status AS (
  SELECT *,
         CASE WHEN frame_ids > 3 AND span_hours < 120 AND avg_amount < 10
              THEN 'Suspeita de Ataque de Esteira' ELSE 'Normal' END AS status
  FROM bursts
),
short_kept AS (
  SELECT *,
         count(account_id) OVER (PARTITION BY account_id ORDER BY ts ASC NULLS FIRST, transaction_id, amount
                                 ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS tx_count,
         date_sub('minute', prev_ts, ts) AS gap_minutes
  FROM history
  WHERE prev_ts IS NOT NULL
),
short_interval AS (
  SELECT * FROM short_kept WHERE gap_minutes < 60
),
risk_flags AS (
  SELECT
    s.transaction_id, s.account_id, s.ts, s.amount,
    CASE WHEN a.account_id IS NULL THEN NULL
         WHEN a.login_attempts > 1 AND s.secs BETWEEN 57600 AND 67800 AND s.amount > 200.00 THEN 'SUSPEITO'
         WHEN a.login_attempts > 2 AND s.amount < 60.00 THEN 'Teste de Cartão'
         WHEN s.amount > 10000 THEN 'Alto Valor'
         ELSE 'Regular' END AS label,
    COALESCE(s.secs < 32400 OR s.secs > 57600 OR isodow(s.ts) IN (6, 7)
             OR CAST(s.ts AS DATE) IN (DATE '2022-12-25', DATE '2022-12-26'), FALSE) AS off_hours,
    b.status = 'Suspeita de Ataque de Esteira' AS burst,
    si.rid IS NOT NULL AS short_interval
  FROM silver_ordered AS s
  LEFT JOIN accounts AS a ON a.account_id = s.account_id
  JOIN burst_status AS b ON b.rid = s.rid
  LEFT JOIN short_interval AS si ON si.rid = s.rid
),
case_labels AS (
  SELECT transaction_id, arg_max(is_fraud, (closed_at, case_id)) AS is_fraud
  FROM case_outcomes
  WHERE is_fraud IS NOT NULL
  GROUP BY transaction_id
),
account_city AS (
  SELECT a.account_id, sum(s.amount) AS total_amount, l.city
  FROM silver AS s
  JOIN accounts AS a ON a.account_id = s.account_id
  JOIN locations AS l ON l.location_id = s.location_id
  GROUP BY a.account_id, l.city
)
