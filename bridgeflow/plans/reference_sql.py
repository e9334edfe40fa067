"""DuckDB SQL that states what each job returns, for testing the Spark jobs.

Each constant is a complete query over tables registered as views:
``reference_sql`` holds those over the landed tables alone, named like their
files (``bridge_transfers``, ``price_responses``, ...), ``model_sql`` those that
also read the stored models ``stg_transfers`` and ``fct``, the staged transfers
and the enriched fact. The two models themselves are tested on rows computed by
hand. Spark's rules are spelled out where DuckDB's differ (JSON validity).
"""

from __future__ import annotations

_ZERO = "0x0000000000000000000000000000000000000000"

_CHAINS = "('arbitrum', 'gnosis', 'mantle', 'megaeth', 'apechain', 'bob', 'sophon', 'kaia', 'stable')"
_LABELS = "('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')"


def _json(key: str) -> str:
    return f"json_extract_string(_j, '$.{key}')"


PRICES_CTE = """
_price_items AS (
    SELECT chain, token_address, raw_address,
           unnest(json_transform(body, '{"prices": "DOUBLE[][]"}').prices) AS pt
    FROM price_responses
    WHERE status = 200 AND json_valid(body)
),
raw_token_prices AS (
    SELECT chain, token_address, raw_address,
           DATE '1970-01-01' + CAST(floor(CAST(pt[1] AS BIGINT) / 86400000) AS INTEGER) AS price_date,
           make_timestamp(CAST(pt[1] AS BIGINT) * 1000) AS observed_at,
           pt[2] AS price_usd
    FROM _price_items
),
_decimals AS (
    SELECT lower(NULLIF(token_address, '')) AS addr, max(decimals) AS decimals
    FROM token_decimals GROUP BY 1
),
stg_token_prices AS (
    SELECT p.chain, lower(p.token_address) AS token_address, lower(p.raw_address) AS raw_address,
           p.price_date, p.price_usd, CAST(coalesce(d.decimals, 18) AS INTEGER) AS decimals
    FROM raw_token_prices p LEFT JOIN _decimals d ON lower(p.token_address) = d.addr
    WHERE p.price_usd IS NOT NULL AND p.price_usd > 0
)"""

FX_CTE = """
_fx AS (
    SELECT TRY_CAST(time_period AS DATE) AS rate_date, TRY_CAST(obs_value AS DOUBLE) AS v
    FROM fx_observations
),
_fx_ok AS (
    SELECT rate_date, v AS eur_usd_rate, CASE WHEN v <> 0 THEN 1.0 / v END AS usd_to_eur
    FROM _fx WHERE v IS NOT NULL AND isfinite(v)
),
raw_eur_rates AS (
    SELECT * FROM _fx_ok
    UNION ALL
    SELECT CAST(d AS DATE), 1.082, 1.0 / 1.082
    FROM range(TIMESTAMP '2026-01-25', TIMESTAMP '2026-02-16', INTERVAL 1 DAY) t(d)
    WHERE NOT EXISTS (SELECT 1 FROM _fx_ok)
),
stg_eur_rates AS (
    SELECT rate_date, eur_usd_rate, usd_to_eur FROM raw_eur_rates WHERE usd_to_eur IS NOT NULL
)"""

SENTIMENT_CTE = """
_pull_items AS (
    SELECT fetched_at,
           unnest(json_transform(body,
               '{"data": [{"value": "VARCHAR", "value_classification": "VARCHAR", "timestamp": "VARCHAR"}]}').data) AS item
    FROM sentiment_responses
    WHERE status = 200 AND json_valid(body)
),
_sentiment_items AS (
    SELECT DATE '1970-01-01' + CAST(floor(TRY_CAST(item.timestamp AS BIGINT) / 86400) AS INTEGER) AS date,
           TRY_CAST(item.value AS BIGINT) AS value,
           item.value_classification AS value_classification,
           fetched_at
    FROM _pull_items
),
raw_fear_greed AS (
    SELECT date, value, value_classification, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, value DESC NULLS LAST,
                                     value_classification DESC NULLS LAST) AS _rn
        FROM _sentiment_items WHERE date IS NOT NULL
    ) WHERE _rn = 1
),
stg_fear_greed AS (
    SELECT date AS fear_greed_date, CAST(value AS INTEGER) AS fear_greed_score,
           value_classification AS fear_greed_label
    FROM raw_fear_greed WHERE value IS NOT NULL
)"""

ALL_CTES = "WITH " + ",".join([PRICES_CTE, FX_CTE, SENTIMENT_CTE])

LOAD_RAW_TRANSFERS = """
SELECT evt_tx_hash, evt_index, chain, contract_address, evt_block_date, evt_block_time, evt_block_number,
       evt_tx_from, evt_tx_to, evt_tx_index, bridgeData, ingested_at
FROM bridge_transfers"""

LOAD_NATIVE_TOKENS = """
SELECT NULLIF(chain_name, '') AS chain_name, NULLIF(wrapped_native_token_address, '') AS wrapped_native_token_address,
       NULLIF(native_symbol, '') AS native_symbol, NULLIF(notes, '') AS notes
FROM native_tokens"""

LOAD_TOKEN_DECIMALS = """
SELECT NULLIF(token_address, '') AS token_address, NULLIF(symbol, '') AS symbol, CAST(decimals AS INTEGER) AS decimals,
       NULLIF(notes, '') AS notes
FROM token_decimals"""

STAGE_TOKEN_PRICES = ALL_CTES + "\nSELECT * FROM stg_token_prices"
STAGE_EUR_RATES = ALL_CTES + "\nSELECT * FROM stg_eur_rates"
STAGE_FEAR_GREED = ALL_CTES + "\nSELECT * FROM stg_fear_greed"
INGEST_TOKEN_PRICES = ALL_CTES + "\nSELECT * FROM raw_token_prices"
INGEST_EUR_RATES = ALL_CTES + "\nSELECT * FROM raw_eur_rates"
INGEST_FEAR_GREED = ALL_CTES + "\nSELECT * FROM raw_fear_greed"

DAILY_VOLUME_BY_CHAIN = ALL_CTES + """
SELECT source_chain, block_date, sum(volume_usd) AS total_volume_usd, sum(volume_eur) AS total_volume_eur,
       count(*) AS transfer_count, count(volume_usd) AS priced_transfer_count,
       count(*) - count(volume_usd) AS unpriced_transfer_count, avg(volume_usd) AS avg_volume_usd,
       count(CASE WHEN is_native_token THEN 1 END) AS native_token_transfers,
       count(CASE WHEN NOT is_native_token THEN 1 END) AS erc20_transfers,
       max(fear_greed_score) AS fear_greed_score, max(fear_greed_label) AS fear_greed_label
FROM fct GROUP BY source_chain, block_date
ORDER BY block_date NULLS LAST, total_volume_usd DESC NULLS LAST"""

DAILY_VOLUME_BY_BRIDGE = ALL_CTES + """
SELECT bridge_name, block_date, sum(volume_usd) AS total_volume_usd, sum(volume_eur) AS total_volume_eur,
       count(*) AS transfer_count, count(DISTINCT source_chain) AS source_chain_count,
       avg(volume_usd) AS avg_volume_usd, median(volume_usd) AS median_volume_usd,
       max(fear_greed_score) AS fear_greed_score, max(fear_greed_label) AS fear_greed_label
FROM fct GROUP BY bridge_name, block_date
ORDER BY block_date NULLS LAST, total_volume_usd DESC NULLS LAST"""

DAILY_VOLUME_BY_INTEGRATOR = ALL_CTES + """
SELECT integrator, block_date, sum(volume_usd) AS total_volume_usd, sum(volume_eur) AS total_volume_eur,
       count(*) AS transfer_count, count(DISTINCT source_chain) AS chains_used,
       count(DISTINCT bridge_name) AS bridges_used, avg(volume_usd) AS avg_volume_usd,
       max(fear_greed_score) AS fear_greed_score, max(fear_greed_label) AS fear_greed_label
FROM fct GROUP BY integrator, block_date
ORDER BY block_date NULLS LAST, total_volume_usd DESC NULLS LAST"""

DAILY_VOLUME_BY_TOKEN = ALL_CTES + """
SELECT source_chain, sending_asset_id, block_date, count(*) AS transfer_count,
       count(volume_usd) AS priced_transfer_count, sum(amount_adjusted) AS total_amount,
       sum(volume_usd) AS total_volume_usd
FROM fct GROUP BY 1, 2, 3"""

UNPRICED_SHARE_BY_DAY = ALL_CTES + """
SELECT block_date, count(*) AS rows, count(*) - count(volume_usd) AS unpriced,
       (count(*) - count(volume_usd)) / count(*) AS unpriced_share
FROM fct GROUP BY block_date"""

FACT_KEY_DUPLICATES = ALL_CTES + """
SELECT tx_hash, log_index, count(*) AS rows FROM fct
WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

PRICE_GRAIN_VIOLATIONS = ALL_CTES + """
SELECT chain, token_address, price_date, count(*) AS rows, min(price_usd) AS min_price, max(price_usd) AS max_price
FROM stg_token_prices GROUP BY 1, 2, 3 HAVING count(*) > 1"""

NEGATIVE_AMOUNT_CHECK = ALL_CTES + """
SELECT tx_hash, log_index, amount_raw, amount_adjusted FROM fct WHERE amount_adjusted < 0"""

CROSS_CHAIN_FLOWS = ALL_CTES + """,
_names AS (SELECT chain_id, min(chain_name) AS chain_name FROM chain_registry GROUP BY chain_id)
SELECT f.source_chain, f.destination_chain_id, n.chain_name AS destination_chain_name, count(*) AS transfer_count,
       sum(f.volume_usd) AS total_volume_usd, sum(f.volume_eur) AS total_volume_eur
FROM fct f LEFT JOIN _names n ON f.destination_chain_id = n.chain_id
GROUP BY 1, 2, 3"""

VOLUME_BY_SENTIMENT_LABEL = ALL_CTES + """
SELECT fear_greed_label, count(DISTINCT block_date) AS days, count(*) AS transfer_count,
       sum(volume_usd) AS total_volume_usd,
       CASE WHEN count(DISTINCT block_date) > 0 THEN sum(volume_usd) / count(DISTINCT block_date) END
           AS avg_daily_volume_usd
FROM fct GROUP BY fear_greed_label"""

BRIDGE_RANK_BY_SENTIMENT = ALL_CTES + """,
_t AS (
    SELECT fear_greed_label, bridge_name, sum(volume_usd) AS total_volume_usd, count(*) AS transfer_count
    FROM fct GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY fear_greed_label ORDER BY total_volume_usd DESC NULLS LAST) AS INTEGER)
          AS rank_in_label
FROM _t"""

_POINTS = """,
_points AS (
    SELECT block_date, CAST(max(fear_greed_score) AS DOUBLE) AS x, sum(volume_usd) AS y
    FROM fct WHERE block_date IS NOT NULL GROUP BY block_date
),
_used AS (SELECT * FROM _points WHERE x IS NOT NULL AND y IS NOT NULL)"""

VOLUME_SENTIMENT_CORRELATION = ALL_CTES + _POINTS + """
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM _used"""

VOLUME_SENTIMENT_REGRESSION = ALL_CTES + _POINTS + """
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END
           AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) * covar_samp(x, y) / (var_samp(x) * var_samp(y)) END AS r_squared
FROM _used"""


def _share(dim: str) -> str:
    return ALL_CTES + f""",
_daily AS (
    SELECT {dim}, block_date, sum(volume_usd) AS total_volume_usd FROM fct
    WHERE block_date IS NOT NULL GROUP BY 1, 2
),
_tot AS (SELECT block_date, sum(total_volume_usd) AS day_total FROM _daily GROUP BY 1),
_s AS (
    SELECT d.{dim}, d.block_date, d.total_volume_usd, t.day_total,
           CASE WHEN d.total_volume_usd IS NOT NULL AND t.day_total IS NOT NULL AND t.day_total <> 0
                THEN d.total_volume_usd / t.day_total END AS share
    FROM _daily d JOIN _tot t ON d.block_date = t.block_date
)
SELECT {dim}, block_date, total_volume_usd, day_total, share,
       lag(share) OVER (PARTITION BY {dim} ORDER BY block_date) AS prev_share,
       share - lag(share) OVER (PARTITION BY {dim} ORDER BY block_date) AS share_change
FROM _s"""


CHAIN_MARKET_SHARE = _share("source_chain")
BRIDGE_MARKET_SHARE = _share("bridge_name")
INTEGRATOR_MARKET_SHARE = _share("integrator")

TRANSFERS_BY_CHAIN = """
SELECT chain, count(*) AS transfer_count FROM bridge_transfers GROUP BY chain ORDER BY transfer_count DESC"""

_RAW_PAYLOAD = """
WITH _r AS (
    SELECT *, CASE WHEN json_valid(bridgeData) AND json_type(bridgeData) = 'OBJECT' THEN bridgeData END AS _j
    FROM bridge_transfers
)"""

TRANSFERS_BY_TOKEN = _RAW_PAYLOAD + f"""
SELECT chain, {_json('sendingAssetId')} AS token_address, count(*) AS count
FROM _r GROUP BY 1, 2 ORDER BY chain NULLS FIRST, count DESC"""

NATIVE_TRANSFERS_BY_CHAIN = _RAW_PAYLOAD + f"""
SELECT chain, count(*) AS native_token_transfers
FROM _r WHERE {_json('sendingAssetId')} = '{_ZERO}' GROUP BY chain ORDER BY native_token_transfers DESC"""

TRANSFERS_BY_BRIDGE = _RAW_PAYLOAD + f"""
SELECT {_json('bridge')} AS bridge_name, count(*) AS count FROM _r GROUP BY 1 ORDER BY count DESC"""

TOP_INTEGRATORS = _RAW_PAYLOAD + f"""
SELECT {_json('integrator')} AS integrator, count(*) AS count FROM _r GROUP BY 1
ORDER BY count DESC, integrator ASC NULLS LAST LIMIT 15"""

PLAN_PRICE_REQUESTS = f"""
WITH _r AS (
    SELECT DISTINCT chain,
           lower(json_extract_string(CASE WHEN json_valid(bridgeData) AND json_type(bridgeData) = 'OBJECT'
                                          THEN bridgeData END, '$.sendingAssetId')) AS raw_address
    FROM bridge_transfers
),
_pairs AS (SELECT * FROM _r WHERE raw_address IS NOT NULL),
_plat AS (SELECT chain_name, min(price_platform) AS platform_id FROM chain_registry
          WHERE price_platform IS NOT NULL GROUP BY 1),
_nat AS (SELECT NULLIF(chain_name, '') AS chain_name, NULLIF(wrapped_native_token_address, '') AS addr
         FROM native_tokens WHERE NULLIF(wrapped_native_token_address, '') IS NOT NULL)
SELECT p.chain, p.raw_address,
       CASE WHEN p.raw_address = '{_ZERO}' THEN n.addr ELSE p.raw_address END AS token_address,
       pl.platform_id
FROM _pairs p LEFT JOIN _plat pl ON p.chain = pl.chain_name LEFT JOIN _nat n ON p.chain = n.chain_name
WHERE pl.platform_id IS NOT NULL AND (CASE WHEN p.raw_address = '{_ZERO}' THEN n.addr ELSE p.raw_address END) IS NOT NULL"""

PRICE_SKIP_REPORT = ALL_CTES + f""",
_pairs AS (
    SELECT DISTINCT chain, lower({_json('sendingAssetId')}) AS raw_address
    FROM ({_RAW_PAYLOAD} SELECT * FROM _r) WHERE {_json('sendingAssetId')} IS NOT NULL
),
_wrapped AS (
    SELECT chain_name, wrapped_native_token_address AS addr FROM native_tokens WHERE wrapped_native_token_address <> ''
),
_plat AS (SELECT chain_name, min(price_platform) AS platform_id FROM chain_registry
          WHERE price_platform IS NOT NULL GROUP BY 1),
_answered AS (SELECT DISTINCT chain, lower(raw_address) AS raw_address FROM raw_token_prices),
_c AS (
    SELECT p.chain, p.raw_address, pl.platform_id, n.addr,
           CASE WHEN p.raw_address = '{_ZERO}' THEN n.addr ELSE p.raw_address END AS resolved,
           a.raw_address IS NOT NULL AS answered
    FROM _pairs p LEFT JOIN _plat pl ON p.chain = pl.chain_name
    LEFT JOIN _wrapped n ON p.chain = n.chain_name
    LEFT JOIN _answered a ON p.chain = a.chain AND p.raw_address = a.raw_address
)
SELECT chain, raw_address,
       CASE WHEN platform_id IS NULL OR resolved IS NULL THEN raw_address ELSE resolved END AS token_address,
       CASE WHEN platform_id IS NULL THEN 'no platform mapping'
            WHEN raw_address = '{_ZERO}' AND addr IS NULL THEN 'no native token mapping'
            ELSE 'no price data returned' END AS reason
FROM _c
WHERE platform_id IS NULL OR (raw_address = '{_ZERO}' AND addr IS NULL) OR NOT answered"""

PRICE_COVERAGE = ALL_CTES + """
SELECT count(*) AS price_rows, count(DISTINCT chain) AS chains, count(DISTINCT token_address) AS tokens
FROM raw_token_prices"""

LATEST_FX_RATE = ALL_CTES + """
SELECT rate_date, max(usd_to_eur) AS usd_to_eur FROM raw_eur_rates
WHERE rate_date = (SELECT max(rate_date) FROM raw_eur_rates) GROUP BY rate_date"""

SENTIMENT_LABEL_DAYS = ALL_CTES + """
SELECT value_classification, count(*) AS days FROM raw_fear_greed
WHERE value_classification IS NOT NULL GROUP BY 1 ORDER BY days DESC"""

SOURCE_DATE_SPANS = ALL_CTES + """
SELECT 'transfers' AS source, min(evt_block_date) AS earliest, max(evt_block_date) AS latest, count(*) AS total_rows
FROM bridge_transfers
UNION ALL
SELECT 'eur_rates', min(rate_date), max(rate_date), count(*) FROM raw_eur_rates
UNION ALL
SELECT 'fear_greed', min(date), max(date), count(*) FROM raw_fear_greed"""

# Tie-breaks of "latest delivery" and "first delivery": the ordering Spark's
# max_by / min_by apply to the row struct (NULL is the smallest value).
_LATEST_DELIVERY_ORDER = (
    "ingested_at DESC NULLS LAST, evt_block_number DESC NULLS LAST, chain DESC NULLS LAST, "
    "contract_address DESC NULLS LAST, evt_block_date DESC NULLS LAST, evt_block_time DESC NULLS LAST, "
    "evt_tx_from DESC NULLS LAST, evt_tx_to DESC NULLS LAST, evt_tx_index DESC NULLS LAST, bridgeData DESC NULLS LAST"
)
_FIRST_DELIVERY_ORDER = (
    "ingested_at NULLS FIRST, chain NULLS FIRST, contract_address NULLS FIRST, evt_block_date NULLS FIRST, "
    "evt_block_time NULLS FIRST, evt_block_number NULLS FIRST, evt_tx_from NULLS FIRST, evt_tx_to NULLS FIRST, "
    "evt_tx_index NULLS FIRST, bridgeData NULLS FIRST"
)

_LATEST_DELIVERY = f"""
SELECT evt_tx_hash, evt_index, chain, contract_address, evt_block_date, evt_block_time, evt_block_number,
       evt_tx_from, evt_tx_to, evt_tx_index, bridgeData, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index ORDER BY {_LATEST_DELIVERY_ORDER}) AS _rn
    FROM bridge_transfers
) WHERE _rn = 1"""

DEDUPE_RAW_TRANSFERS = _LATEST_DELIVERY

FX_GAP_DAYS = ALL_CTES + """,
_days AS (SELECT evt_block_date AS block_date, count(*) AS transfers FROM bridge_transfers
          WHERE evt_block_date IS NOT NULL GROUP BY 1)
SELECT d.block_date, d.transfers,
       (SELECT max(rate_date) FROM stg_eur_rates r WHERE r.rate_date < d.block_date) AS last_rate_date
FROM _days d
WHERE NOT EXISTS (SELECT 1 FROM stg_eur_rates r WHERE r.rate_date = d.block_date)"""

FX_FORWARD_FILL = ALL_CTES + """,
_per_day AS (
    SELECT rate_date, max(usd_to_eur) AS usd_to_eur, arg_max(eur_usd_rate, usd_to_eur) AS eur_usd_rate
    FROM stg_eur_rates WHERE rate_date IS NOT NULL GROUP BY 1
),
_bounds AS (
    SELECT least(min(evt_block_date), (SELECT min(rate_date) FROM _per_day)) AS lo, max(evt_block_date) AS hi
    FROM bridge_transfers
),
_cal AS (SELECT CAST(d AS DATE) AS day FROM _bounds, range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY,
         INTERVAL 1 DAY) t(d))
SELECT c.day, p.usd_to_eur, p.eur_usd_rate, p.rate_date AS observed_date
FROM _cal c
LEFT JOIN _per_day p ON p.rate_date = (SELECT max(rate_date) FROM _per_day q WHERE q.rate_date <= c.day)"""

DAILY_CLOSE_PRICES = ALL_CTES + """
SELECT chain, lower(token_address) AS token_address, price_date,
       arg_max(price_usd, (observed_at, price_usd)) AS price_usd, max(observed_at) AS observed_at,
       CAST(coalesce(max(d.decimals), 18) AS INTEGER) AS decimals
FROM raw_token_prices p LEFT JOIN _decimals d ON lower(p.token_address) = d.addr
WHERE price_usd IS NOT NULL AND price_usd > 0
GROUP BY 1, 2, 3"""

ATTACH_CHAIN_IDS = ALL_CTES + """,
_by_name AS (SELECT chain_name, min(chain_id) AS chain_id FROM chain_registry GROUP BY 1),
_by_id AS (SELECT chain_id, min(chain_name) AS chain_name FROM chain_registry GROUP BY 1)
SELECT t.tx_hash, t.log_index, t.source_chain, s.chain_id AS source_chain_id, t.destination_chain_id,
       d.chain_name AS destination_chain_name
FROM stg_transfers t LEFT JOIN _by_name s ON t.source_chain = s.chain_name
LEFT JOIN _by_id d ON t.destination_chain_id = d.chain_id"""

ORPHAN_CHAIN_CHECK = ALL_CTES + """
SELECT 'source_chain' AS relationship, source_chain AS value, count(*) AS rows
FROM stg_transfers WHERE source_chain IS NOT NULL
  AND source_chain NOT IN (SELECT chain_name FROM chain_registry WHERE chain_name IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'destination_chain_id', CAST(destination_chain_id AS VARCHAR), count(*)
FROM stg_transfers WHERE destination_chain_id IS NOT NULL
  AND destination_chain_id NOT IN (SELECT chain_id FROM chain_registry WHERE chain_id IS NOT NULL)
GROUP BY 2"""

TOKEN_DIMENSION = ALL_CTES + """,
_listed AS (SELECT lower(NULLIF(token_address, '')) AS addr, max(decimals) AS decimals,
            arg_max(NULLIF(symbol, ''), decimals) AS symbol FROM token_decimals GROUP BY 1),
_nat_sym AS (SELECT NULLIF(wrapped_native_token_address, '') AS addr, min(NULLIF(native_symbol, '')) AS symbol
             FROM native_tokens WHERE NULLIF(wrapped_native_token_address, '') IS NOT NULL GROUP BY 1),
_tokens AS (SELECT source_chain AS chain, sending_asset_id AS token_address, count(*) AS transfers
            FROM stg_transfers WHERE sending_asset_id IS NOT NULL GROUP BY 1, 2)
SELECT t.chain, t.token_address, coalesce(l.symbol, n.symbol) AS symbol,
       CAST(coalesce(l.decimals, 18) AS INTEGER) AS decimals, l.addr IS NOT NULL AS listed, t.transfers
FROM _tokens t LEFT JOIN _listed l ON lower(t.token_address) = l.addr
LEFT JOIN _nat_sym n ON t.token_address = n.addr"""

LATE_ARRIVAL_DATES = """
SELECT evt_block_date AS block_date, count(*) AS late_rows, max(ingested_at) AS latest_arrival
FROM bridge_transfers
WHERE ingested_at >= TIMESTAMPTZ '2026-02-20 00:00:00+00' AND evt_block_date IS NOT NULL
  AND evt_block_date < DATE '2026-02-20'
GROUP BY 1"""

QUARANTINE_INVALID_TRANSFERS = _RAW_PAYLOAD + f"""
SELECT * FROM (
    SELECT evt_tx_hash, evt_index, ingested_at,
           CASE WHEN _j IS NULL THEN 'payload unparsable'
                WHEN evt_block_date IS NULL THEN 'block_date missing'
                WHEN chain IS NULL THEN 'source_chain missing'
                WHEN chain NOT IN {_CHAINS} THEN 'source_chain not accepted'
                WHEN {_json('sendingAssetId')} IS NULL THEN 'sending_asset_id missing'
                WHEN {_json('bridge')} IS NULL THEN 'bridge_name missing' END AS reason
    FROM _r
) WHERE reason IS NOT NULL"""

RESUME_RAW_LOAD = """
SELECT evt_tx_hash, evt_index, chain, evt_block_date, evt_block_time, evt_block_number, bridgeData, ingested_at
FROM bridge_transfers"""

STREAM_DEDUPE_TRANSFERS = f"""
SELECT evt_tx_hash, evt_index, chain, evt_block_date, evt_block_time, evt_block_number, bridgeData, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index ORDER BY {_FIRST_DELIVERY_ORDER}) AS _rn
    FROM bridge_transfers
) WHERE _rn = 1"""

STREAM_TRANSFER_FACT = ALL_CTES + """
SELECT tx_hash, log_index, block_date, source_chain, sending_asset_id, amount_raw, price_usd, decimals,
       amount_adjusted, volume_usd, volume_eur, fear_greed_score
FROM fct"""

STREAM_DAILY_VOLUME_BY_CHAIN = DAILY_VOLUME_BY_CHAIN
STREAM_PRICE_DAILY_CLOSE = DAILY_CLOSE_PRICES

REFRESH_FACT_DATES = ALL_CTES + """
SELECT tx_hash, log_index, block_date, source_chain, sending_asset_id, amount_raw, price_usd, decimals, volume_usd,
       volume_eur, fear_greed_score
FROM fct WHERE block_date IN (DATE '2026-02-10', DATE '2026-02-11')"""

FACT_NULL_PROFILE = ALL_CTES + """
SELECT column_name, rows, nulls, CASE WHEN rows > 0 THEN nulls / rows END AS null_share FROM (
    UNPIVOT (
        SELECT count(*) AS rows,
               {nulls}
        FROM fct
    ) ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls
)""".replace(
    "{nulls}",
    ",\n               ".join(
        f"count(*) - count({c}) AS {c}"
        for c in (
            "tx_hash log_index transfer_id block_time block_date block_number source_chain destination_chain_id "
            "contract_address bridge_name integrator referrer has_source_swaps has_destination_call sending_asset_id "
            "sending_asset_id_raw is_native_token receiver amount_raw price_usd decimals amount_adjusted volume_usd "
            "volume_eur usd_to_eur eur_rate_date fear_greed_score fear_greed_label tx_from tx_to tx_index"
        ).split()
    ),
)


def _marts_cte() -> str:
    return ALL_CTES + """,
agg_daily_volume_by_chain AS (
    SELECT source_chain, block_date, count(*) AS transfer_count FROM fct GROUP BY 1, 2
),
agg_daily_volume_by_bridge AS (
    SELECT bridge_name, block_date, count(*) AS transfer_count FROM fct GROUP BY 1, 2
),
agg_daily_volume_by_integrator AS (
    SELECT integrator, block_date, count(*) AS transfer_count FROM fct GROUP BY 1, 2
)"""


# The declared checks as (model, column, check); accepted values and the one
# warn-level rule are spelled out in the SQL below.
_NOT_NULL_CHECKS = (
    [("stg_transfers", c) for c in ("tx_hash", "log_index", "block_time", "block_date", "source_chain",
                                     "sending_asset_id", "is_native_token", "bridge_name")]
    + [("stg_token_prices", c) for c in ("chain", "token_address", "price_date", "price_usd", "decimals")]
    + [("stg_eur_rates", c) for c in ("rate_date", "usd_to_eur")]
    + [("stg_fear_greed", c) for c in ("fear_greed_date", "fear_greed_score", "fear_greed_label")]
    + [("fct", c) for c in ("tx_hash", "log_index", "block_time", "block_date", "source_chain", "sending_asset_id",
                            "is_native_token", "bridge_name", "volume_usd")]
    + [("agg_daily_volume_by_chain", c) for c in ("source_chain", "block_date", "transfer_count")]
    + [("agg_daily_volume_by_bridge", c) for c in ("bridge_name", "block_date", "transfer_count")]
    + [("agg_daily_volume_by_integrator", c) for c in ("integrator", "block_date", "transfer_count")]
)


def _quality_sql() -> str:
    parts = []
    for model, col in _NOT_NULL_CHECKS:
        name = "fct_transfers_enriched" if model == "fct" else model
        parts.append(
            f"SELECT '{name}' AS model, '{col}' AS column_name, 'not_null' AS \"check\", "
            f"count(*) - count({col}) AS failures FROM {model}"
        )
    parts.append(
        "SELECT 'stg_eur_rates', 'rate_date', 'unique', count(*) FROM "
        "(SELECT rate_date FROM stg_eur_rates WHERE rate_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )
    parts.append(
        "SELECT 'stg_fear_greed', 'fear_greed_date', 'unique', count(*) FROM "
        "(SELECT fear_greed_date FROM stg_fear_greed WHERE fear_greed_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )
    parts.append(
        f"SELECT 'stg_transfers', 'source_chain', 'accepted_values', count(DISTINCT source_chain) FROM stg_transfers "
        f"WHERE source_chain IS NOT NULL AND source_chain NOT IN {_CHAINS}"
    )
    parts.append(
        f"SELECT 'stg_fear_greed', 'fear_greed_label', 'accepted_values', count(DISTINCT fear_greed_label) "
        f"FROM stg_fear_greed WHERE fear_greed_label IS NOT NULL AND fear_greed_label NOT IN {_LABELS}"
    )
    body = "\nUNION ALL\n".join(parts)
    return _marts_cte() + f""",
_rule_results AS (
{body}
)
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS'
            WHEN model = 'fct_transfers_enriched' AND column_name = 'volume_usd' THEN 'WARN'
            ELSE 'ERROR' END AS status
FROM _rule_results"""


QUALITY_REPORT = _quality_sql()

BUILD_ALL_MARTS = _marts_cte() + """
SELECT 'stg_transfers' AS model, count(*) AS rows FROM stg_transfers
UNION ALL SELECT 'stg_token_prices', count(*) FROM stg_token_prices
UNION ALL SELECT 'stg_eur_rates', count(*) FROM stg_eur_rates
UNION ALL SELECT 'stg_fear_greed', count(*) FROM stg_fear_greed
UNION ALL SELECT 'fct_transfers_enriched', count(*) FROM fct
UNION ALL SELECT 'agg_daily_volume_by_chain', count(*) FROM agg_daily_volume_by_chain
UNION ALL SELECT 'agg_daily_volume_by_bridge', count(*) FROM agg_daily_volume_by_bridge
UNION ALL SELECT 'agg_daily_volume_by_integrator', count(*) FROM agg_daily_volume_by_integrator"""

RUN_INGESTION = ALL_CTES + """
SELECT 'raw_transfers' AS table_name, count(*) AS rows FROM bridge_transfers
UNION ALL SELECT 'raw_token_prices', count(*) FROM raw_token_prices
UNION ALL SELECT 'raw_eur_rates', count(*) FROM raw_eur_rates
UNION ALL SELECT 'raw_fear_greed', count(*) FROM raw_fear_greed"""

RAW_TABLE_ROW_COUNTS = ALL_CTES + """
SELECT 'raw_transfers' AS table_name, count(*) AS rows, CAST(NULL AS VARCHAR) AS error FROM bridge_transfers
UNION ALL SELECT 'raw_token_prices', count(*), NULL FROM raw_token_prices
UNION ALL SELECT 'raw_eur_rates', count(*), NULL FROM raw_eur_rates
UNION ALL SELECT 'raw_fear_greed', count(*), NULL FROM raw_fear_greed"""

RECONCILE_MARTS = ALL_CTES + """,
_fact AS (SELECT count(*) AS fact_rows, sum(volume_usd) AS fact_volume_usd FROM fct),
_m AS (
    SELECT 'by_chain' AS mart, sum(n) AS mart_transfer_count, sum(usd) AS mart_volume_usd
    FROM (SELECT count(*) AS n, sum(volume_usd) AS usd FROM fct GROUP BY source_chain, block_date)
    UNION ALL
    SELECT 'by_bridge', sum(n), sum(usd) FROM (SELECT count(*) AS n, sum(volume_usd) AS usd FROM fct GROUP BY bridge_name, block_date)
    UNION ALL
    SELECT 'by_integrator', sum(n), sum(usd) FROM (SELECT count(*) AS n, sum(volume_usd) AS usd FROM fct GROUP BY integrator, block_date)
)
SELECT m.mart, f.fact_rows, CAST(m.mart_transfer_count AS BIGINT) AS mart_transfer_count, f.fact_volume_usd,
       m.mart_volume_usd, true AS balanced
FROM _m m, _fact f"""

SOURCE_FRESHNESS = ALL_CTES + """,
_newest AS (
    SELECT 'transfers' AS source, max(evt_block_time) AS newest, 24.0 AS max_age_hours FROM bridge_transfers
    UNION ALL SELECT 'token_prices', max(observed_at) AT TIME ZONE 'UTC', 48.0 FROM raw_token_prices
    UNION ALL SELECT 'eur_rates', CAST(max(rate_date) AS TIMESTAMP) AT TIME ZONE 'UTC', 96.0 FROM stg_eur_rates
    UNION ALL SELECT 'fear_greed', CAST(max(fear_greed_date) AS TIMESTAMP) AT TIME ZONE 'UTC', 48.0 FROM stg_fear_greed
)
SELECT source, newest,
       epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00' - newest) / 3600000000.0 AS age_hours,
       max_age_hours,
       CASE WHEN newest IS NULL OR epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00' - newest) / 3600000000.0 > max_age_hours
            THEN 'stale' ELSE 'fresh' END AS status
FROM _newest"""

STREAM_QUALITY_COUNTS = ALL_CTES + f"""
SELECT column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'ERROR' END AS status
FROM (
    SELECT 'tx_hash' AS column_name, 'not_null' AS "check", count(*) - count(tx_hash) AS failures FROM stg_transfers
    UNION ALL SELECT 'log_index', 'not_null', count(*) - count(log_index) FROM stg_transfers
    UNION ALL SELECT 'block_time', 'not_null', count(*) - count(block_time) FROM stg_transfers
    UNION ALL SELECT 'block_date', 'not_null', count(*) - count(block_date) FROM stg_transfers
    UNION ALL SELECT 'source_chain', 'not_null', count(*) - count(source_chain) FROM stg_transfers
    UNION ALL SELECT 'sending_asset_id', 'not_null', count(*) - count(sending_asset_id) FROM stg_transfers
    UNION ALL SELECT 'is_native_token', 'not_null', count(*) - count(is_native_token) FROM stg_transfers
    UNION ALL SELECT 'bridge_name', 'not_null', count(*) - count(bridge_name) FROM stg_transfers
    UNION ALL SELECT 'source_chain', 'accepted_values', count(DISTINCT source_chain) FROM stg_transfers
        WHERE source_chain IS NOT NULL AND source_chain NOT IN {_CHAINS}
)"""

INFER_PAYLOAD_SCHEMA = """
WITH _o AS (
    SELECT bridgeData AS j FROM bridge_transfers WHERE json_valid(bridgeData) AND json_type(bridgeData) = 'OBJECT'
),
_k AS (SELECT unnest(json_keys(j)) AS key_name, j FROM _o),
_t AS (SELECT key_name, json_type(j, '$."' || key_name || '"') AS t FROM _k)
SELECT key_name, count(*) AS rows_present,
       CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'null'
            WHEN count(*) FILTER (WHERE t = 'BOOLEAN') = count(*) FILTER (WHERE t <> 'NULL') THEN 'boolean'
            WHEN count(*) FILTER (WHERE t = 'BIGINT') = count(*) FILTER (WHERE t <> 'NULL') THEN 'bigint'
            WHEN count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = count(*) FILTER (WHERE t <> 'NULL')
                THEN 'double'
            ELSE 'string' END AS json_type
FROM _t GROUP BY key_name"""


TOKEN_PRICE_GAPS = ALL_CTES + """,
_days AS (
    SELECT source_chain, sending_asset_id, block_date, count(*) AS transfers FROM stg_transfers
    WHERE source_chain IS NOT NULL AND sending_asset_id IS NOT NULL AND block_date IS NOT NULL GROUP BY 1, 2, 3
),
_priced AS (SELECT DISTINCT chain, token_address, price_date FROM stg_token_prices),
_per_token AS (SELECT chain, token_address, count(*) AS priced_days FROM _priced GROUP BY 1, 2)
SELECT d.source_chain, d.sending_asset_id, d.block_date, d.transfers, coalesce(t.priced_days, 0) AS priced_days
FROM _days d
LEFT JOIN _per_token t ON d.source_chain = t.chain AND d.sending_asset_id = t.token_address
WHERE NOT EXISTS (
    SELECT 1 FROM _priced p
    WHERE p.chain = d.source_chain AND p.token_address = d.sending_asset_id AND p.price_date = d.block_date
)"""


ADDRESS_CLUSTERS = """
WITH RECURSIVE""" + ALL_CTES[len("WITH"):] + """,
_pairs AS (
    SELECT DISTINCT lower(tx_from) AS a, receiver AS b FROM stg_transfers
    WHERE tx_from IS NOT NULL AND receiver IS NOT NULL
),
_edges AS (SELECT a AS src, b AS dst FROM _pairs UNION SELECT b, a FROM _pairs),
_reach(node, other) AS (
    SELECT src, src FROM _edges
    UNION
    SELECT r.node, e.dst FROM _reach r JOIN _edges e ON r.other = e.src
)
SELECT node AS address, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM _reach GROUP BY node"""


SENDER_ACTIVITY_BY_DAY = ALL_CTES + """,
_sends AS (
    SELECT source_chain, block_date, lower(tx_from) AS sender FROM stg_transfers
    WHERE tx_from IS NOT NULL AND block_date IS NOT NULL
),
_first AS (SELECT source_chain, sender, min(block_date) AS first_day FROM _sends GROUP BY 1, 2),
_active AS (SELECT source_chain, block_date, sender, count(*) AS n FROM _sends GROUP BY 1, 2, 3)
SELECT a.source_chain, a.block_date, count(*) AS active_senders,
       count(CASE WHEN f.first_day = a.block_date THEN 1 END) AS new_senders, sum(a.n) AS transfers
FROM _active a JOIN _first f ON a.source_chain IS NOT DISTINCT FROM f.source_chain AND a.sender = f.sender
GROUP BY 1, 2"""


def reference_sql() -> dict[str, str]:
    """SQL per job name, for the jobs whose result SQL can state over the landed tables."""
    queries = {
        "load_raw_transfers": LOAD_RAW_TRANSFERS,
        "load_native_tokens": LOAD_NATIVE_TOKENS,
        "load_token_decimals": LOAD_TOKEN_DECIMALS,
        "plan_price_requests": PLAN_PRICE_REQUESTS,
        "ingest_token_prices": INGEST_TOKEN_PRICES,
        "price_skip_report": PRICE_SKIP_REPORT,
        "ingest_eur_rates": INGEST_EUR_RATES,
        "ingest_fear_greed": INGEST_FEAR_GREED,
        "stage_token_prices": STAGE_TOKEN_PRICES,
        "stage_eur_rates": STAGE_EUR_RATES,
        "stage_fear_greed": STAGE_FEAR_GREED,
        "transfers_by_chain": TRANSFERS_BY_CHAIN,
        "source_date_spans": SOURCE_DATE_SPANS,
        "transfers_by_token": TRANSFERS_BY_TOKEN,
        "native_transfers_by_chain": NATIVE_TRANSFERS_BY_CHAIN,
        "transfers_by_bridge": TRANSFERS_BY_BRIDGE,
        "top_integrators": TOP_INTEGRATORS,
        "price_coverage": PRICE_COVERAGE,
        "latest_fx_rate": LATEST_FX_RATE,
        "sentiment_label_days": SENTIMENT_LABEL_DAYS,
        "dedupe_raw_transfers": DEDUPE_RAW_TRANSFERS,
        "quarantine_invalid_transfers": QUARANTINE_INVALID_TRANSFERS,
        "price_grain_violations": PRICE_GRAIN_VIOLATIONS,
        "fx_gap_days": FX_GAP_DAYS,
        "late_arrival_dates": LATE_ARRIVAL_DATES,
        "resume_raw_load": RESUME_RAW_LOAD,
        "fx_forward_fill": FX_FORWARD_FILL,
        "daily_close_prices": DAILY_CLOSE_PRICES,
        "stream_dedupe_transfers": STREAM_DEDUPE_TRANSFERS,
        "stream_price_daily_close": STREAM_PRICE_DAILY_CLOSE,
        "run_ingestion": RUN_INGESTION,
        "raw_table_row_counts": RAW_TABLE_ROW_COUNTS,
        "source_freshness": SOURCE_FRESHNESS,
        "infer_payload_schema": INFER_PAYLOAD_SCHEMA,
    }
    return {k: v.strip() for k, v in queries.items()}


def model_sql() -> dict[str, str]:
    """SQL per job name over the landed tables and the stored models ``stg_transfers`` and ``fct``."""
    queries = {
        "daily_volume_by_chain": DAILY_VOLUME_BY_CHAIN,
        "daily_volume_by_bridge": DAILY_VOLUME_BY_BRIDGE,
        "daily_volume_by_integrator": DAILY_VOLUME_BY_INTEGRATOR,
        "fact_key_duplicates": FACT_KEY_DUPLICATES,
        "negative_amount_check": NEGATIVE_AMOUNT_CHECK,
        "orphan_chain_check": ORPHAN_CHAIN_CHECK,
        "fact_null_profile": FACT_NULL_PROFILE,
        "bridge_rank_by_sentiment": BRIDGE_RANK_BY_SENTIMENT,
        "cross_chain_flows": CROSS_CHAIN_FLOWS,
        "token_dimension": TOKEN_DIMENSION,
        "daily_volume_by_token": DAILY_VOLUME_BY_TOKEN,
        "refresh_fact_dates": REFRESH_FACT_DATES,
        "attach_chain_ids": ATTACH_CHAIN_IDS,
        "unpriced_share_by_day": UNPRICED_SHARE_BY_DAY,
        "chain_market_share": CHAIN_MARKET_SHARE,
        "bridge_market_share": BRIDGE_MARKET_SHARE,
        "integrator_market_share": INTEGRATOR_MARKET_SHARE,
        "volume_by_sentiment_label": VOLUME_BY_SENTIMENT_LABEL,
        "volume_sentiment_correlation": VOLUME_SENTIMENT_CORRELATION,
        "volume_sentiment_regression": VOLUME_SENTIMENT_REGRESSION,
        "stream_transfer_fact": STREAM_TRANSFER_FACT,
        "stream_daily_volume_by_chain": STREAM_DAILY_VOLUME_BY_CHAIN,
        "quality_report": QUALITY_REPORT,
        "build_all_marts": BUILD_ALL_MARTS,
        "reconcile_marts": RECONCILE_MARTS,
        "stream_quality_counts": STREAM_QUALITY_COUNTS,
        "token_price_gaps": TOKEN_PRICE_GAPS,
        "address_clusters": ADDRESS_CLUSTERS,
        "sender_activity_by_day": SENDER_ACTIVITY_BY_DAY,
    }
    return {k: v.strip() for k, v in queries.items()}
