"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

The statements read the raw tables as views named ``yellow_trips``,
``green_trips`` and ``taxi_zones`` and restate the rules independently of the
Spark code: Silver conversions and filters, the staging key, the lookups,
exact decimal sums, and both rounding rules. Tests run them in DuckDB and
compare with the Spark queries row for row.

Rounding in SQL:

* Silver: half up on the shortest decimal text of the double.
* Gold: half away from zero on the double's exact binary value, computed with
  an error-free product (Dekker) so that ties are decided by the exact value.
"""

from __future__ import annotations


def gold_round(x: str, places: int = 2) -> str:
    """SQL: ``x`` rounded half away from zero on its exact binary value."""
    s = f"CAST({10 ** places} AS DOUBLE)"
    p = f"(({x}) * {s})"
    split = f"(({x}) * CAST(134217729 AS DOUBLE))"
    hi = f"({split} - ({split} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    mag = f"abs({p})"
    shrinks = f"(CASE WHEN {p} > 0 THEN {err} < 0 ELSE {err} > 0 END)"
    tie = f"({mag} - floor({mag}) = 0.5)"
    body = f"sign({p}) * (CASE WHEN {tie} AND {shrinks} THEN round({mag}) - 1 ELSE round({mag}) END) / {s}"
    big = f"CAST({2.0 ** 53 / 10 ** places!r} AS DOUBLE)"
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN isnan({x}) OR isinf({x}) OR abs({x}) >= {big} THEN ({x}) "
        f"ELSE {body} END)"
    )


def silver_round(x: str) -> str:
    """SQL: ``x`` rounded half up to 2 places on its shortest decimal text."""
    return (
        f"(CASE WHEN isnan({x}) THEN ({x}) ELSE "
        f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END)"
    )


def exact_sum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(28,6))) AS DOUBLE)"


def exact_mean(x: str) -> str:
    return f"(CAST(SUM(CAST({x} AS DECIMAL(28,6))) AS DOUBLE) / COUNT({x}))"


def to_int(x: str) -> str:
    """Truncating conversion to int; out of range or not a number gives NULL."""
    return f"TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS INTEGER)"


def silver_ctes(table: str, prefix: str = "") -> str:
    """CTEs ``{prefix}typed``, ``{prefix}silver``, ``{prefix}stg``, ``{prefix}fct``."""
    pickup = "tpep_pickup_datetime" if table == "yellow_trips" else "lpep_pickup_datetime"
    dropoff = "tpep_dropoff_datetime" if table == "yellow_trips" else "lpep_dropoff_datetime"
    minutes = silver_round("CAST(trip_duration_seconds AS DOUBLE) / CAST(60 AS DOUBLE)")
    tip_pct = silver_round("tip_amount / fare_amount * CAST(100 AS DOUBLE)")
    return f"""
{prefix}typed AS (
    SELECT * REPLACE (
            COALESCE({to_int('passenger_count')}, 1) AS passenger_count,
            TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
            {to_int('payment_type')} AS payment_type,
            TRY_CAST(fare_amount AS DOUBLE) AS fare_amount,
            TRY_CAST(tip_amount AS DOUBLE) AS tip_amount,
            TRY_CAST(tolls_amount AS DOUBLE) AS tolls_amount,
            TRY_CAST(total_amount AS DOUBLE) AS total_amount),
        {to_int('VendorID')} AS vendor_id,
        TRY_CAST({pickup} AS TIMESTAMP) AS pickup_datetime,
        TRY_CAST({dropoff} AS TIMESTAMP) AS dropoff_datetime,
        {to_int('RatecodeID')} AS rate_code_id,
        {to_int('PULocationID')} AS pickup_location_id,
        {to_int('DOLocationID')} AS dropoff_location_id,
        (epoch_us(TRY_CAST({dropoff} AS TIMESTAMP)) // 1000000)
            - (epoch_us(TRY_CAST({pickup} AS TIMESTAMP)) // 1000000) AS trip_duration_seconds
    FROM {table}
),
{prefix}silver AS (
    SELECT *,
        {minutes} AS trip_duration_minutes,
        CASE WHEN fare_amount > 0 THEN {tip_pct} ELSE CAST(0 AS DOUBLE) END AS tip_percentage,
        CAST(year(pickup_datetime) AS INTEGER) AS year,
        CAST(month(pickup_datetime) AS INTEGER) AS month
    FROM {prefix}typed
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
      AND trip_duration_seconds > 0
),
{prefix}stg AS (
    SELECT
        md5(concat(COALESCE(CAST(vendor_id AS VARCHAR), ''),
                   COALESCE(CAST(pickup_datetime AS VARCHAR), ''),
                   COALESCE(CAST(pickup_location_id AS VARCHAR), ''))) AS trip_id,
        vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
        payment_type AS payment_type_id, fare_amount, tip_amount, tolls_amount, total_amount,
        pickup_location_id, dropoff_location_id, trip_duration_minutes, tip_percentage,
        year AS trip_year, month AS trip_month
    FROM {prefix}silver
    WHERE trip_distance > 0 AND total_amount >= 0
),
{prefix}fct AS (
    SELECT t.trip_id, t.vendor_id, v.vendor_name, t.pickup_datetime, t.dropoff_datetime,
        t.passenger_count, t.trip_distance, t.payment_type_id, p.payment_description,
        t.fare_amount, t.tip_amount, t.tolls_amount, t.total_amount, t.trip_duration_minutes,
        t.tip_percentage, t.pickup_location_id, t.dropoff_location_id, t.trip_year, t.trip_month
    FROM {prefix}stg t
    LEFT JOIN (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'VeriFone Inc.'), (3, 'Unknown / Other'))
        AS v(vendor_id, vendor_name) ON t.vendor_id = v.vendor_id
    LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                      (6, 'Voided trip'))
        AS p(payment_type_id, payment_description) ON t.payment_type_id = p.payment_type_id
)"""


YELLOW_CTES = silver_ctes("yellow_trips")
GREEN_CTES = silver_ctes("green_trips", "green_")


def mart_query(source: str, lead: str = "") -> str:
    """SELECT of the monthly revenue measures over fact relation ``source``.

    ``lead`` names extra leading grouping columns, with a trailing comma.
    """
    keys = f"{lead}trip_year, trip_month, vendor_name"
    return f"""
SELECT {keys}, total_trips, total_passengers,
    {gold_round('s_dist')} AS total_distance_miles,
    {gold_round('m_dist')} AS avg_distance_miles,
    {gold_round('s_fare')} AS total_fare_revenue,
    {gold_round('s_tip')} AS total_tips,
    {gold_round('s_total')} AS gross_revenue,
    {gold_round('m_tip_pct')} AS avg_tip_percentage,
    {gold_round('m_minutes')} AS avg_trip_duration_minutes
FROM (
    SELECT {keys},
        COUNT(trip_id) AS total_trips,
        CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
        {exact_sum('trip_distance')} AS s_dist, {exact_mean('trip_distance')} AS m_dist,
        {exact_sum('fare_amount')} AS s_fare, {exact_sum('tip_amount')} AS s_tip,
        {exact_sum('total_amount')} AS s_total, {exact_mean('tip_percentage')} AS m_tip_pct,
        {exact_mean('trip_duration_minutes')} AS m_minutes
    FROM {source} GROUP BY {keys}
) measures"""


# Monthly revenue mart: measures per pickup year, month and vendor name.
MONTHLY_REVENUE_SQL = f"WITH {YELLOW_CTES}\n{mart_query('fct')}"

# The mart in published order with its 1-based rank.
REVENUE_REPORT_SORTED_SQL = f"""
WITH mart AS ({MONTHLY_REVENUE_SQL})
SELECT CAST(row_number() OVER (ORDER BY trip_year DESC NULLS LAST, trip_month DESC NULLS LAST,
        gross_revenue DESC NULLS LAST, vendor_name ASC NULLS LAST) AS INTEGER) AS report_rank, *
FROM mart
"""

# Staging model rows.
STG_TRIPS_SQL = f"WITH {YELLOW_CTES} SELECT * FROM stg"

# Fact table rows.
FCT_TRIPS_SQL = f"WITH {YELLOW_CTES} SELECT * FROM fct"

def quality_checks_query(prefix: str = "") -> str:
    """SELECT of the five declared checks over the ``{prefix}stg`` and ``{prefix}fct`` CTEs."""
    return f"""
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
    SELECT 1 AS pos, 'stg_nyc_trips' AS model, 'trip_id' AS column_name, 'not_null' AS check_name,
        (SELECT COUNT(*) FROM {prefix}stg WHERE trip_id IS NULL) AS failures
    UNION ALL SELECT 2, 'stg_nyc_trips', 'trip_distance', 'not_null',
        (SELECT COUNT(*) FROM {prefix}stg WHERE trip_distance IS NULL)
    UNION ALL SELECT 3, 'fct_trips', 'trip_id', 'not_null',
        (SELECT COUNT(*) FROM {prefix}fct WHERE trip_id IS NULL)
    UNION ALL SELECT 4, 'fct_trips', 'trip_id', 'unique',
        (SELECT COUNT(*) FROM (SELECT trip_id FROM {prefix}fct WHERE trip_id IS NOT NULL
                               GROUP BY trip_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 5, 'mart_monthly_revenue', 'gross_revenue', 'not_null',
        (SELECT COUNT(*) FROM ({mart_query(prefix + 'fct')}) WHERE gross_revenue IS NULL)
) checks ORDER BY pos"""


# The five declared checks.
QUALITY_REPORT_SQL = f"WITH {YELLOW_CTES}\n{quality_checks_query()}"

# The five declared checks on each fleet's Gold.
FLEET_QUALITY_REPORT_SQL = f"""
WITH {YELLOW_CTES}, {GREEN_CTES}
SELECT 'yellow' AS fleet, * FROM ({quality_checks_query()})
UNION ALL
SELECT 'green' AS fleet, * FROM ({quality_checks_query('green_')})
"""

# Trip keys on more than one fact row.
TRIP_ID_DUPLICATES_SQL = f"""
WITH {YELLOW_CTES}
SELECT trip_id, COUNT(*) AS occurrences FROM fct WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING COUNT(*) > 1
"""

_FACT_NORMALIZED = ", ".join(
    f"CASE WHEN {c} = 0 THEN CAST(0 AS DOUBLE) ELSE {c} END AS {c}"
    if c in ("trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
             "trip_duration_minutes", "tip_percentage")
    else c
    for c in (
        "trip_id", "vendor_id", "vendor_name", "pickup_datetime", "dropoff_datetime", "passenger_count",
        "trip_distance", "payment_type_id", "payment_description", "fare_amount", "tip_amount",
        "tolls_amount", "total_amount", "trip_duration_minutes", "tip_percentage", "pickup_location_id",
        "dropoff_location_id", "trip_year", "trip_month",
    )
)

# Keys shared by fact rows that differ in some column.
TRIP_ID_COLLISIONS_SQL = f"""
WITH {YELLOW_CTES},
rows AS (SELECT {_FACT_NORMALIZED} FROM fct),
distinct_rows AS (SELECT *, COUNT(*) AS copies FROM rows GROUP BY ALL)
SELECT trip_id, CAST(SUM(copies) AS BIGINT) AS occurrences, COUNT(*) AS distinct_rows
FROM distinct_rows GROUP BY trip_id HAVING COUNT(*) >= 2
"""

# Fact trips per code without a lookup entry.
UNLISTED_CODES_SQL = f"""
WITH {YELLOW_CTES}
SELECT 'vendor' AS code_kind, vendor_id AS code, COUNT(*) AS trips FROM fct WHERE vendor_name IS NULL GROUP BY vendor_id
UNION ALL
SELECT 'payment', payment_type_id, COUNT(*) FROM fct WHERE payment_description IS NULL GROUP BY payment_type_id
"""

# Rows per stored Silver partition.
SILVER_PARTITION_COUNTS_SQL = f"""
WITH {YELLOW_CTES}
SELECT year, month, COUNT(*) AS trips FROM silver GROUP BY year, month
"""

_RAW_YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
)
_RAW_DOUBLES = (
    "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Raw rows the Silver filters drop, with the first failing test.
SILVER_REJECTS_SQL = """
SELECT * FROM (SELECT *, CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
        WHEN trip_distance IS NULL OR NOT (trip_distance > 0) THEN 'bad_distance'
        WHEN fare_amount IS NULL OR NOT (fare_amount >= 0) THEN 'bad_fare'
        WHEN total_amount IS NULL OR NOT (total_amount >= 0) THEN 'bad_total'
        WHEN NOT ((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000) > 0)
            THEN 'bad_duration'
    END AS reject_reason
FROM yellow_trips) WHERE reject_reason IS NOT NULL
"""

# Rows remaining after each Silver test.
CLEANING_FUNNEL_SQL = f"""
WITH {YELLOW_CTES},
flags AS (
    SELECT (pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL) AS t1,
        COALESCE(trip_distance > 0, false) AS t2, COALESCE(fare_amount >= 0, false) AS t3,
        COALESCE(total_amount >= 0, false) AS t4, COALESCE(trip_duration_seconds > 0, false) AS t5
    FROM typed
),
counts AS (
    SELECT COUNT(*) AS c0, COUNT(*) FILTER (t1) AS c1, COUNT(*) FILTER (t1 AND t2) AS c2,
        COUNT(*) FILTER (t1 AND t2 AND t3) AS c3, COUNT(*) FILTER (t1 AND t2 AND t3 AND t4) AS c4,
        COUNT(*) FILTER (t1 AND t2 AND t3 AND t4 AND t5) AS c5
    FROM flags
)
SELECT * FROM (
    SELECT 0 AS step_order, 'raw' AS step, c0 AS rows_remaining, 0 AS rows_removed FROM counts
    UNION ALL SELECT 1, 'times_present', c1, c0 - c1 FROM counts
    UNION ALL SELECT 2, 'distance_positive', c2, c1 - c2 FROM counts
    UNION ALL SELECT 3, 'fare_non_negative', c3, c2 - c3 FROM counts
    UNION ALL SELECT 4, 'total_non_negative', c4, c3 - c4 FROM counts
    UNION ALL SELECT 5, 'duration_positive', c5, c4 - c5 FROM counts
)
"""

_RAW_NORMALIZED = ", ".join(
    f"CASE WHEN {c} = 0 THEN CAST(0 AS DOUBLE) ELSE {c} END AS {c}" if c in _RAW_DOUBLES else c
    for c in _RAW_YELLOW_COLUMNS
)

# Groups of identical raw rows with at least two members.
REPEATED_RAW_ROWS_SQL = f"""
SELECT *, COUNT(*) AS copies FROM (SELECT {_RAW_NORMALIZED} FROM yellow_trips)
GROUP BY ALL HAVING COUNT(*) > 1
"""

# NULL, non-NULL and distinct counts per raw column.
RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS column_position, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT({c}) AS non_null_count, COUNT(DISTINCT "
    f"{'CASE WHEN ' + c + ' = 0 THEN CAST(0 AS DOUBLE) ELSE ' + c + ' END' if c in _RAW_DOUBLES else c}"
    f") AS distinct_count FROM yellow_trips"
    for i, c in enumerate(_RAW_YELLOW_COLUMNS, start=1)
)

# Zone ids that are NULL, missing from the lookup or pointing at catch-alls.
ZONE_REFERENCE_CHECK_SQL = """
WITH ends AS (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM yellow_trips
    UNION ALL SELECT 'dropoff', DOLocationID FROM yellow_trips
),
per_id AS (SELECT role, location_id, COUNT(*) AS trips FROM ends GROUP BY ALL)
SELECT role, location_id, z.LocationID IS NOT NULL AS in_lookup, trips
FROM per_id LEFT JOIN taxi_zones z ON per_id.location_id = z.LocationID
WHERE location_id IS NULL OR z.LocationID IS NULL OR z.Borough IS NULL OR z.Borough = 'Unknown'
"""

# Share of raw records per vendor and pickup month that Silver rejects.
VENDOR_REJECT_RATES_SQL = f"""
WITH {YELLOW_CTES},
flags AS (
    SELECT VendorID, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
        COALESCE(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance > 0
                 AND fare_amount >= 0 AND total_amount >= 0 AND trip_duration_seconds > 0, false) AS kept
    FROM typed
),
counts AS (SELECT VendorID, year, month, COUNT(*) AS raw_rows, COUNT(*) FILTER (NOT kept) AS rejected
           FROM flags GROUP BY ALL)
SELECT *, {gold_round('CAST(rejected AS DOUBLE) / CAST(raw_rows AS DOUBLE)', 4)} AS reject_rate FROM counts
"""

# Per month: Silver trips whose total differs from the sum of its parts.
AMOUNT_MISMATCH_SQL = f"""
WITH {YELLOW_CTES},
diffs AS (
    SELECT year, month, abs(CAST(total_amount AS DECIMAL(20,6)) - (
        COALESCE(CAST(fare_amount AS DECIMAL(20,6)), 0) + COALESCE(CAST(extra AS DECIMAL(20,6)), 0)
        + COALESCE(CAST(mta_tax AS DECIMAL(20,6)), 0) + COALESCE(CAST(tip_amount AS DECIMAL(20,6)), 0)
        + COALESCE(CAST(tolls_amount AS DECIMAL(20,6)), 0)
        + COALESCE(CAST(improvement_surcharge AS DECIMAL(20,6)), 0)
        + COALESCE(CAST(congestion_surcharge AS DECIMAL(20,6)), 0)
        + COALESCE(CAST(airport_fee AS DECIMAL(20,6)), 0))) AS diff
    FROM silver
),
agg AS (SELECT year, month, COUNT(*) AS trips, COUNT(*) FILTER (diff > 0.005) AS mismatched,
            COALESCE(CAST(SUM(diff) FILTER (diff > 0.005) AS DOUBLE), 0) AS amount
        FROM diffs GROUP BY ALL)
SELECT year, month, trips, mismatched, {gold_round('amount')} AS mismatch_amount FROM agg
"""

# Per month: implausible Silver trips.
OUTLIER_TRIP_FLAGS_SQL = f"""
WITH {YELLOW_CTES},
f AS (SELECT year, month, trip_duration_seconds > 86400 AS a, trip_distance > 500 AS b,
        trip_distance * 3600.0 / trip_duration_seconds > 100 AS c FROM silver)
SELECT year, month, COUNT(*) AS trips, COUNT(*) FILTER (a) AS over_24h, COUNT(*) FILTER (b) AS over_500_miles,
    COUNT(*) FILTER (c) AS over_100_mph, COUNT(*) FILTER (a OR b OR c) AS any_flag
FROM f GROUP BY ALL
"""

# Per month: surcharge and fee totals.
SURCHARGE_TOTALS_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT year, month, COUNT(*) AS trips, {exact_sum('extra')} AS e, {exact_sum('improvement_surcharge')} AS i,
            {exact_sum('congestion_surcharge')} AS c, {exact_sum('airport_fee')} AS a
        FROM silver GROUP BY ALL)
SELECT year, month, trips, {gold_round('e')} AS extra_total, {gold_round('i')} AS improvement_total,
    {gold_round('c')} AS congestion_total, {gold_round('a')} AS airport_fee_total
FROM agg
"""

# Trips, gross and tips per pickup date and vendor.
DAILY_REVENUE_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, vendor_name, COUNT(*) AS trips,
            {exact_sum('total_amount')} AS g, {exact_sum('tip_amount')} AS t FROM fct GROUP BY ALL)
SELECT pickup_date, vendor_name, trips, {gold_round('g')} AS gross_revenue, {gold_round('t')} AS total_tips FROM agg
"""

# Trips, mean duration and distance per weekday and hour.
HOURLY_DEMAND_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
            COUNT(*) AS trips, {exact_mean('trip_duration_minutes')} AS m, {exact_mean('trip_distance')} AS d
        FROM fct GROUP BY ALL)
SELECT day_of_week, pickup_hour, trips, {gold_round('m')} AS avg_trip_duration_minutes,
    {gold_round('d')} AS avg_distance_miles FROM agg
"""

# Monthly trips and gross per pickup zone with zone labels.
ZONE_MONTHLY_REVENUE_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, pickup_location_id, COUNT(*) AS trips, {exact_sum('total_amount')} AS g
        FROM fct GROUP BY ALL)
SELECT trip_year, trip_month, pickup_location_id, z.Zone AS zone_name, z.Borough AS borough, trips,
    {gold_round('g')} AS gross_revenue
FROM agg LEFT JOIN taxi_zones z ON agg.pickup_location_id = z.LocationID
"""

# Monthly borough-to-borough flows.
BOROUGH_FLOWS_SQL = f"""
WITH {YELLOW_CTES},
agg AS (
    SELECT trip_year, trip_month, pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trips,
        {exact_sum('total_amount')} AS g, {exact_mean('trip_distance')} AS d
    FROM fct LEFT JOIN taxi_zones pz ON fct.pickup_location_id = pz.LocationID
             LEFT JOIN taxi_zones dz ON fct.dropoff_location_id = dz.LocationID
    GROUP BY ALL)
SELECT trip_year, trip_month, pickup_borough, dropoff_borough, trips, {gold_round('g')} AS gross_revenue,
    {gold_round('d')} AS avg_distance_miles FROM agg
"""

# Ten busiest pickup zones per month.
TOP_PICKUP_ZONES_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, pickup_location_id, COUNT(*) AS trips, {exact_sum('total_amount')} AS g
        FROM fct GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY trip_year, trip_month
                  ORDER BY trips DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS zone_rank FROM agg)
SELECT trip_year, trip_month, zone_rank, pickup_location_id, trips, {gold_round('g')} AS gross_revenue
FROM ranked WHERE zone_rank <= 10
"""

# Twenty busiest routes per month.
TOP_ROUTES_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, pickup_location_id, dropoff_location_id, COUNT(*) AS trips,
            {exact_mean('trip_duration_minutes')} AS m FROM fct GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY trip_year, trip_month
                  ORDER BY trips DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST)
                  AS INTEGER) AS route_rank FROM agg)
SELECT trip_year, trip_month, route_rank, pickup_location_id, dropoff_location_id, trips,
    {gold_round('m')} AS avg_trip_duration_minutes
FROM ranked WHERE route_rank <= 20
"""

# Monthly split by payment description.
PAYMENT_MIX_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, payment_description, COUNT(*) AS trips, {exact_sum('total_amount')} AS g
        FROM fct GROUP BY ALL),
shared AS (SELECT *, CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER (PARTITION BY trip_year, trip_month) AS DOUBLE) AS s
           FROM agg)
SELECT trip_year, trip_month, payment_description, trips, {gold_round('s', 4)} AS trip_share,
    {gold_round('g')} AS gross_revenue FROM shared
"""

# Monthly airport pickups and dropoffs.
AIRPORT_TRIPS_SQL = f"""
WITH {YELLOW_CTES},
ends AS (
    SELECT trip_year, trip_month, pickup_location_id AS airport_zone, 'pickup' AS direction, fare_amount, rate_code_id
    FROM stg WHERE pickup_location_id IN (1, 132, 138)
    UNION ALL
    SELECT trip_year, trip_month, dropoff_location_id, 'dropoff', fare_amount, rate_code_id
    FROM stg WHERE dropoff_location_id IN (1, 132, 138)
),
agg AS (SELECT trip_year, trip_month, airport_zone, direction, COUNT(*) AS trips, {exact_sum('fare_amount')} AS f,
            COUNT(*) FILTER (rate_code_id = 2) AS flat_rate_trips FROM ends GROUP BY ALL)
SELECT trip_year, trip_month, airport_zone, direction, trips, {gold_round('f')} AS total_fare, flat_rate_trips FROM agg
"""

# Monthly trips, gross and mean fare per rate code.
RATE_CODE_REVENUE_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, rate_code_id, COUNT(*) AS trips, {exact_sum('total_amount')} AS g,
            {exact_mean('fare_amount')} AS f FROM stg GROUP BY ALL)
SELECT trip_year, trip_month, rate_code_id, trips, {gold_round('g')} AS gross_revenue, {gold_round('f')} AS avg_fare
FROM agg
"""

# Card-trip tipping per month and vendor.
CARD_TIP_RATES_SQL = f"""
WITH {YELLOW_CTES},
agg AS (SELECT trip_year, trip_month, vendor_name, COUNT(*) AS trips,
            {exact_sum('tip_amount')} AS tips,
            {exact_sum('CASE WHEN tip_amount IS NOT NULL THEN fare_amount END')} AS fares,
            COUNT(*) FILTER (tip_amount > 0) AS tipped
        FROM fct WHERE payment_type_id = 1 AND fare_amount > 0 GROUP BY ALL)
SELECT trip_year, trip_month, vendor_name, trips,
    {gold_round('CASE WHEN fares <> 0 THEN tips / fares END', 4)} AS tip_rate,
    {gold_round('CAST(tipped AS DOUBLE) / CAST(trips AS DOUBLE)', 4)} AS tipped_share
FROM agg
"""

# Fares and durations per distance band.
DISTANCE_BANDS_SQL = f"""
WITH {YELLOW_CTES},
banded AS (SELECT *, CASE WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 2 THEN '1-2'
        WHEN trip_distance <= 5 THEN '2-5' WHEN trip_distance <= 10 THEN '5-10' WHEN trip_distance <= 20 THEN '10-20'
        WHEN trip_distance IS NOT NULL THEN '20+' END AS band FROM fct),
agg AS (SELECT band, COUNT(*) AS trips, {exact_mean('fare_amount')} AS f, {exact_mean('trip_duration_minutes')} AS m,
            {exact_sum('fare_amount')} AS sf, {exact_sum('trip_distance')} AS sd FROM banded GROUP BY ALL)
SELECT band, trips, {gold_round('f')} AS avg_fare, {gold_round('m')} AS avg_minutes,
    {gold_round('CASE WHEN sd <> 0 THEN sf / sd END', 4)} AS fare_per_mile FROM agg
"""

# Yellow and green pickups per zone and month.
FLEET_ZONE_SHARE_SQL = f"""
WITH {YELLOW_CTES}, {GREEN_CTES},
both_fleets AS (
    SELECT trip_year, trip_month, pickup_location_id, false AS green FROM fct
    UNION ALL SELECT trip_year, trip_month, pickup_location_id, true FROM green_fct
),
agg AS (SELECT trip_year, trip_month, pickup_location_id, COUNT(*) FILTER (NOT green) AS yellow_trips,
            COUNT(*) FILTER (green) AS green_trips FROM both_fleets GROUP BY ALL)
SELECT *, {gold_round('CAST(green_trips AS DOUBLE) / CAST(yellow_trips + green_trips AS DOUBLE)', 4)} AS green_share
FROM agg
"""

# Monthly revenue per fleet and vendor.
FLEET_MONTHLY_REVENUE_SQL = f"""
WITH {YELLOW_CTES}, {GREEN_CTES},
fleets AS (SELECT 'yellow' AS fleet, * FROM fct UNION ALL SELECT 'green', * FROM green_fct)
{mart_query('fleets', 'fleet, ')}
"""

# Each vendor's gross against the previous calendar month.
VENDOR_MONTH_OVER_MONTH_SQL = f"""
WITH mart AS ({MONTHLY_REVENUE_SQL}),
joined AS (
    SELECT c.trip_year, c.trip_month, c.vendor_name, c.gross_revenue, p.gross_revenue AS prev_gross_revenue,
        {gold_round('c.gross_revenue - p.gross_revenue')} AS change
    FROM mart c LEFT JOIN mart p
      ON c.trip_year * 12 + c.trip_month - 1 = p.trip_year * 12 + p.trip_month
     AND c.vendor_name IS NOT DISTINCT FROM p.vendor_name
)
SELECT *, CASE WHEN prev_gross_revenue <> 0 THEN {gold_round('change / prev_gross_revenue * CAST(100 AS DOUBLE)')} END
    AS change_pct
FROM joined
"""

# Daily trips and gross with trailing seven-day means.
DAILY_MOVING_AVERAGE_SQL = f"""
WITH {YELLOW_CTES},
daily AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
              SUM(CAST(total_amount AS DECIMAL(28,6))) AS g FROM fct GROUP BY ALL),
windowed AS (
    SELECT pickup_date, trips, CAST(g AS DOUBLE) AS gd,
        CAST(SUM(trips) OVER w AS DOUBLE) / CAST(7 AS DOUBLE) AS t7,
        CAST(SUM(g) OVER w AS DOUBLE) / CAST(7 AS DOUBLE) AS g7
    FROM daily
    WINDOW w AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT pickup_date, trips, {gold_round('gd')} AS gross_revenue, {gold_round('t7')} AS trips_7d_avg,
    {gold_round('g7')} AS gross_7d_avg FROM windowed
"""

# Month-to-date gross per vendor and day.
RUNNING_MONTHLY_REVENUE_SQL = f"""
WITH {YELLOW_CTES},
daily AS (SELECT trip_year, trip_month, vendor_name, CAST(pickup_datetime AS DATE) AS pickup_date,
              SUM(CAST(total_amount AS DECIMAL(28,6))) AS g FROM fct GROUP BY ALL),
windowed AS (SELECT *, CAST(g AS DOUBLE) AS gd,
        CAST(SUM(g) OVER (PARTITION BY trip_year, trip_month, vendor_name ORDER BY pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS mtd
    FROM daily)
SELECT trip_year, trip_month, vendor_name, pickup_date, {gold_round('gd')} AS daily_gross,
    {gold_round('mtd')} AS month_to_date_gross FROM windowed
"""

# Per pickup date: most trips in progress at once, and when first.
PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH {YELLOW_CTES},
days AS (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d FROM fct),
events AS (
    SELECT pickup_datetime AS t, 1 AS delta FROM fct WHERE dropoff_datetime > pickup_datetime
    UNION ALL SELECT dropoff_datetime, -1 FROM fct WHERE dropoff_datetime > pickup_datetime
    UNION ALL SELECT CAST(d AS TIMESTAMP), 0 FROM days
),
instants AS (SELECT t, SUM(delta) AS delta FROM events GROUP BY t),
counted AS (SELECT t, SUM(delta) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open
            FROM instants),
in_days AS (SELECT CAST(t AS DATE) AS pickup_date, t, open FROM counted
            WHERE CAST(t AS DATE) IN (SELECT d FROM days)),
peaks AS (SELECT pickup_date, max(open) AS peak FROM in_days GROUP BY pickup_date)
SELECT p.pickup_date, CAST(p.peak AS BIGINT) AS peak_trips, min(i.t) AS peak_at
FROM peaks p JOIN in_days i ON i.pickup_date = p.pickup_date AND i.open = p.peak
GROUP BY p.pickup_date, p.peak
"""

# Exact median fare per pickup zone and month.
FARE_MEDIAN_BY_ZONE_SQL = f"""
WITH {YELLOW_CTES}
SELECT trip_year, trip_month, pickup_location_id, COUNT(*) AS trips,
    CAST(quantile_cont(fare_amount, 0.5) AS DOUBLE) AS median_fare
FROM fct GROUP BY ALL
"""

# Mean and exact median speed per pickup borough and hour.
ZONE_HOUR_SPEEDS_SQL = f"""
WITH {YELLOW_CTES},
speeds AS (
    SELECT z.Borough AS pickup_borough, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
        trip_distance / (trip_duration_minutes / CAST(60 AS DOUBLE)) AS speed_mph
    FROM fct LEFT JOIN taxi_zones z ON fct.pickup_location_id = z.LocationID
    WHERE trip_duration_minutes > 0
),
agg AS (SELECT pickup_borough, pickup_hour, COUNT(*) AS trips, avg(speed_mph) AS a,
            quantile_cont(speed_mph, 0.5) AS m FROM speeds GROUP BY ALL)
SELECT pickup_borough, pickup_hour, trips, {gold_round('a')} AS avg_speed_mph, {gold_round('m')} AS median_speed_mph
FROM agg
"""

# Fare-per-mile outliers per month by median absolute deviation.
FARE_PER_MILE_OUTLIERS_SQL = f"""
WITH {YELLOW_CTES},
rated AS (SELECT trip_year, trip_month, fare_amount / trip_distance AS rate FROM fct
          WHERE trip_distance >= 0.5 AND fare_amount > 0),
med AS (SELECT trip_year, trip_month, quantile_cont(rate, 0.5) AS med_rate FROM rated GROUP BY ALL),
dev AS (SELECT r.trip_year, r.trip_month, abs(r.rate - m.med_rate) AS dev, m.med_rate
        FROM rated r JOIN med m USING (trip_year, trip_month)),
mad AS (SELECT trip_year, trip_month, quantile_cont(dev, 0.5) AS mad_rate FROM dev GROUP BY ALL)
SELECT d.trip_year, d.trip_month, COUNT(*) AS trips, any_value(d.med_rate) AS med_rate,
    any_value(m.mad_rate) AS mad_rate, COUNT(*) FILTER (d.dev > 5 * m.mad_rate) AS outliers
FROM dev d JOIN mad m USING (trip_year, trip_month)
GROUP BY d.trip_year, d.trip_month
"""

# Raw yellow trips as stored.
RAW_SCAN_SQL = "SELECT * FROM yellow_trips"

STANDARDIZED_YELLOW = f"""
SELECT * REPLACE (
        {to_int('passenger_count')} AS passenger_count,
        TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
        {to_int('payment_type')} AS payment_type,
        TRY_CAST(fare_amount AS DOUBLE) AS fare_amount,
        TRY_CAST(tip_amount AS DOUBLE) AS tip_amount,
        TRY_CAST(tolls_amount AS DOUBLE) AS tolls_amount,
        TRY_CAST(total_amount AS DOUBLE) AS total_amount),
    {to_int('VendorID')} AS vendor_id,
    TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    {to_int('RatecodeID')} AS rate_code_id,
    {to_int('PULocationID')} AS pickup_location_id,
    {to_int('DOLocationID')} AS dropoff_location_id
FROM yellow_trips"""

# Converted rows with both times present.
FILTER_TIMESTAMPS_SQL = (
    f"SELECT * FROM ({STANDARDIZED_YELLOW}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
)

# Converted rows with a positive distance.
FILTER_DISTANCE_SQL = f"SELECT * FROM ({STANDARDIZED_YELLOW}) WHERE trip_distance > 0"

# Converted rows whose fare and total are not negative.
FILTER_AMOUNTS_SQL = f"SELECT * FROM ({STANDARDIZED_YELLOW}) WHERE fare_amount >= 0 AND total_amount >= 0"

# Fact rows whose vendor name is NULL.
CHECK_NOT_NULL_SQL = f"WITH {YELLOW_CTES} SELECT * FROM fct WHERE vendor_name IS NULL"

# Exact median miles and minutes per zone pair and month.
ZONE_PAIR_MEDIANS_SQL = f"""
WITH {YELLOW_CTES}
SELECT trip_year, trip_month, pickup_location_id, dropoff_location_id, COUNT(*) AS trips,
    CAST(quantile_cont(trip_distance, 0.5) AS DOUBLE) AS median_distance_miles,
    CAST(quantile_cont(trip_duration_minutes, 0.5) AS DOUBLE) AS median_trip_minutes
FROM fct GROUP BY ALL
"""

TRIP_FEATURES_SQL = f"""
WITH {YELLOW_CTES},
asked AS (SELECT DISTINCT pickup_datetime AS t, pickup_location_id AS pu, dropoff_location_id AS dest FROM silver),
pickups AS (
    SELECT a.t, a.pu, COUNT(*) AS n FROM (SELECT DISTINCT t, pu FROM asked) a JOIN silver s
        ON s.pickup_location_id = a.pu AND s.pickup_datetime >= a.t - INTERVAL 1 HOUR AND s.pickup_datetime < a.t
    GROUP BY ALL
),
dropoffs AS (
    SELECT a.t, a.pu, COUNT(*) AS n FROM (SELECT DISTINCT t, pu FROM asked) a JOIN silver s
        ON s.dropoff_location_id = a.pu AND s.dropoff_datetime >= a.t - INTERVAL 1 HOUR AND s.dropoff_datetime < a.t
    GROUP BY ALL
),
routes AS (
    SELECT a.t, a.pu, a.dest, COUNT(*) AS n, SUM(CAST(s.trip_duration_minutes AS DECIMAL(18,2))) AS minutes FROM asked a JOIN silver s
        ON s.pickup_location_id = a.pu AND s.dropoff_location_id = a.dest
        AND s.dropoff_datetime >= a.t - INTERVAL 168 HOUR AND s.dropoff_datetime < a.t
    GROUP BY ALL
)
SELECT s.pickup_datetime, s.pickup_location_id, s.dropoff_location_id, s.fare_amount, s.trip_duration_minutes,
    COALESCE(p.n, 0) AS zone_pickups_1h, COALESCE(d.n, 0) AS zone_dropoffs_1h, COALESCE(r.n, 0) AS route_trips_7d,
    CAST(r.minutes AS DOUBLE) / r.n AS route_minutes_7d
FROM silver s
LEFT JOIN pickups p ON p.t = s.pickup_datetime AND p.pu = s.pickup_location_id
LEFT JOIN dropoffs d ON d.t = s.pickup_datetime AND d.pu = s.pickup_location_id
LEFT JOIN routes r ON r.t = s.pickup_datetime AND r.pu = s.pickup_location_id AND r.dest = s.dropoff_location_id
"""

ZONE_CAB_SHORTFALL_SQL = f"""
WITH {YELLOW_CTES},
once AS (SELECT DISTINCT {_FACT_NORMALIZED} FROM fct),
ends AS (
    SELECT pickup_location_id AS zone_id, pickup_datetime AS moment, 1 AS taken, 0 AS brought FROM once
    UNION ALL SELECT dropoff_location_id, dropoff_datetime, 0, 1 FROM once
),
so_far AS (
    SELECT zone_id, CAST(moment AS DATE) AS service_date, moment, taken, brought,
        SUM(taken - brought) OVER (PARTITION BY zone_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS lacking
    FROM ends WHERE zone_id IS NOT NULL
),
days AS (
    SELECT zone_id, service_date, SUM(taken) AS pickups, SUM(brought) AS dropoffs, GREATEST(MAX(lacking), 0) AS cabs_needed
    FROM so_far GROUP BY ALL
)
SELECT zone_id, service_date, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs, CAST(cabs_needed AS BIGINT) AS cabs_needed,
    CASE WHEN cabs_needed > 0 THEN (SELECT MIN(moment) FROM so_far s
        WHERE s.zone_id = d.zone_id AND s.service_date = d.service_date AND s.lacking = d.cabs_needed) END AS short_at
FROM days d
"""
