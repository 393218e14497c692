-- One typed row per park of every bronze group. A standalone park has no array and gives no row.
WITH parsed AS (
    SELECT
        *,
        id AS company_id,
        name AS company_name,
        folder_time(year, month, day, hour, minute) AS loaded_at,
        json_parks(parks) AS members
    FROM $source
),

-- Without the coalesce, Spark would parse the JSON twice more just to test it for emptiness.
unnested AS (
    SELECT
        parsed.*,
        park.id AS park_id,
        park.name AS park_name,
        park.continent,
        park.country,
        as_decimal(park.latitude) AS latitude,
        as_decimal(park.longitude) AS longitude,
        park.timezone,
        park.latitude AS raw_latitude,
        park.longitude AS raw_longitude,
        park._rejected.id AS bad_park_id
    FROM parsed
    LATERAL VIEW explode(coalesce(members, array())) AS park
),

judged AS (
    SELECT
        *,
        IF(loaded_at IS NULL, concat_ws('/', year, month, day, hour, minute), NULL) AS bad_loaded_at,
        IF(latitude IS NULL, raw_latitude, NULL) AS bad_latitude,
        IF(longitude IS NULL, raw_longitude, NULL) AS bad_longitude
    FROM unnested
)

SELECT
    *,
    latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
    timezone IS NOT NULL AS has_timezone,
    now() AS processed_at,
    CASE
        WHEN coalesce(bad_loaded_at, bad_park_id, bad_latitude, bad_longitude) IS NOT NULL
        THEN map(
            'loaded_at', bad_loaded_at,
            'park_id', bad_park_id,
            'latitude', bad_latitude,
            'longitude', bad_longitude
        )
    END AS raw_values
FROM judged;

-- Runs once the rows above are stored.
CREATE OR REPLACE VIEW $destination AS
SELECT
    company_id, company_name, park_id, park_name, continent, country, latitude, longitude, timezone,
    loaded_at, has_coordinates, has_timezone, processed_at, dt
FROM $stored;
