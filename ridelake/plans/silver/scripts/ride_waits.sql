-- One typed row per ride of every bronze snapshot. The source's own columns are passed along.
WITH parsed AS (
    SELECT
        *,
        folder_time(year, month, day, hour, minute) AS timestamp,
        json_rides(rides) AS loose_rides,
        json_lands(lands) AS named_lands
    FROM $source
),

-- Land number 0 stands for the rides outside any land, so that a single pass unnests both kinds.
unnested AS (
    SELECT
        parsed.*,
        land.id AS land_id,
        IF(land_number = 0, 'General', land.name) AS land_name,
        ride.id AS ride_id,
        ride.name AS ride_name,
        ride.is_open,
        ride.wait_time,
        as_instant(ride.last_updated) AS last_updated,
        ride.last_updated AS raw_last_updated,
        land._rejected.id AS bad_land_id,
        ride._rejected.id AS bad_ride_id,
        ride._rejected.is_open AS bad_is_open,
        ride._rejected.wait_time AS bad_wait_time
    FROM parsed
    LATERAL VIEW posexplode(array(NULL) || coalesce(named_lands, array())) AS land_number, land
    LATERAL VIEW explode(IF(land_number = 0, loose_rides, land.rides)) AS ride
),

judged AS (
    SELECT
        *,
        IF(timestamp IS NULL, concat_ws('/', year, month, day, hour, minute), NULL) AS bad_timestamp,
        IF(last_updated IS NULL, raw_last_updated, NULL) AS bad_last_updated
    FROM unnested
)

SELECT
    *,
    wait_category(wait_time) AS wait_time_category,
    CASE
        WHEN coalesce(bad_timestamp, bad_land_id, bad_ride_id, bad_is_open, bad_wait_time, bad_last_updated) IS NOT NULL
        THEN map(
            'timestamp', bad_timestamp,
            'land_id', bad_land_id,
            'ride_id', bad_ride_id,
            'is_open', bad_is_open,
            'wait_time', bad_wait_time,
            'last_updated', bad_last_updated
        )
    END AS raw_values
FROM judged;

-- Runs once the rows above are stored.
CREATE OR REPLACE VIEW $destination AS
SELECT
    timestamp, park_id, land_id, land_name, ride_id, ride_name,
    is_open, wait_time, wait_time_category, last_updated, dt
FROM $stored;
