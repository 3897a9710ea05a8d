-- uses: trip_warehouse
q AS (SELECT 1)
SELECT s.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone_name, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone_name, dz.service_zone AS dropoff_service_zone
FROM stg s
LEFT JOIN zones pz ON pz.location_id = s.pickup_location_id
LEFT JOIN zones dz ON dz.location_id = s.dropoff_location_id
