SELECT
    location, (row_number() OVER (PARTITION BY location ORDER BY distance_km,
        neighbour))::INTEGER AS rank,
    neighbour, distance_km
FROM (
    SELECT
        a.location, b.location AS neighbour,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM sites a JOIN sites b ON a.location <> b.location)
WHERE distance_km <= 30
QUALIFY rank <= 3
