SELECT
    array_id, ts, location, if(ts < TIMESTAMP '2024-04-10', 'train', 'test') AS split,
    * EXCLUDE (array_id, ts, location)
FROM labelled_hours
