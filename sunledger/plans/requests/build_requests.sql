SELECT
    request_id, start_date, end_date,
    'https://weather.example.invalid/timeline/' || replace(url_encode(location), '%2C', ',')
        || '/' || start_date || '/' || end_date AS url,
    'hours' AS include,
    coalesce(array_to_string(coalesce(elements, ['name', 'datetime', 'temp', 'feelslike', 'dew',
        'humidity', 'precip', 'precipprob', 'preciptype', 'snow', 'snowdepth', 'windgust',
        'windspeed', 'winddir', 'sealevelpressure', 'cloudcover', 'visibility', 'solarradiation',
        'solarenergy', 'uvindex', 'sunazimuth', 'sunelevation', 'stations', 'source']), ','),
        '') AS elements
FROM request_ranges
