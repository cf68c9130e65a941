-- The rows of files(content, modified_at) with their validity, date and folder.
WITH parsed AS (
    SELECT *, {{strict_json}} AS record FROM files
), split AS (
    SELECT *, regexp_extract(
        json_extract_string(record, '$.event_ts'),
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::?([0-5]\d)(?::?[0-5]\d(?:[.,]\d+)?)?)?'
            || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
        ['day', 'hour', 'minute', 'sign', 'zone_hour', 'zone_minute']
    ) AS t
    FROM parsed
), timed AS (
    SELECT *, TRY_CAST(t.day AS DATE) + to_minutes(
        ('0' || t.hour)::INT * 60 + ('0' || t.minute)::INT
        - if(t.sign = '-', -1, 1) * (('0' || t.zone_hour)::INT * 60 + ('0' || t.zone_minute)::INT)
    ) AS event_time
    FROM split
)
SELECT *,
    record IS NOT NULL AS is_json,
    coalesce(event_time, modified_at)::DATE AS file_date,
    if(event_time IS NULL, 'modified_at', 'event_ts') AS date_source,
    strftime(file_date, 'year=%Y/month=%m/day=%d') AS folder
FROM timed
