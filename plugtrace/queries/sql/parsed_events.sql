-- Every raw event with its typed fields, times and samples.
WITH texts AS (
    SELECT *,
        if(json_type(payload) = 'OBJECT', payload, '{}')::JSON AS body,
        json_extract(body, '$.meterValue[*].sampledValue[*]') AS samples,
        [body ->> 'timestamp', coalesce(nullif(body ->> 'timestamp', ''), body ->> 'currentTime')]
            || json_extract_string(body, '$.meterValue[*].timestamp') AS time_texts,
        list_transform(time_texts, lambda text: CASE
            WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN try_cast(text AS TIMESTAMPTZ) END) AS times
    FROM raw_events
)
SELECT * EXCLUDE (time_texts, times),
    CASE WHEN json_type(body, '$.connectorId') LIKE '%BIGINT'
        THEN try_cast(body ->> 'connectorId' AS BIGINT) END AS connector_id,
    CASE WHEN json_type(body, '$.transactionId') LIKE '%BIGINT'
        THEN try_cast(body ->> 'transactionId' AS BIGINT) END AS transaction_id,
    CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN body ->> 'status' END AS status,
    CASE WHEN json_type(body, '$.errorCode') = 'VARCHAR' THEN body ->> 'errorCode' END AS error_code,
    CASE WHEN json_type(body, '$.reason') = 'VARCHAR' THEN body ->> 'reason' END AS reason,
    times[1] AS stated_time,
    times[2] AS payload_time,
    list_any_value(times[2:]) AS call_time,
    coalesce(payload_time, ingest_ts) AS event_time,
    coalesce(call_time, ingest_ts) AS sample_time
FROM texts
