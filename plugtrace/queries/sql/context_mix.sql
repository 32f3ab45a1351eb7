-- Uses: flatten_calls
SELECT meter_context, count(*) AS frames
FROM flatten_calls
WHERE action = 'MeterValues'
GROUP BY meter_context
