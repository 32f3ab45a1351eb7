-- Every parsed event with the value of its first sample of each measurand.
-- Uses: parsed_events
WITH found AS (
    SELECT *, list_transform(
        ['Power.Active.Import', 'Energy.Active.Import.Register', 'Energy.Active.Import.Interval',
            'Current.Import', 'Voltage', 'SoC', 'Current.Offered', 'Power.Offered'],
        lambda name: try_cast(regexp_extract(
            list_filter(samples, lambda item: (item ->> 'measurand') = name)[1] ->> 'value',
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)) AS numbers
    FROM parsed_events
)
SELECT * EXCLUDE (numbers),
    numbers[1] AS power_kw, numbers[2] AS energy_register_kwh, numbers[3] AS energy_interval_kwh,
    numbers[4] AS current_a, numbers[5] AS voltage_v, numbers[6] AS soc_pct,
    numbers[7] AS current_offered_a, numbers[8] AS power_offered_w
FROM found
