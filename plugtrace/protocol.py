"""OCPP 1.6 protocol constants used by the jobs."""

# Message types.
CALL = 2
CALL_RESULT = 3
CALL_ERROR = 4

# Actions.
START = "StartTransaction"
STOP = "StopTransaction"
METER_VALUES = "MeterValues"
STATUS_NOTIFICATION = "StatusNotification"
AUTHORIZE = "Authorize"
BOOT = "BootNotification"

# The authorization status that allows an id tag to charge.
ACCEPTED = "Accepted"

# The error code of a healthy connector.
NO_ERROR = "NoError"

# Connector states.
FAULTED = "Faulted"
DOWN_STATES = ("Faulted", "Unavailable")
NOT_CHARGING_STATES = ("Available", "Finishing", "Faulted")

# Measurands, keyed by output column name.
MEASURANDS = {
    "power_kw": "Power.Active.Import",
    "energy_register_kwh": "Energy.Active.Import.Register",
    "energy_interval_kwh": "Energy.Active.Import.Interval",
    "current_a": "Current.Import",
    "voltage_v": "Voltage",
    "soc_pct": "SoC",
    "current_offered_a": "Current.Offered",
    "power_offered_w": "Power.Offered",
}

# The fields of a sampled value. All are strings.
SAMPLE_MEMBERS = (
    "value",
    "context",
    "format",
    "measurand",
    "phase",
    "location",
    "unit",
)
