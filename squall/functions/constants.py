"""Domain constants. All are defaults; operators take them as parameters."""

# Hours ahead of UTC in local standard time (no daylight saving), in minutes,
# by upper-cased state code. Any other state has no offset.
STATE_UTC_OFFSET_MIN = {
    "QLD": 600,
    "NSW": 600,
    "VIC": 600,
    "TAS": 600,
    "SA": 570,
    "NT": 570,
    "WA": 480,
    "ANT": 0,
}

# The only good quality flag.
GOOD_FLAG = "Y"

# Measures of a minute observation and the flag column that qualifies each.
MEASURE_FLAGS = {
    "rainfall": "rainq",
    "temp": "tempq",
    "dewpoint": "dewpointq",
    "wetbulb": "wetbulbq",
    "windspd": "windspdq",
    "windgust": "windgustq",
    "windmin": "windminq",
    "windspdsd": "windspdsdq",
    "winddir": "winddirq",
    "winddirsd": "winddirsdq",
    "temp1max": "temp1maxq",
    "temp1min": "temp1minq",
    "mslp": "mslpq",
    "stnp": "stnpq",
    "qnh": "qnhq",
    "relhum": "relhumq",
    "visibility": "visibilityq",
}
MEASURES = list(MEASURE_FLAGS)

# Event thresholds (km/h): all events, and strong events used for training.
EVENT_THRESHOLD = 60.0
TRAINING_THRESHOLD = 90.0

# Half-widths of the windows around a peak, in minutes.
EVENT_HALF_WIDTH = 60
RATIO_HALF_WIDTH = 120

# Trailing span of the rolling change features, in minutes: the frame is
# (t - 30 min, t].
ROLLING_SPAN_MIN = 30

# Storm classes in their fixed report order.
STORM_CLASSES = [
    "Synoptic storm",
    "Synoptic front",
    "Storm-burst",
    "Thunderstorm",
    "Front up",
    "Front down",
    "Spike",
    "Unclassified",
]
CONVECTIVE_CLASSES = ["Thunderstorm", "Front up", "Front down"]
NON_CONVECTIVE_CLASSES = ["Synoptic storm", "Synoptic front", "Storm-burst"]

# Seasons by month 1..12.
SEASON_BY_MONTH = ["DJF", "DJF", "MAM", "MAM", "MAM", "JJA", "JJA", "JJA", "SON", "SON", "SON", "DJF"]

# Classifier input channels, in order.
CLASSIFIER_CHANNELS = ["windgust", "tempanom", "stnpanom", "dpanom"]

# Channels filled across gaps before classification.
FILLED_CHANNELS = ["windgust", "tempanom", "stnpanom", "dpanom", "windspd", "uanom", "vanom"]

# Columns checked by the missing-data gate of an event, and the allowed percent.
GATE_COLUMNS = ["windgust", "temp", "stnp", "winddir", "dewpoint"]
GATE_MAX_MISSING_PCT = 20.0

# Return periods in years.
RETURN_PERIODS = [2, 5, 10, 20, 25, 50, 100, 150, 200, 250, 500, 1000]

# Fixed shape of the generalised Pareto tail fit.
GPD_SHAPE = -0.1

# Kernel counts of the classifier sweep.
SWEEP_SIZES = [100, 200, 500, 1000, 2000, 5000, 10000]


def snake(name: str) -> str:
    """Column-name form of a class label: 'Synoptic storm' -> 'synoptic_storm'."""
    return name.lower().replace(" ", "_").replace("-", "_")
