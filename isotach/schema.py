"""Station file schema and column names shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Header fields of a NOAA Local Climatological Data file, grouped and in file order.
IDENTITY_FIELDS = (
    "STATION DATE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE SOURCE".split()
)
HOURLY_MEASURES = """
    HourlyAltimeterSetting HourlyDewPointTemperature HourlyDryBulbTemperature HourlyPrecipitation
    HourlyPresentWeatherType HourlyPressureChange HourlyPressureTendency HourlyRelativeHumidity
    HourlySkyConditions HourlySeaLevelPressure HourlyStationPressure HourlyVisibility
    HourlyWetBulbTemperature HourlyWindDirection HourlyWindGustSpeed HourlyWindSpeed
""".split()
DAILY_FIELDS = """
    Sunrise Sunset DailyAverageDewPointTemperature DailyAverageDryBulbTemperature
    DailyAverageRelativeHumidity DailyAverageSeaLevelPressure DailyAverageStationPressure
    DailyAverageWetBulbTemperature DailyAverageWindSpeed DailyCoolingDegreeDays
    DailyDepartureFromNormalAverageTemperature DailyHeatingDegreeDays
    DailyMaximumDryBulbTemperature DailyMinimumDryBulbTemperature DailyPeakWindDirection
    DailyPeakWindSpeed DailyPrecipitation DailySnowDepth DailySnowfall DailySustainedWindDirection
    DailySustainedWindSpeed DailyWeather
""".split()
MONTHLY_FIELDS = """
    MonthlyAverageRH MonthlyDaysWithGT001Precip MonthlyDaysWithGT010Precip MonthlyDaysWithGT32Temp
    MonthlyDaysWithGT90Temp MonthlyDaysWithLT0Temp MonthlyDaysWithLT32Temp
    MonthlyDepartureFromNormalAverageTemperature MonthlyDepartureFromNormalCoolingDegreeDays
    MonthlyDepartureFromNormalHeatingDegreeDays MonthlyDepartureFromNormalMaximumTemperature
    MonthlyDepartureFromNormalMinimumTemperature MonthlyDepartureFromNormalPrecipitation
    MonthlyDewpointTemperature MonthlyGreatestPrecip MonthlyGreatestPrecipDate
    MonthlyGreatestSnowDepth MonthlyGreatestSnowDepthDate MonthlyGreatestSnowfall
    MonthlyGreatestSnowfallDate MonthlyMaxSeaLevelPressureValue MonthlyMaxSeaLevelPressureValueDate
    MonthlyMaxSeaLevelPressureValueTime MonthlyMaximumTemperature MonthlyMeanTemperature
    MonthlyMinSeaLevelPressureValue MonthlyMinSeaLevelPressureValueDate
    MonthlyMinSeaLevelPressureValueTime MonthlyMinimumTemperature MonthlySeaLevelPressure
    MonthlyStationPressure MonthlyTotalLiquidPrecipitation MonthlyTotalSnowfall MonthlyWetBulb
    AWND CDSD CLDD DSNW HDSD HTDD DYTS DYHF NormalsCoolingDegreeDay NormalsHeatingDegreeDay
""".split()
SHORT_DURATION_FIELDS = [
    f"ShortDuration{quantity}{minutes:03d}"
    for quantity in ("EndDate", "PrecipitationValue")
    for minutes in (5, 10, 15, 20, 30, 45, 60, 80, 100, 120, 150, 180)
]
EQUIPMENT_FIELDS = """
    REM BackupDirection BackupDistance BackupDistanceUnit BackupElements BackupElevation
    BackupEquipment BackupLatitude BackupLongitude BackupName WindEquipmentChangeDate
""".split()
FIELDS = [
    *IDENTITY_FIELDS,
    *HOURLY_MEASURES,
    *DAILY_FIELDS,
    *MONTHLY_FIELDS,
    *SHORT_DURATION_FIELDS,
    *EQUIPMENT_FIELDS,
]

DEW_POINT = "HourlyDewPointTemperature"
TEMPERATURE = "HourlyDryBulbTemperature"
PRECIPITATION = "HourlyPrecipitation"
WEATHER_TYPE = "HourlyPresentWeatherType"
HUMIDITY = "HourlyRelativeHumidity"
SKY = "HourlySkyConditions"
PRESSURE = "HourlySeaLevelPressure"
WIND_DIRECTION = "HourlyWindDirection"
WIND_GUST = "HourlyWindGustSpeed"
WIND_SPEED = "HourlyWindSpeed"

# Physically plausible ranges, in degrees Fahrenheit, percent, inches of mercury, degrees and mph.
VALID_RANGES = {
    TEMPERATURE: (-130, 135),
    DEW_POINT: (-130, 135),
    HUMIDITY: (0, 100),
    PRESSURE: (25, 33),
    WIND_DIRECTION: (0, 360),
    WIND_GUST: (0, 200),
    WIND_SPEED: (0, 200),
}

# Locations are keyed by their raw coordinate strings, including nulls: 10.5 and 10.50 are distinct.
COORDINATES = ["LATITUDE", "LONGITUDE"]
LOCATION = ["lat", "lon"]


def build_string_schema(fields: Iterable[str] = FIELDS) -> StructType:
    """Build a schema of nullable strings, matching how the fields are loaded and stored."""
    return StructType([StructField(field, StringType()) for field in fields])


def is_header() -> Column:
    """Return a predicate that matches header rows read as data."""
    return F.col("LATITUDE").eqNullSafe("LATITUDE")
