"""Default map locations for deployments without a ``location_coordinates`` table."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.literals import create_literal_df
from wardwatch.schemas import LOCATION_COORDINATES

# Latitude and longitude of each city, in degrees.
CITY_COORDINATES = {
    "Los Angeles": (34.0522, -118.2437),
    "Berlin": (52.5200, 13.4050),
    "London": (51.5074, -0.1278),
    "Paris": (48.8566, 2.3522),
    "New York": (40.7128, -74.0060),
    "Boston": (42.3601, -71.0589),
}


def get_default_locations(spark: SparkSession) -> DataFrame:
    """Return the built-in cities as a DataFrame with the ``location_coordinates`` schema."""
    rows = [(name, lat, lon) for name, (lat, lon) in CITY_COORDINATES.items()]
    return create_literal_df(spark, rows, LOCATION_COORDINATES.ddl)
