"""Convert gas mass concentrations to the mixing ratios used by downstream analyses.

By the ideal gas law, molar volume increases with air temperature, so each reading uses the most recent temperature
at its station. Pressure is assumed to be one atmosphere, which underestimates ratios at high altitudes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_finite
from hazegrid.functions.vocabulary import (
    MICROGRAMS,
    MILLIGRAMS,
    UNIT_RULES,
    constant,
    standard_units,
)
from hazegrid.operators.feed import SENSOR_KEYS
from hazegrid.operators.harmonize import standardize, parse_timestamped_rows
from hazegrid.primitives.asof import asof_join
from hazegrid.primitives.execution import materialize

# Molar masses in grams per mole.
MOLAR_MASSES = {"no2": 46.0055, "no": 30.006, "o3": 47.998, "so2": 64.066, "co": 28.010}

# The gas constant in litre-atmospheres per mole-kelvin, and the freezing point of water in kelvin.
GAS_CONSTANT, FREEZING_POINT = 0.082057, 273.15

# Air temperatures outside this range, in degrees Celsius, are treated as sensor faults.
PLAUSIBLE_CELSIUS = (-60, 60)


def convert_by_temperature(
    raw_df: DataFrame,
    max_age: timedelta = timedelta(hours=3),
    default_celsius: float = 25.0,
) -> DataFrame:
    """Return timestamped gas mass concentrations with ``mass_value`` in µg/m³ and ``value`` in ppb or ppm.

    ``temperature_c`` is the latest plausible temperature from any of the station's sensors, at or before the reading
    and at most ``max_age`` old. ``temperature_seq`` identifies that row; ties go to the first ingested. If there is no
    match, for example when the reading has no station, ``default_celsius`` is used and ``default_used`` is true.
    Duplicates and negative values are retained.
    """
    standardized_df = standardize(
        parse_timestamped_rows(raw_df, "ingest_seq", *SENSOR_KEYS, "value", "units")
    ).selectExpr(
        "ingest_seq",
        "location_id",
        "sensor_id",
        "parameter_normalized AS parameter",
        "datetime_utc",
        "value_standardized AS value",
        "unit_standard AS unit",
    )
    parameter = F.col("parameter")
    value = F.col("value")
    unit = F.col("unit")
    is_mass = (
        parameter.isin(*MOLAR_MASSES)
        & unit.isin(MICROGRAMS, MILLIGRAMS)
        & is_finite("value")
    )
    is_temperature = (
        (parameter == "temperature")
        & (unit == "°C")
        & value.between(*PLAUSIBLE_CELSIUS)
    )
    filtered_df = materialize(standardized_df.filter(is_mass | is_temperature))

    gas_df = filtered_df.filter(is_mass).withColumn(
        "mass_value", value * F.when(unit == MILLIGRAMS, 1000).otherwise(1)
    )
    temperature_df = filtered_df.filter(is_temperature).select(
        "location_id", "datetime_utc", "ingest_seq", "value"
    )
    joined_df = asof_join(
        gas_df.drop("value", "unit"),
        temperature_df,
        ["location_id"],
        "datetime_utc",
        "ingest_seq",
        max_age,
    )

    celsius = F.coalesce("partner.value", F.lit(default_celsius))
    molar_mass = constant(MOLAR_MASSES, "map<string, double>")[parameter]
    ratio_unit = constant(standard_units(UNIT_RULES), "map<string, string>")[parameter]
    ppb = F.col("mass_value") * GAS_CONSTANT * (celsius + FREEZING_POINT) / molar_mass
    output_cols = {
        "temperature_c": celsius,
        "temperature_seq": F.col("partner.ingest_seq"),
        "default_used": F.isnull("partner"),
        "value": ppb / F.when(ratio_unit == "ppm", 1000).otherwise(1),
        "unit": ratio_unit,
    }
    return joined_df.withColumns(output_cols).drop("partner")
