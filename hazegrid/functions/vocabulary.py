"""Canonical parameter and unit names, and unit conversion rules."""

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_empty, trimmed

UNKNOWN = "unknown"

# The six pollutants that national air-quality indices are built from.
MAIN_POLLUTANTS = ("co", "no2", "o3", "pm10", "pm25", "so2")

# The gridded pollutants and their ids in the station API.
GRID_POLLUTANTS = {"pm10": 1, "pm25": 2, "o3": 3}

# Parameters that cannot physically be negative.
NON_NEGATIVE_PARAMETERS = (
    "pm1",
    "pm10",
    "pm25",
    "o3",
    "co",
    "no",
    "no2",
    "nox",
    "so2",
    "bc",
    "co2",
    "relativehumidity",
    "wind_speed",
)

# Values above this are treated as instrument faults for every parameter.
EXTREME_VALUE = 1e6

# Maps lowercase parameter aliases to canonical names.
PARAMETER_ALIASES = {
    "pm2.5": "pm25",
    "pm2_5": "pm25",
    "pm1.0": "pm1",
    "pm10.0": "pm10",
    "nitrogen dioxide": "no2",
    "nitrogen monoxide": "no",
    "ozone": "o3",
    "sulfur dioxide": "so2",
    "carbon monoxide": "co",
    "black carbon": "bc",
    "relative humidity": "relativehumidity",
    "rh": "relativehumidity",
}

# Canonical unit names and their aliases. Canonical names use the micro sign, not the lookalike Greek mu.
MICROGRAMS = "µg/m³"
MILLIGRAMS = "mg/m³"
UNIT_ALIASES = {
    "ug/m3": MICROGRAMS,
    "ug/m³": MICROGRAMS,
    "\N{GREEK SMALL LETTER MU}g/m3": MICROGRAMS,
    "\N{GREEK SMALL LETTER MU}g/m³": MICROGRAMS,
    "mg/m3": MILLIGRAMS,
    "%rh": "%",
    "ppb (air quality)": "ppb",
    "ppm (air quality)": "ppm",
}


@dataclass(frozen=True)
class UnitRule:
    """A conversion from ``unit`` to ``unit_standard`` for the given parameters: ``value * factor + shift``."""

    parameters: tuple[str, ...]
    unit: str
    unit_standard: str
    factor: float = 1.0
    shift: float = 0.0


_PARTICLES = ("pm25", "pm10", "pm1", "bc")
_TRACE_GASES = ("no2", "no", "o3", "so2")

# Gas mass concentrations have no rule because converting them requires the air temperature; see operators.gases.
UNIT_RULES = (
    UnitRule(_PARTICLES, MICROGRAMS, MICROGRAMS),
    UnitRule(_PARTICLES, MILLIGRAMS, MICROGRAMS, factor=1000.0),
    UnitRule(_TRACE_GASES, "ppb", "ppb"),
    UnitRule(_TRACE_GASES, "ppm", "ppb", factor=1000.0),
    UnitRule(("co",), "ppm", "ppm"),
    UnitRule(("co",), "ppb", "ppm", factor=0.001),
    UnitRule(("temperature",), "°C", "°C"),
    UnitRule(("temperature",), "C", "°C"),
    UnitRule(("temperature",), "K", "°C", shift=-273.15),
    UnitRule(("relativehumidity",), "%", "%"),
)


def constant(value: dict | list, data_type: str) -> Column:
    """Convert a nested Python value to a literal of the given Spark type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _normalize_name(
    text: Column | str, lookup_key: Column, aliases: dict[str, str]
) -> Column:
    canonical_name = F.try_element_at(
        constant(aliases, "map<string, string>"), lookup_key
    )
    return F.when(is_empty(text), UNKNOWN).otherwise(
        F.coalesce(canonical_name, lookup_key)
    )


def normalize_parameter(text: Column | str) -> Column:
    """Return the canonical parameter name. Unmapped names are passed through, trimmed and lowercased."""
    return _normalize_name(text, F.lower(trimmed(text)), PARAMETER_ALIASES)


def normalize_unit(text: Column | str) -> Column:
    """Return the canonical unit name. Case is preserved because it distinguishes milli from mega."""
    return _normalize_name(text, trimmed(text), UNIT_ALIASES)


def standard_units(rules: tuple[UnitRule, ...] = UNIT_RULES) -> dict[str, str]:
    """Return the standard unit for each parameter that has a conversion rule."""
    return {
        parameter: rule.unit_standard for rule in rules for parameter in rule.parameters
    }


def rules_by_parameter(
    rules: tuple[UnitRule, ...] = UNIT_RULES,
) -> dict[str, dict[str, dict]]:
    """Index the conversion rules by parameter, then by source unit."""
    lookup: dict[str, dict[str, dict]] = {}
    for rule in rules:
        conversion = {
            "unit_standard": rule.unit_standard,
            "factor": rule.factor,
            "shift": rule.shift,
        }
        for parameter in rule.parameters:
            lookup.setdefault(parameter, {})[rule.unit] = conversion
    return lookup


def unit_rule(
    parameter: Column | str,
    unit: Column | str,
    rules: tuple[UnitRule, ...] = UNIT_RULES,
) -> Column:
    """Look up the (unit_standard, factor, shift) struct for a canonical parameter and unit; null if none matches."""
    lookup = constant(
        rules_by_parameter(rules),
        "map<string, map<string, struct<unit_standard string, factor double, shift double>>>",
    )
    return F.try_element_at(F.try_element_at(lookup, parameter), unit)


def pollutant_name(
    parameter_id: Column, pollutants: dict[str, int] = GRID_POLLUTANTS
) -> Column:
    """Map an API parameter id to its pollutant name; null for unmapped ids."""
    return F.coalesce(
        *(F.when(parameter_id == api_id, name) for name, api_id in pollutants.items())
    )
