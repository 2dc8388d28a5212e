"""Business labels for agreements, control channels, packaging and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when

NO_AGREEMENT = "Sin Acuerdo"

# Matches any string that upper-cases to `SIN ACUERDO`; the long s and the dotless i upper-case to S and I.
NO_AGREEMENT_PATTERN = r"(?i)\A[Sſ][Iı]N ACUERDO\z"

# Customs control channels: green, orange and red.
CHANNEL_NAMES = {"V": "Verde", "N": "Naranja", "R": "Rojo"}
RED_CHANNEL = "R"

# Thresholds, as a percentage of gross weight, above which a section's packaging is heavy or moderate.
HEAVY_PACKAGING_PCT = 20
MODERATE_PACKAGING_PCT = 10


def canonical_agreement(agreement: Column) -> Column:
    """Normalise the case of the no-agreement label, leaving other values and nulls unchanged."""
    return when(agreement.rlike(NO_AGREEMENT_PATTERN), NO_AGREEMENT).otherwise(
        agreement
    )


def agreement_label(agreement: Column | str) -> Column:
    """Replace a null agreement with the no-agreement label for reporting."""
    return coalesce(agreement, lit(NO_AGREEMENT))


def operation_flags(operation: Column) -> dict[str, Column]:
    """Return import and export flags for an operation type. Some types are neither."""
    return {
        "es_importacion": operation.startswith("IMPORT"),
        "es_exportacion": operation.startswith("EXPORT"),
    }


def channel_name(channel: Column) -> Column:
    """Map a control channel code to its colour name, or null if the code is unknown."""
    return coalesce(
        *[when(channel == code, name) for code, name in CHANNEL_NAMES.items()]
    )


def packaging_band(packaging_weight: Column, gross_weight: Column) -> Column:
    """Classify the packaging ratio, comparing exact weights to avoid rounding errors."""
    return (
        when(packaging_weight * 100 > gross_weight * HEAVY_PACKAGING_PCT, "intensivo")
        .when(
            packaging_weight * 100 > gross_weight * MODERATE_PACKAGING_PCT, "moderado"
        )
        .otherwise("ligero")
    )


def format_weight(weight_kg: Column) -> Column:
    """Format a weight for display, e.g. `1.25M kg`, `3.4K kg` or `950 kg`."""

    def format_scaled(exponent: int, decimals: int, suffix: str) -> Column:
        scaled = F.round(weight_kg, decimals - exponent) / 10**exponent
        return concat(
            scaled.cast(f"decimal(38,{decimals})").cast("string"), lit(suffix)
        )

    return (
        when(weight_kg >= 1_000_000, format_scaled(6, 2, "M kg"))
        .when(weight_kg >= 1_000, format_scaled(3, 1, "K kg"))
        .otherwise(format_scaled(0, 0, " kg"))
    )
