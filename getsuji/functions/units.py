"""Units of measurement."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from getsuji.functions.compact import map_lookup
from getsuji.functions.text import normalise_text

# Unit label -> (base unit, conversion factor). The base unit is yen or persons.
UNITS = {
    "円": ("円", 1),
    "千円": ("円", 1_000),
    "百万円": ("円", 1_000_000),
    "100万円": ("円", 1_000_000),
    "人": ("人", 1),
    "千人": ("人", 1_000),
}


def unit_scale(unit: Column) -> Column:
    """Look up a unit's (`base_unit`, `factor`) struct, ignoring character width and spaces; null if unknown."""
    scales = {
        label: {"base_unit": base, "factor": factor}
        for label, (base, factor) in UNITS.items()
    }
    # Normalisation is expensive, so it only runs for labels with no exact match.
    return coalesce(
        *(
            map_lookup(key, scales, "struct<base_unit: string, factor: int>")
            for key in (unit, normalise_text(unit))
        )
    )
