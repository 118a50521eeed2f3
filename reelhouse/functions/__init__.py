"""Column expressions built from Spark's built-in functions.

Everything in ``columns`` returns a ``Column`` and runs inside whole-stage code
generation; ``text`` holds the vectorised pandas UDFs for the Unicode
normalisation Spark lacks.
"""

from reelhouse.functions.columns import (
    COUNTRY_DENYLIST,
    DURATION_DENYLIST,
    added_date_parts,
    blank_denied,
    duration_amount,
    duration_unit,
    effective_date,
    lenient_int,
    list_items,
    month_number,
    normalize_type,
    primary_genre,
    strict_date,
    strip_ws,
    three_token_date,
)

__all__ = [
    "COUNTRY_DENYLIST",
    "DURATION_DENYLIST",
    "added_date_parts",
    "blank_denied",
    "duration_amount",
    "duration_unit",
    "effective_date",
    "lenient_int",
    "list_items",
    "month_number",
    "normalize_type",
    "primary_genre",
    "strict_date",
    "strip_ws",
    "three_token_date",
]
