"""Card number masking and format check, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed card number: four groups of four ASCII digits joined by '-',
# matched against the whole value.
CARD_PATTERN = r"\A(?:[0-9]{4}-){3}[0-9]{4}\z"

# What replaces each hidden group.
MASK_GROUP = "xxxx"


def mask_card(card: Column) -> Column:
    """Keep only the fourth dash-separated group of a card number.

    Trailing dashes are dropped first (as a splitter that discards trailing
    empty parts would); fewer than four parts give ``xxxx``, otherwise
    ``xxxx-xxxx-xxxx-`` and the fourth part, even when there are more.
    A null card stays null.
    """
    parts = F.split(F.regexp_replace(card, r"-+\z", ""), "-", -1)
    return (
        F.when(card.isNull(), F.lit(None).cast("string"))
        .when(F.size(parts) < 4, F.lit(MASK_GROUP))
        .otherwise(F.concat(F.lit("xxxx-xxxx-xxxx-"), F.get(parts, 3)))
    )


def card_is_valid(card: Column) -> Column:
    """True when the whole value is four groups of four digits; false for null."""
    return F.coalesce(card.rlike(CARD_PATTERN), F.lit(False))
