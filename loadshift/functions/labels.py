"""User-facing codes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshift.schemas import ZONE

# Placeholder for the zone, market or priority in rollup rows.
ALL = "all"

# Recommendations, indexed by how many of the low-price and low-carbon flags are set.
HOUR_STATUSES = (
    "Better to wait if possible",
    "Mixed conditions",
    "Good time to use electricity",
)

# Templates for positive, negative and zero savings.
COST_LABEL_TEMPLATES = ("€%.2f lower cost", "€%.2f higher cost", "No cost difference")
CARBON_LABEL_TEMPLATES = (
    "%.2f kg lower carbon",
    "%.2f kg higher carbon",
    "No carbon difference",
)


def market_code() -> Column:
    """Extract the market code: the part of the zone code before the first hyphen."""
    return F.substring_index(ZONE, "-", 1)


def window_label(start: Column, end: Column) -> Column:
    """Format an hour range, such as ``09:00–13:00``."""
    return F.format_string("%02d:00–%02d:00", start, end)


def hour_status(is_cheap: Column, is_low_carbon: Column) -> Column:
    """Return the recommendation for an hour's 0/1 flags, or null if either flag is null."""
    return F.get(F.lit(list(HOUR_STATUSES)), is_cheap + is_low_carbon)


def advantage_label(is_cheap: Column, is_low_carbon: Column) -> Column:
    """Label an hour's advantage when exactly one flag is set, returning null otherwise."""
    return F.when(is_cheap > is_low_carbon, "lower price").when(
        is_low_carbon > is_cheap, "lower carbon intensity"
    )


def saving_label(saving: Column, templates: tuple[str, str, str]) -> Column:
    """Format a saving to two decimal places using the template for its sign."""
    lower_template, higher_template, zero_label = templates
    return (
        F.when(saving > 0, F.format_string(lower_template, saving))
        .when(saving < 0, F.format_string(higher_template, -saving))
        .when(saving == 0, zero_label)
    )
