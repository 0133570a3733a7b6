"""Task category and priority labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, nullifzero

# The task categories, in code-point order.
CATEGORIES = (
    "Backend",
    "Bug",
    "DevOps",
    "Documentation",
    "Feature Request",
    "Testing",
    "UI/UX",
)

# Priority levels in ascending order, and the subset that should not be routed to overloaded agents.
PRIORITIES = ("Low", "Medium", "High", "Urgent")
URGENT_PRIORITIES = ("High", "Urgent")

VALID_LABELS = {"category": CATEGORIES, "priority": PRIORITIES}


def has_valid_label(column: str) -> Column:
    """Return whether the ``category`` or ``priority`` column exactly matches a known label."""
    return col(column).isin(*VALID_LABELS[column])


def label_index(column: str, labels: Iterable[str]) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or -1 if it is not found."""
    return (array_position(lit(list(labels)), col(column)) - 1).cast("int")


def priority_rank(priority_col: str) -> Column:
    """Map a priority to a rank from 1 (Low) to 4 (Urgent), or null for any other value."""
    return nullifzero(label_index(priority_col, PRIORITIES) + 1)


def is_urgent(priority_col: str) -> Column:
    """Return whether the priority is High or Urgent. The result is never null."""
    return coalesce(col(priority_col).isin(*URGENT_PRIORITIES), lit(False))
