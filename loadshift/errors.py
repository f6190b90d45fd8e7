"""Exceptions raised for invalid or insufficient data."""


class DataError(ValueError):
    """Base class for data problems that prevent a job from continuing."""


class ConstraintError(DataError):
    """Rows violate the hourly table's constraints."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(violations.items())
        )
        super().__init__(f"Hourly rows break these rules: {summary}")


class SchemaError(DataError):
    """A file or table is missing required columns."""


class ReconciliationError(DataError):
    """A reconciliation check found mismatched values."""


class InsufficientHistoryError(DataError):
    """There are too few consecutive hours to fit or validate a model."""
