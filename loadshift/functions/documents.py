"""Strictly typed access to JSON documents.

Documents are stored as ``variant`` values. Unlike ``from_json``, this distinguishes ``true`` from
``"true"`` and objects from arrays, and one mistyped element does not invalidate the whole array.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, which JSON permits. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse a string containing exactly one JSON value, returning null otherwise.

    Spark stops after the first value and ignores trailing content. To detect it, the text is
    parsed as the first element of a two-element array whose second element is the text's checksum.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )

    def unwrap_document(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (
            F.get(elements, 1).try_cast("long") == checksum
        )
        return F.when(is_valid, F.get(elements, 0))

    return bind_once(get_json_array(wrapped), unwrap_document)


def get_json_value(value: Column, path: str) -> Column:
    """Return the JSON value at a path such as ``$.hourly.time``, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def get_json_array(value: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path``, or null if the value is missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def get_json_text(value: Column, path: str = "$") -> Column:
    """Return the string at ``path``. Other non-null values are serialised as JSON."""
    return F.try_variant_get(value, path, "string")


def is_json_true(value: Column) -> Column:
    """Check whether the value is JSON ``true``, as opposed to ``"true"`` or ``1``."""
    return F.to_json(value) == "true"


def number(value: Column) -> Column:
    """Cast a JSON number to double, or return null. Strings keep their quotes and so fail the cast."""
    return F.when(~F.is_variant_null(value), F.to_json(value).try_cast("double"))


def parse_json_number(value: Column) -> Column:
    """Parse a JSON number or a decimal string as a double, returning null for anything else."""
    unquoted = F.btrim(F.to_json(value), F.lit('"'))
    return bind_once(
        unquoted,
        lambda text: F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")),
    )
