"""Strict JSON parsing.

Spark's parsers stop after the first complete value and ignore trailing content. To detect this,
the input is wrapped in an array with its own hash appended as a sentinel. The hash is parsed as
the second element only if the input is exactly one JSON value.
"""

from pyspark.sql import SparkSession


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_as(text: str, data_type: str, path: str = "") -> str:
    """Extract the value at ``path`` from a JSON string and cast it to ``data_type``.

    The result is null if the JSON is malformed or the value does not match the type. A nested
    value of the wrong type becomes null without affecting its siblings.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_valid = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    extracted = f"try_variant_get(pair, '$[0]{path}', '{data_type}')"
    return f"transform(array({wrapped}), pair -> IF({is_valid}, {extracted}, NULL))[0]"


def parse_json_numbers(text: str, field_names: list[str] | tuple[str, ...]) -> str:
    """Parse ``field_names`` from a JSON object into a struct of doubles; null for any other input.

    Quoted numbers and other types become null; NaN and Infinity parse as the corresponding doubles.
    """
    fields = ", ".join(f"{name}: double" for name in field_names)
    wrapped = f"""from_json(
        concat('[', {text}, ',{{"_hash":', xxhash64({text}), '}}]'),
        'array<struct<{fields}, _hash: bigint>>',
        map('allowSingleQuotes', 'false'))"""
    validated = f"IF(get(pair, 1)._hash = xxhash64({text}), pair[0], NULL)"
    return f"transform(array({wrapped}), pair -> {validated})[0]"
