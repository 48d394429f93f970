"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "problem",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse JSON into the columns ``record``, ``whole`` and ``problem``.

    The input is a single valid JSON value if ``problem`` is the only null column.

    Spark's parser stops after the first value, so the input is wrapped in an object to detect trailing content. The
    columns come from a generator, which prevents the optimizer from re-parsing the JSON for each referenced field.
    """
    wrapped = F.concat(F.lit('{"record":'), text, F.lit(',"whole":true}'))
    return F.inline(
        F.array(
            F.from_json(
                wrapped,
                f"record {schema}, whole boolean, problem string",
                _STRICT_JSON_OPTIONS,
            )
        )
    )
