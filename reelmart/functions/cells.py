"""Parse cells containing JSON-like Python list literals, such as ``[{'id': 4, 'name': 'Vex'}]``.

Spark's JSON parser accepts single quotes, but a bare ``None`` or a ``\\x`` escape makes the whole cell null.
``repair_json`` is the warehouse's standard fix but corrupts some names; ``python_literal_to_json`` preserves them.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
)

# The standard repair: literal replacements, applied in this order.
_REPAIRS = ((": None", ": null"), ("\\'", ""), ("\\", ""))

# Possessive quantifiers prevent recursion in the JVM regex engine, so long cells cannot overflow the stack.
_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_UP_TO_BARE_NONE = rf"""\G((?:[^'"N]++|{_STRING}|N(?!one))*+)None"""
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"


def repair_json(cell: Column | str) -> Column:
    """Replace ``: None`` with ``: null`` and strip escapes, even inside strings, which can alter names."""
    for old, new in _REPAIRS:
        cell = replace(cell, lit(old), lit(new))
    return cell


def python_literal_to_json(cell: Column | str) -> Column:
    """Convert ``None`` outside strings and ``\\xHH`` inside them to JSON syntax, leaving the rest unchanged."""
    with_nulls = regexp_replace(cell, _UP_TO_BARE_NONE, "$1null")
    return regexp_replace(with_nulls, _HEX_ESCAPE, r"$1\\u00$2")


def elements(cell: Column | str, **fields: str) -> Column:
    """Parse the cell into an array of structs with the given fields and types, or null if it is malformed.

    A single object becomes a one-element array, trailing text is ignored, and a field of the wrong type is null.
    """
    fields_ddl = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())

    def is_valid(items: Column) -> Column:
        has_all_fields = reduce(
            operator.and_, [forall(items[name], isnotnull) for name in fields]
        )
        # Spark also turns a syntax error in a requested field into null. Parsing with an empty schema detects it.
        return has_all_fields | (
            forall(items, isnotnull) & from_json(cell, "array<struct<>>").isNotNull()
        )

    # Filter a one-element array to validate the result without parsing the cell again.
    return get(
        F.filter(array(from_json(cell, f"array<struct<{fields_ddl}>>")), is_valid), 0
    )


def names(cell: Column | str, repaired: bool = False) -> Column:
    """Extract each element's ``name`` in order, including nulls. Return null if the cell is malformed."""
    return elements(repair_json(cell) if repaired else cell, name="string")["name"]
