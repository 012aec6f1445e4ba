"""Column expressions. All of them run inside the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit

ColumnOrName = Column | str


def evaluate_once(value: Column) -> Column:
    """The value, computed a single time per row.

    Catalyst copies a projected expression into every filter that uses it. It does not do so
    with the output of a generator, which keeps costly parsing from being repeated.
    """
    return explode(array(value))


def array_literal(values: list, data_type: str) -> Column:
    """A constant array of any size or nesting, handed to the JVM in one piece."""
    return from_json(lit(json.dumps(values)), data_type)
