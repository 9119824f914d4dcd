"""Let bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused or used in nested lambdas."""
    return transform(array(value), lambda x: body(x))[0]
