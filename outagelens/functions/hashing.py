"""Row hashes for comparing wide rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*exprs: str) -> Column:
    """Return a 128-bit hash of the given SQL expressions, as a struct of ``high`` and ``low``.

    Spark's hash skips nulls, which would make ``('a', null)`` collide with ``(null, 'a')``, so a
    null indicator for each expression is hashed as well.
    """
    inputs = ", ".join(f"isnull({expr}), {expr}" for expr in exprs)
    return F.expr(
        f"struct(xxhash64(1, {inputs}) AS high, xxhash64(2, {inputs}) AS low)"
    )
