"""The one hash family used for vertex colours and sketch cells.

h(x; a, b, m) = ((a * x + b) mod p) mod m, with every ``mod`` landing in
[0, divisor) also for negative x. The argument is reduced modulo p before the
multiplication, so ``a * x`` never leaves 64 bits for any signed 64-bit x, and
the whole expression stays a native Catalyst expression inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prime modulus of the hash family.
PRIME = 8191


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def modular_hash(x, a, b, m, p=PRIME) -> Column:
    """h(x; a, b, m) as an INT column; a, b, m and p may be literals or columns."""
    x, a, b, m, p = (_as_col(v) for v in (x, a, b, m, p))
    reduced = F.pmod(x.cast("bigint"), p.cast("bigint"))
    return F.pmod(F.pmod(a.cast("bigint") * reduced + b.cast("bigint"), p.cast("bigint")), m.cast("bigint")).cast("int")


def sign_hash(x, a, b, p=PRIME) -> Column:
    """-1 when h(x; a, b, 2) is 0, otherwise +1."""
    return F.when(modular_hash(x, a, b, 2, p) == 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
