"""Unpivoting wide measure columns into rows.

Both domains store one column per member (fuel, vessel type).  The unpivot is a
generator over an array of structs: it runs inside whole-stage codegen, keeps
rows whose measures are all NULL, and needs no join to label the members
because each member's attributes are literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_members(
    df: DataFrame,
    ids: Sequence[str | Column],
    members: Sequence[Mapping[str, object]],
) -> DataFrame:
    """One output row per input row and member.

    Each member is a mapping from output column to either a literal attribute
    (str, int, bool) or a Column taken from the input row.  All members must
    produce the same output columns in the same order.
    """
    structs = []
    for member in members:
        fields = []
        for name, value in member.items():
            c = value if isinstance(value, Column) else F.lit(value)
            fields.append(c.alias(name))
        structs.append(F.struct(*fields))
    id_cols = [F.col(i) if isinstance(i, str) else i for i in ids]
    return df.select(*id_cols, F.inline(F.array(*structs)))
