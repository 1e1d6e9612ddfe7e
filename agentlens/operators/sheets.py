"""Raw-sheet clean-up: repeated column names and nested cells.

Sheets exported by hand sometimes repeat a header, and readers of semi-
structured sources can hand back list, map or record cells. Both are fixed
by schema-driven column expressions, so the work stays a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def merge_duplicate_columns(df: DataFrame) -> DataFrame:
    """Collapse same-named columns into one holding the leftmost non-null value of each row.

    Columns are renamed by position first, since same-named columns cannot be
    addressed by name; the first occurrence fixes the output position.
    """
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    order: list[str] = []
    groups: dict[str, list[int]] = {}
    for i, n in enumerate(names):
        if n not in groups:
            order.append(n)
            groups[n] = []
        groups[n].append(i)
    return positional.select(*[F.coalesce(*[F.col(f"_c{i}") for i in groups[n]]).alias(n) for n in order])


def _first_scalar(c: Column, dtype: T.DataType) -> tuple[Column, T.DataType]:
    if isinstance(dtype, T.ArrayType):
        return _first_scalar(F.get(F.filter(c, lambda x: x.isNotNull()), 0), dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _first_scalar(F.get(F.map_values(c), 0), dtype.valueType)
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return F.lit(None), T.NullType()
        f = dtype.fields[0]
        return _first_scalar(c.getField(f.name), f.dataType)
    return c, dtype


def flatten_nested(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace list, map and record cells by their first scalar value.

    Returns the flattened table and a one-row-per-column count of cells that
    were nested (and so changed). Scalar columns pass through untouched.
    """
    out_cols, changed = [], []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            flat, _ = _first_scalar(c, field.dataType)
            out_cols.append(flat.alias(field.name))
            changed.append((field.name, F.count_if(c.isNotNull())))
        else:
            out_cols.append(c)
    flat_df = df.select(*out_cols)
    if not changed:
        counts = df.sparkSession.createDataFrame([], "column_name string, changed_cells bigint")
    else:
        wide = df.agg(*[cnt.alias(f"n{i}") for i, (_, cnt) in enumerate(changed)])
        counts = wide.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("changed_cells"))
                        for i, (name, _) in enumerate(changed)
                    ]
                )
            )
        )
    return flat_df, counts
