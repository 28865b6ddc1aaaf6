"""Nested data: flatten structs into path-named columns, resolve mixed-type fields."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flat_columns(prefix: str, ref: Column, dtype: T.DataType, out: list[tuple[str, Column]]) -> None:
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            name = f"{prefix}_{f.name}" if prefix else f.name
            _flat_columns(name, ref[f.name], f.dataType, out)
    elif isinstance(dtype, T.VariantType):
        out.append((prefix, F.to_json(ref)))
    else:
        out.append((prefix, ref))


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten struct ``column`` into one column per leaf, named by its path.

    Names are lower-cased and joined with ``_`` (``snippet.channelId`` becomes
    ``snippet_channelid``); arrays stay whole; variant leaves become JSON
    text.  Two paths that map to one name raise instead of silently merging.
    """
    leaves: list[tuple[str, Column]] = []
    _flat_columns("", F.col(column), df.schema[column].dataType, leaves)
    names = [re.sub(r"[^0-9a-z_]", "_", n.lower()) for n, _ in leaves]
    seen: dict[str, str] = {}
    for (orig, _), name in zip(leaves, names):
        if name in seen or name in keep:
            raise ValueError(f"flattened name {name!r} is produced twice ({seen.get(name, name)!r} and {orig!r})")
        seen[name] = orig
    return df.select(*keep, *[c.alias(n) for (_, c), n in zip(leaves, names)])


def variant_struct_type(df: DataFrame, column: str) -> str:
    """The merged schema of a VARIANT column as a Spark DDL type (one small driver value)."""
    ddl = df.agg(F.expr(f"schema_of_variant_agg(`{column}`)")).first()[0]
    return "VOID" if ddl is None else re.sub(r"\bOBJECT<", "STRUCT<", ddl)


# Spark type names that schema_of_variant reports for JSON integers and the type column names they map to.
_CHOICE_TYPES = {
    "long": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "double": ("DOUBLE", "FLOAT", "DECIMAL"),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
}


def resolve_choice(df: DataFrame, column: str, types: Sequence[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Split a mixed-type VARIANT column into one typed column per JSON type.

    Each output column ``<prefix>_<type>`` holds the value when it has that
    type and NULL otherwise, so at most one of them is non-NULL per row.
    Without ``types`` the types present are discovered in one aggregate pass
    (only the set of type names reaches the driver), in the order long,
    double, string, boolean.
    """
    prefix = prefix or column
    kind = F.regexp_extract(F.schema_of_variant(F.col(column)), r"^([A-Z]+)", 1)
    if types is None:
        seen = set(df.select(kind.alias("k")).distinct().toPandas()["k"])
        types = [t for t, names in _CHOICE_TYPES.items() if seen & set(names)]
    cols = []
    for t in types:
        value = F.try_variant_get(F.col(column), "$", "bigint" if t == "long" else t)
        cols.append(F.when(kind.isin(*_CHOICE_TYPES[t]), value).alias(f"{prefix}_{t}"))
    return df.select(*[c for c in df.columns if c != column], *cols)
