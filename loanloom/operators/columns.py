"""Column validation, selection and reshaping helpers. None of them trigger a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, NumericType

from loanloom.errors import SchemaError
from loanloom.functions.sql import array_of, name_at, quoted, without_codegen

KEY_AND_LABEL = ("id", "flag")
FLOATING_TYPES = ("float", "double")


def require_columns(
    df: DataFrame, names: Collection[str], source: str = "the table"
) -> None:
    """Raise ``SchemaError`` listing any of ``names`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")


def forbid_columns(
    df: DataFrame, names: Collection[str], source: str = "the table"
) -> None:
    """Raise ``SchemaError`` listing any columns that collide with ``names``, ignoring case as Spark does."""
    reserved = {name.lower() for name in names}
    conflicting = [name for name in df.columns if name.lower() in reserved]
    if conflicting:
        raise SchemaError(
            f"{source} has columns whose names clash with the job's own: {', '.join(conflicting)}"
        )


def require_numeric(
    df: DataFrame, names: Collection[str], source: str = "the table"
) -> None:
    """Raise ``SchemaError`` listing any of ``names`` that are not numeric columns."""
    numeric = set(numeric_columns(df))
    non_numeric = [name for name in names if name not in numeric]
    if non_numeric:
        raise SchemaError(
            f"{source} has columns that are not numeric: {', '.join(non_numeric)}"
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def integer_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in df.columns if substring in name]


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return all column names except ``excluded``. Unknown names are ignored."""
    return [name for name in df.columns if name not in excluded]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names: all except the key and label."""
    return columns_except(df, KEY_AND_LABEL)


def drop_and_rename_columns(
    df: DataFrame, drop: Collection[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns. Unlike Spark's own methods, this treats an unknown name as an error."""
    rename = rename or {}
    require_columns(df, [*drop, *rename])
    return df.drop(*drop).withColumnsRenamed(dict(rename))


def transform_columns(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Apply a SQL template to each given column, preserving column order. ``{0}`` is the column placeholder."""
    if not templates:
        return df
    require_columns(df, templates)
    return df.selectExpr(
        *(
            f"{templates.get(name, '{0}').format(quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def invert_flags(df: DataFrame, flag_cols: Collection[str]) -> DataFrame:
    """Swap 0 and 1 in the given columns, leaving other values and nulls unchanged."""
    return transform_columns(
        df,
        dict.fromkeys(flag_cols, "CASE {0} WHEN 0 THEN 1Y WHEN 1 THEN 0Y ELSE {0} END"),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return transform_columns(df, dict.fromkeys(float_cols, "IF(isnan({0}), NULL, {0})"))


def fill_missing(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Fill null and NaN with 0 in the given numeric columns, preserving their types."""
    return transform_columns(
        df, dict.fromkeys(names, "IF({0} IS NULL OR isnan({0}), 0Y, {0})")
    )


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast all integer columns to bigint."""
    return transform_columns(df, dict.fromkeys(integer_columns(df), "bigint({0})"))


def cast_key_label(df: DataFrame) -> DataFrame:
    """Cast ``id`` to bigint and ``flag`` to tinyint, if present."""
    casts = {"id": "bigint({0})", "flag": "tinyint({0})"}
    return transform_columns(
        df, {name: cast for name, cast in casts.items() if name in df.columns}
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def posexplode_array(
    df: DataFrame, id_cols: Sequence[str], array_sql: str, value_col: str
) -> DataFrame:
    """Explode ``array_sql`` into one row per element, with ``id_cols``, ``position`` and ``value_col``."""
    array_df = df.selectExpr(*id_cols, f"{without_codegen(array_sql)} AS _cells")
    # posexplode_outer stops the optimiser from adding an empty-array filter that would evaluate the array twice.
    exploded_df = array_df.selectExpr(
        *id_cols, f"posexplode_outer(_cells) AS (position, {value_col})"
    )
    return exploded_df.filter(col("position").isNotNull())


def unpivot_numeric_columns(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns to ``id_cols``, ``position`` (index in ``names``) and ``cell`` (value as a double)."""
    return posexplode_array(
        df,
        id_cols,
        array_of((f"double({quoted(name)})" for name in names), "double"),
        "cell",
    )


def unpivot_features(df: DataFrame) -> DataFrame:
    """Unpivot features to long format: key, label if present, ``column_name``, ``cell`` and ``stored_type``."""
    names = feature_columns(df)
    dtypes = dict(df.dtypes)
    id_cols = [name for name in KEY_AND_LABEL if name in dtypes]
    return unpivot_numeric_columns(df, names, id_cols).select(
        *id_cols,
        name_at(names, "position").alias("column_name"),
        "cell",
        name_at([dtypes[name] for name in names], "position").alias("stored_type"),
    )


def nonzero_features(df: DataFrame, with_types: bool = False) -> DataFrame:
    """Convert wide features to sparse long format: key, label if present, ``feature`` and ``feature_value``."""
    nonzero_df = unpivot_features(df).filter(col("cell") != 0)
    features_df = nonzero_df.withColumnsRenamed(
        {"column_name": "feature", "cell": "feature_value"}
    )
    return features_df if with_types else features_df.drop("stored_type")


def get_unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is unused in all of ``dfs``."""
    existing = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate
