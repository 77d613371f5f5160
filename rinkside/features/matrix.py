"""Parse stored snapshot JSON into typed, non-null model features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.features.catalogue import FEATURE_NAMES, FEATURES, STREAK_VALUES
from rinkside.functions.documents import (
    with_pushdown_barrier,
    parse_strict,
    to_bigint,
    to_double,
)

_STRING_CONVERTERS = {"bigint": to_bigint, "double": to_double}


def streak_value(code: Column, count: Column) -> Column:
    """Encode a streak as a signed number, e.g. 5 for five wins, -1.5 for three overtime losses."""
    weighted_counts = (
        F.when(code == name, weight * count) for name, weight in STREAK_VALUES.items()
    )
    # Adding zero normalizes the -0.0 of a zero-length losing streak to 0.0.
    return F.coalesce(*weighted_counts, F.lit(0.0)) + 0.0


def _get_source_keys(feature_names: Sequence[str]) -> dict[str, str]:
    key_types = {}
    for name in feature_names:
        if FEATURES[name].group == "streaks":
            key_types.update({f"{name}_code": "string", f"{name}_count": "double"})
        else:
            key_types[name] = FEATURES[name].data_type
    return key_types


def _parse_feature_json(
    snapshots_df: DataFrame,
    key_types: Mapping[str, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Parse `feature_json` into one typed column per key, keeping `passthrough_cols`.

    Missing or invalid numbers default to 0. Nearly all snapshots are well typed and parse directly
    into `_clean`. The rest fall back to string parsing (`_text`) and per-value conversion, which is
    much slower.
    """
    json_col = F.col("feature_json")
    string_fallback = F.when(
        F.col("_clean").isNull(),
        parse_strict(json_col, dict.fromkeys(key_types, "string")),
    )
    parsed_df = snapshots_df.withColumn(
        "_clean", parse_strict(json_col, key_types)
    ).withColumn("_text", string_fallback)

    value_exprs = {
        key: f"coalesce(_clean.{key}, _text.{key})"
        for key in key_types
        if key_types[key] == "string"
    }
    converted_cols = []
    for data_type, convert in _STRING_CONVERTERS.items():
        keys_of_type = [key for key in key_types if key_types[key] == data_type]
        raw_values = F.expr(
            f"array({', '.join(f'_text.{key}' for key in keys_of_type)})"
        )
        numeric_values = F.transform(raw_values.cast("array<string>"), convert)
        converted_cols.append(
            F.when(F.col("_text").isNotNull(), numeric_values).alias(f"_{data_type}s")
        )
        for index, key in enumerate(keys_of_type):
            numeric_expr = f"coalesce(_clean.{key}, _{data_type}s[{index}], 0)"
            finite_expr = (
                f"if(abs({numeric_expr}) < double('infinity'), {numeric_expr}, 0)"
            )
            value_exprs[key] = finite_expr if data_type == "double" else numeric_expr

    parsed_df = parsed_df.select(
        *passthrough_cols,
        with_pushdown_barrier(F.col("_clean"), F.col("_text"), *converted_cols),
    )
    return parsed_df.selectExpr(
        *passthrough_cols, *(f"{expr} AS {key}" for key, expr in value_exprs.items())
    )


def with_features(
    snapshots_df: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Replace `feature_json` with one column per feature, overwriting columns of the same name.

    JSON numbers and numeric strings are parsed; any other value becomes 0. Integer features
    are truncated.
    """
    key_types = _get_source_keys(feature_names)
    passthrough_cols = [
        name
        for name in snapshots_df.columns
        if name not in ("feature_json", *key_types, *feature_names)
    ]
    streak_cols = {
        name: streak_value(F.col(f"{name}_code"), F.col(f"{name}_count"))
        for name in feature_names
        if FEATURES[name].group == "streaks"
    }
    return (
        _parse_feature_json(snapshots_df, key_types, passthrough_cols)
        .withColumns(streak_cols)
        .selectExpr(*passthrough_cols, *feature_names)
    )


def align_features(matrix_df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Build an array of doubles in `feature_names` order, using 0 for missing columns."""
    existing_cols = set(matrix_df.columns)
    value_exprs = (
        f"CAST(`{name}` AS double)" if name in existing_cols else "0D"
        for name in feature_names
    )
    return F.expr(f"array({', '.join(value_exprs)})")


def with_feature_array(snapshots_df: DataFrame) -> DataFrame:
    """Replace `feature_json` with a `features` array of 97 doubles in catalogue order."""
    matrix_df = with_features(snapshots_df)
    passthrough_cols = [name for name in matrix_df.columns if name not in FEATURES]
    return matrix_df.select(
        *passthrough_cols, align_features(matrix_df, FEATURE_NAMES).alias("features")
    )
