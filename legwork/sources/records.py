"""Parsing and validation of raw records, shared by all source formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from legwork.functions.documents import once
from legwork.functions.values import violated_rule, parse_value
from legwork.schemas import Field, names


def parse_and_validate(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace `texts`, an array of raw field values, with typed columns and validate each record.

    Empty strings are treated as null. Adds `valid` and, for invalid records, `faults`: a map from column
    name to violated rule. Only invalid records retain their raw `record`. No rows are dropped.
    """
    passthrough_columns = [
        column for column in records_df.columns if column not in ("texts", "record")
    ]
    raw_exprs = [f"texts[{index}]" for index in range(len(fields))]
    parsed_exprs = [
        f"{parse_value(raw, field)} AS {field.name}"
        for raw, field in zip(raw_exprs, fields)
    ]
    error_exprs = (
        f"concat('{field.name}:', {violated_rule(raw, field.name, field)})"
        for raw, field in zip(raw_exprs, fields)
    )
    error_summary_expr = f"concat_ws(',', {', '.join(error_exprs)})"
    return (
        records_df.selectExpr(
            *passthrough_columns,
            "record",
            "transform(texts, text -> nullif(text, '')) AS texts",
        )
        .selectExpr("*", *parsed_exprs)
        .selectExpr("*", f"{once(error_summary_expr)} AS verdict")
        .selectExpr(
            *passthrough_columns,
            *names(fields),
            "verdict = '' AS valid",
            "str_to_map(nullif(verdict, '')) AS faults",
            "if(verdict = '', NULL, record) AS record",
        )
    )
