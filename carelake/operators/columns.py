"""Generic projection operators: each is one ``select`` over a DataFrame.

They know nothing about hospitals; feed specifications pass in the column lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.cleaning import cast_value, nullify, proper_case


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in order; a missing one raises, as a fixed input contract should."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*columns)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename in map order so renames chain; absent names are skipped."""
    current = list(df.columns)
    for old, new in renames.items():
        current = [new if c == old else c for c in current]
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, current)])


def nullify_tokens(df: DataFrame, columns: Iterable[str], tokens: Sequence[str]) -> DataFrame:
    """Turn exact token strings into NULL in the given string columns."""
    targets = set(columns)
    return df.select(*[
        nullify(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns
    ])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns by a name -> type map; absent columns are skipped.

    Unparsable values become NULL. With ``strict=True`` the job instead fails on the
    first value that is present but does not parse.
    """
    out = []
    for c in df.columns:
        if c in types:
            typed = cast_value(F.col(c), types[c])
            if strict:
                typed = F.when(
                    F.col(c).isNotNull() & typed.isNull(),
                    F.raise_error(F.concat(F.lit(f"cannot cast {c} to {types[c]}: "), F.col(c))),
                ).otherwise(typed)
            out.append(typed.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


CASE_FUNCTIONS = {"upper": F.upper, "lower": F.lower, "proper": proper_case}


def apply_case(df: DataFrame, case_map: Mapping[str, Iterable[str]]) -> DataFrame:
    """Apply 'upper', 'lower' or 'proper' per column; unknown modes and absent columns are ignored."""
    chosen: dict[str, str] = {}
    for mode, cols in case_map.items():
        if mode in CASE_FUNCTIONS:
            for c in cols:
                chosen[c] = mode
    return df.select(*[
        CASE_FUNCTIONS[chosen[c]](F.col(c)).alias(c) if c in chosen else F.col(c)
        for c in df.columns
    ])
