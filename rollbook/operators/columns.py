"""Parse positional cells into typed columns, and reshape between wide and long format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rollbook.functions.numbers import finite, to_number
from rollbook.functions.text import comma_separated, quote

# Above this many cells, parse in a loop. Unrolling them generates a method too large for the JVM to
# JIT-compile, which is four times slower.
MAX_UNROLLED_CELLS = 3


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` ones."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def assign(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add columns, or replace existing ones in place."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def aggregate(groups: GroupedData | DataFrame, /, **computed: str) -> DataFrame:
    """Compute named aggregate expressions per group."""
    return groups.agg(*map(F.expr, _alias_expressions(computed)))


def compute_once(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the expression into a downstream filter once per
    reference. A generator acts as an optimiser barrier, and a single-row one stays in whole-stage codegen.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({comma_separated(_alias_expressions(computed))})))"
    )


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` for missing columns, which ``drop`` and ``withColumnsRenamed`` would silently ignore."""
    missing_cols = [name for name in names if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"no such columns: {comma_separated(missing_cols)}")


def drop_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Drop columns, all of which must exist."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, all of which must exist."""
    require_columns(rows, new_names)
    return rows.withColumnsRenamed(dict(new_names))


def column_range(rows: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    require_columns(rows, (first, last))
    names = rows.columns
    return names[names.index(first) : names.index(last) + 1]


def map_columns(
    rows: DataFrame, names: Iterable[str], transform: Callable[[str], str]
) -> DataFrame:
    """Apply ``transform`` to each of the named columns, preserving column order."""
    target_cols = set(names)
    if not target_cols:
        return rows
    require_columns(rows, target_cols)
    return rows.selectExpr(
        *(
            (
                f"{transform(f'`{name}`')} AS `{name}`"
                if name in target_cols
                else f"`{name}`"
            )
            for name in rows.columns
        )
    )


def cells_by_name(cells: str, layout: Sequence[str]) -> dict[str, str]:
    """Map the names in ``layout`` to expressions for the trailing elements of the array ``cells``.

    Indexing from the end supports any layout that differs from ``layout`` only in its leading columns.
    """
    return {
        name: f"try_element_at({cells}, {index - len(layout)})"
        for index, name in enumerate(layout)
    }


def parse_numbers(
    rows: DataFrame,
    string_exprs: Mapping[str, str],
    preprocess: Callable[[str], str] | None = None,
) -> DataFrame:
    """Parse each entry of ``string_exprs`` into a double column. Invalid and non-finite values become null.

    If given, ``preprocess`` is applied to each expression before parsing.
    """
    if not string_exprs:
        return rows
    if len(string_exprs) <= MAX_UNROLLED_CELLS:
        numeric_exprs = {
            name: to_number(preprocess(expr) if preprocess else expr)
            for name, expr in string_exprs.items()
        }
        return map_columns(compute_once(rows, **numeric_exprs), string_exprs, finite)
    cells = f"array({comma_separated(string_exprs.values())})"
    if preprocess:
        cells = f"transform({cells}, cell -> {preprocess('cell')})"
    parsed_df = compute_once(
        rows, _numbers=f"transform({cells}, cell -> {to_number('cell')})"
    )
    return project(
        parsed_df,
        *rows.columns,
        **{name: finite(f"get(_numbers, {i})") for i, name in enumerate(string_exprs)},
    )


def unpivot(
    rows: DataFrame,
    kept: Sequence[str],
    variables: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``variables`` to long format, with the source column name in ``variable``. Nulls are preserved."""
    entries = (
        f"struct({quote(name)} AS variable, `{name}` AS {value_col})"
        for name in variables
    )
    return rows.selectExpr(*kept, f"inline(array({comma_separated(entries)}))")


def describe(
    rows: DataFrame, keys: Sequence[str], variables: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute ``statistics`` per group and variable, with ``{0}`` as the placeholder for the variable.

    Aggregation runs in wide format and only the result is unpivoted, so each input row is hashed once.
    """
    template = f"struct({comma_separated(_alias_expressions(statistics))})"
    wide_df = aggregate(
        rows.groupBy(*keys), **{name: template.format(name) for name in variables}
    )
    return unpivot(wide_df, keys, variables, "statistics").selectExpr(
        *keys, "variable", "statistics.*"
    )


def period_label(year: int) -> str:
    """Return the output column name for a fiscal year."""
    return f"FY{year}"


def pivot_periods(
    rows: DataFrame, keys: Sequence[str], value: str, years: Sequence[int]
) -> DataFrame:
    """Pivot ``value`` to one row per key and one column per fiscal year. Expects one value per key and ``fy``."""
    if not years:
        raise ValueError("name at least one year to show")
    filtered_df = rows.filter(f"fy IN ({comma_separated(map(int, years))})")
    pivot_exprs = {
        period_label(year): f"max(IF(fy = {int(year)}, {value}, NULL))"
        for year in years
    }
    return aggregate(filtered_df.groupBy(*keys), **pivot_exprs)
