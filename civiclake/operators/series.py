"""Gap filling to convert sparse counts into dense time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs


def fill_gaps(
    counts_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start: str = "NULL",
    end: str = "NULL",
) -> DataFrame:
    """Add a zero-filled row for each missing period in each series.

    ``counts_df`` has one row per series and ``period_col`` (a date or number); all other columns
    are counts. Each series spans its own first to last period, extended to ``start`` and ``end`` if
    given. Each row is exploded to fill the gap that follows it, which avoids a calendar join.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {period_col})"
    count_cols = [
        column for column in counts_df.columns if column not in (*keys, period_col)
    ]
    ranges_df = counts_df.select(
        "*",
        *aliased_exprs(
            _from=f"if(lag({period_col}) {window} IS NULL, least({start}, {period_col}), {period_col})",
            _to=f"coalesce(lead({period_col}) {window} - 1, greatest({end}, {period_col}))",
        ),
    )
    return ranges_df.selectExpr(
        "*", "explode(sequence(_from, _to)) AS _filled"
    ).selectExpr(
        *keys,
        f"_filled AS {period_col}",
        *(f"if(_filled = {period_col}, {name}, 0) AS {name}" for name in count_cols),
    )
