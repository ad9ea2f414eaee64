"""Map column values using rule tables.

Small tables, the common case, are inlined as an expression, which avoids a join and is pruned when
its column is unused. Larger tables are joined, and Spark picks the join strategy from their size.
"""

import hashlib

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, expr, lit

from civiclake.functions.sql import literal, aliased_exprs

INLINE_LIMIT = 200


def _collect_if_small(table: DataFrame, limit: int) -> list[Row] | None:
    rows = table.take(limit + 1)
    return sorted(rows) if len(rows) <= limit else None


def _fingerprint(table: DataFrame, inline_rules: list[Row] | None) -> str:
    if inline_rules is None:
        return str(table.selectExpr("bit_xor(xxhash64(*))").first()[0])
    return hashlib.sha256(repr(list(map(tuple, inline_rules))).encode()).hexdigest()


class ExactRules:
    """Maps a value to the result of the rule that matches it exactly.

    ``table`` has two non-null string columns: unique lookup values and their results.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._table = table.toDF("_value", "_result")
        self._inline = _collect_if_small(self._table, inline_limit)

    def apply(
        self, df: DataFrame, input_col: str, output_col: str, default_sql: str
    ) -> DataFrame:
        """Set ``output_col`` to the result for ``input_col``, or to ``default_sql`` if unmatched."""
        if self._inline is None:
            joined_df = df.join(self._table, col(input_col) == col("_value"), "left")
            result = expr(f"coalesce(_result, {default_sql})")
            return joined_df.withColumn(output_col, result).drop("_value", "_result")
        map_entries = ", ".join(literal(text) for rule in self._inline for text in rule)
        lookup_sql = f"CAST(map({map_entries}) AS MAP<STRING, STRING>)[{input_col}]"
        return df.withColumn(output_col, expr(f"coalesce({lookup_sql}, {default_sql})"))

    def fingerprint(self) -> str:
        """Return a hash of the rules, used to detect stale stored results."""
        return _fingerprint(self._table, self._inline)


class SubstringRules:
    """Maps a value to the result of the first rule whose literal substring it contains.

    ``table`` has three non-null columns: unique priorities (lowest first), the substrings to
    match, and their results.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._table = table.toDF("_priority", "_text", "_result")
        self._inline = _collect_if_small(self._table, inline_limit)

    def apply(
        self, df: DataFrame, input_col: str, output_col: str, default_sql: str
    ) -> DataFrame:
        """Set ``output_col`` to the result for ``input_col``, or to ``default_sql`` if unmatched."""
        if self._inline is None:
            matches_df = self._first_matches(
                df.selectExpr(f"{input_col} AS _value").distinct()
            )
            joined_df = df.join(matches_df, col(input_col) == col("_value"), "left")
            result = expr(f"coalesce(_result, {default_sql})")
            return joined_df.withColumn(output_col, result).drop("_value", "_result")
        cases = " ".join(
            f"WHEN contains({input_col}, {literal(substring)}) THEN {literal(result)}"
            for _, substring, result in self._inline
        )
        result = (
            f"CASE {cases} ELSE {default_sql} END"
            if cases
            else f"string({default_sql})"
        )
        return df.withColumn(output_col, expr(result))

    def results(self) -> list[str]:
        """Return the distinct results of the rules, sorted."""
        rows = self._inline or self._table.select("_result").distinct().collect()
        return sorted({row[-1] for row in rows})

    def fingerprint(self) -> str:
        """Return a hash of the rules, used to detect stale stored results."""
        return _fingerprint(self._table, self._inline)

    def _first_matches(self, values_df: DataFrame) -> DataFrame:
        # Exploding values into n-grams of each rule's length turns "contains" into an equi-join.
        lengths = self._table.selectExpr("collect_set(length(_text))").first()[0]
        ngrams_df = (
            values_df.withColumn("_length", explode(lit(lengths)))
            .filter("length(_value) >= _length")
            .selectExpr(
                "*", "explode(sequence(1, length(_value) - _length + 1)) AS _start"
            )
            .selectExpr("_value", "substring(_value, _start, _length) AS _text")
        )
        matches_df = ngrams_df.join(self._table, "_text")
        return matches_df.groupBy("_value").agg(
            *aliased_exprs(_result="min_by(_result, _priority)")
        )
