"""Unicode-aware text cleaning.

Most values are already clean, so both functions use a cheap check as a fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.sql import literal

# The characters with Unicode's White_Space property. The zero-width space is not one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    last_byte = f"substring(binary({column}), -1)"
    is_trimmed = f"{column} > '!' AND {column} < '~' AND {last_byte} > binary('!') AND {last_byte} < binary('~')"
    return _null_if_empty(
        f"if({is_trimmed}, {column}, btrim({column}, {literal(WHITE_SPACE)}))"
    )


def clean_text(column: str) -> Column:
    """Trim, collapse whitespace to single spaces and uppercase, returning null if blank."""
    is_single_spaced_ascii = (
        rf"{column} RLIKE r'\A[ -~]*\z' AND NOT contains({column}, '  ')"
    )
    collapsed = rf"if({is_single_spaced_ascii}, {column}, regexp_replace({column}, r'(?U)\s+', ' '))"
    return _null_if_empty(f"upper(trim({collapsed}))")


def _null_if_empty(expr: str) -> Column:
    # Unlike nullif, this triggers subexpression elimination, so codegen emits a separate method
    # for the expression. Inlining it for every field would exceed the JVM's method size limit.
    return F.expr(f"elt(if({expr} = '', NULL, 1), {expr})")
