"""Predict the category of requests whose complaint type is missing.

Training counts categories in three contexts: descriptor and agency, descriptor only, and agency
only. The prediction is the most frequent category of the matching context with the highest
confidence, falling back to the most frequent category overall.
"""

from pyspark.sql import DataFrame

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.storage.table import Table
from civiclake.vocabulary import OTHER_CATEGORY

CONTEXTS = (("descriptor", "agency"), ("descriptor",), ("agency",))


def train(model: Table, requests_df: DataFrame) -> None:
    """Store the most frequent non-null ``complaint_category`` for each context.

    ``confidence`` is that category's relative frequency, smoothed by adding 1 to the denominator
    so that a context seen once does not outrank one that is nearly always right.
    """
    counts_df = (
        requests_df.filter("complaint_category IS NOT NULL")
        .groupBy("descriptor", "agency", "complaint_category")
        .agg(*aliased_exprs(votes="count(*)"))
    )
    mode_sql = "min(struct(-votes AS deficit, complaint_category)).complaint_category"
    contexts_sql = f"explode(array({', '.join(map(_context_key_sql, [*CONTEXTS, ()]))})) AS context"
    context_modes_df = (
        counts_df.selectExpr("complaint_category", "votes", contexts_sql)
        .groupBy("context", "complaint_category")
        .agg(*aliased_exprs(votes="sum(votes)"))
        .groupBy("context")
        .agg(
            *aliased_exprs(
                category=mode_sql, confidence="max(votes) / (sum(votes) + 1)"
            )
        )
    )
    draft = model.draft(
        context_modes_df,
        commonest=f"max(if(context = {_context_key_sql(())}, category, NULL))",
    )
    draft.replace(fallback=draft.metrics["commonest"] or OTHER_CATEGORY)


def score(model: Table, requests_df: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` column using the stored model, ignoring the complaint type."""
    manifest = model.manifest()
    context_modes_df = model.read(manifest.version)
    fallback_sql = (
        f"struct(0D AS confidence, {literal(manifest.notes['fallback'])} AS category)"
    )
    best_prediction_sql = (
        "if(confidence > _best.confidence, struct(confidence, category), _best)"
    )
    scored_df = requests_df.select("*", *aliased_exprs(_best=fallback_sql))
    for fields in CONTEXTS:
        keyed_df = scored_df.select(
            "*", *aliased_exprs(context=_context_key_sql(fields))
        )
        scored_df = keyed_df.join(context_modes_df, "context", "left").select(
            *requests_df.columns, *aliased_exprs(_best=best_prediction_sql)
        )
    return scored_df.select(
        *requests_df.columns, *aliased_exprs(predicted_category="_best.category")
    )


def _context_key_sql(fields: tuple[str, ...]) -> str:
    """Build SQL for a tab-delimited key. Cleaned values contain no tabs, so keys never collide."""
    parts = [f"concat('{field}=', coalesce({field}, ''))" for field in fields]
    return f"concat_ws('\\t', {', '.join(parts)})" if parts else "''"
