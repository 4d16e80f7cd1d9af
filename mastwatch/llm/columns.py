"""Helpers for adding and filtering on expensive columns without recomputation or name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    length,
    struct,
    transform,
    when,
)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as columns, replacing any columns with the same names.

    The struct is expanded by a generator, so that a filter on its fields does not recompute it.
    """
    generator = inline(array(struct_col))
    other_columns = df.drop(*df.select(generator).columns).columns
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in other_columns), generator
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def filter_by_verdict(
    docs: DataFrame, verdict: Column, keep: str = "true", new_text: str | None = None
) -> DataFrame:
    """Return the documents that satisfy ``keep``, preserving the columns of ``docs`` regardless of their names.

    ``keep`` and ``new_text`` are SQL expressions over the fields of the ``verdict`` struct. Where ``new_text``
    is not null, it replaces the text, and the ``n_chars`` column, if present, is updated to match.
    """
    filtered_df = docs.select(
        struct("*").alias("document"), inline(array(verdict))
    ).filter(keep)
    if new_text is None:
        return filtered_df.select("document.*")
    text = expr(new_text)
    updated_doc = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    document = when(text != col("document.text"), updated_doc).otherwise(
        col("document")
    )
    return filtered_df.select(inline(array(document)))
