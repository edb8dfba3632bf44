"""Column expressions for catalog codes, names and IDs."""

import operator
import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fluewatch.settings import CatalogCodes


def first_matching_label(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first case whose condition is true."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )


def category_to_metric(codes: CatalogCodes) -> Column:
    """Map `category_id` to its metric name, or null for an unmapped category."""
    category = F.col("category_id")
    return first_matching_label(
        {metric: category == code for metric, code in codes.categories.items()}
    )


def has_inlet_keyword(codes: CatalogCodes) -> Column:
    """Return whether `signal_name` contains an inlet keyword, or null if the name is null."""
    name = F.col("signal_name")
    no_match = F.when(name.isNotNull(), False)
    return reduce(
        operator.or_,
        [name.contains(keyword) for keyword in codes.inlet_words] or [no_match],
    )


def loose_id(signal_no: str) -> Column:
    """Normalize an ID by trimming spaces and lowercasing ASCII letters, which covers the two ways IDs get mistyped."""
    return F.translate(
        F.trim(signal_no), string.ascii_uppercase, string.ascii_lowercase
    )
