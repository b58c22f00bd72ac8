"""Realm-driven choices: labels, thresholds and first-match CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlens import config


def first_match(branches: Iterable[tuple[Column, object]], default: object) -> Column:
    """The value of the first true branch, else ``default``; a NULL test is not true."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def realm_label(realm_id: Column, attribute: str) -> Column:
    """The realm's label named by ``attribute`` of :class:`~dealerlens.config.RealmRule`.

    Realms without that label, unknown realms and NULL give the text ``NaN``.
    """
    branches = [
        (realm_id == rule.realm_id, getattr(rule, attribute))
        for rule in config.REALM_RULES
        if getattr(rule, attribute) is not None
    ]
    return first_match(branches, config.NO_PARAMETER)


def binary_flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0; a NULL test gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
