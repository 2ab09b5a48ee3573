"""Evaluate an expression once and reuse it: ``let(value, fn)`` is ``fn(value)`` with
``value`` bound to a lambda variable.

Catalyst inlines column aliases into every expression that references them, so a costly
expression (a JSON parse, a regex rewrite) used in several places would run once per use.
Binding it as the argument of a higher-order function evaluates it once per row.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(value), fn), 0)
