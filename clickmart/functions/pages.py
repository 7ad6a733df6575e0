"""Page classification used by purchase detection and path analysis.

A page's *type* is ``'product'`` when its lowered path matches the SQL
pattern ``/product_%`` (``_`` is any single character, so ``/products``
qualifies and ``/product`` does not); otherwise it is the lowered path
without its first character (``/Cart`` is ``cart``, ``''`` and ``/`` are
``''``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PATTERN = "/product_%"
# Funnel stages in the order a visitor passes them.
FUNNEL_STAGES = ("product", "cart", "payment", "confirmation")
CART_PATH = "/cart"
PAYMENT_PATH = "/payment"
CONFIRMATION_PATH = "/confirmation"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def page_type(path) -> Column:
    lowered = F.lower(_c(path))
    return F.when(lowered.like(PRODUCT_PATTERN), F.lit("product")).otherwise(
        F.substring(lowered, 2, 1 << 30)
    )


def is_funnel_transition(path, next_path) -> Column:
    """Transitions that can belong to a checkout path, plus every confirmation.

    The current path is lowered, the next one is compared exactly.
    """
    lowered = F.lower(_c(path))
    nxt = _c(next_path)
    return (
        (lowered.like(PRODUCT_PATTERN) & (nxt == CART_PATH))
        | ((lowered == CART_PATH) & (nxt == PAYMENT_PATH))
        | ((lowered == PAYMENT_PATH) & (nxt == CONFIRMATION_PATH))
        | (lowered == CONFIRMATION_PATH)
    )
