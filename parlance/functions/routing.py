"""Provider routing: which client a conversation's provider name selects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider names with a dedicated client; every other name uses the mock client.
ROUTED_PROVIDERS = ["openai", "anthropic"]
DEFAULT_ROUTE = "mock"

# Leading or trailing white space in Python's sense (Unicode white space plus
# the separators U+001C..U+001F).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def normalise_provider(provider: Column) -> Column:
    """Lower-cased (full Unicode mapping) and stripped of edge white space."""
    return F.regexp_replace(F.lower(provider), F.lit(_EDGE_SPACE), F.lit(""))


def route(provider: Column) -> Column:
    """'openai', 'anthropic' or 'mock'. A null name routes to 'mock'."""
    name = normalise_provider(provider)
    return F.when(name.isin(*ROUTED_PROVIDERS), name).otherwise(F.lit(DEFAULT_ROUTE))
