"""Identity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import group_linked_nodes

# Two accounts are linked if any of their versions match on every field of at least one rule.
MATCH_RULES = (("email",), ("full_name", "address", "city"))


def find_identity_clusters(
    events: DataFrame, rules: Sequence[Sequence[str]] = MATCH_RULES
) -> DataFrame:
    """Return every account ever seen with its cluster id (the lowest account id in the cluster) and cluster size."""
    fields = dict.fromkeys(name for rule in rules for name in rule)
    versions = events.filter(F.col("after.id").isNotNull()).select(
        F.col("after.id").alias("node"),
        *(_normalize_text(F.col("after")[name]).alias(name) for name in fields),
    )

    def build_match_key(rule_index: int, rule: Sequence[str]) -> Column:
        values = F.array(F.lit(str(rule_index)), *rule)
        return F.when(~F.array_contains(values, ""), values)

    match_keys = F.explode(
        F.array(
            *(
                build_match_key(rule_index, rule)
                for rule_index, rule in enumerate(rules)
            )
        )
    )
    return group_linked_nodes(versions.select("node", match_keys.alias("link"))).toDF(
        "customer_id", "cluster_id", "cluster_size"
    )


def _normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase only ASCII letters, to stay locale-independent. Null becomes an empty string."""
    return F.translate(
        F.trim(F.coalesce(text, F.lit(""))),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
