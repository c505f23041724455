"""Compare a database's current grants with the grants configured on the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, upper, when

from tablecraft.operators.joins import semi_join

_RELATION_KEYS = ("table_schema", "table_name")
_PRIVILEGE_KEYS = ("privilege_type", "grantee")


def compute_grant_changes(
    current_grants: DataFrame, grant_config: DataFrame, current_user: str
) -> DataFrame:
    """Return the privileges to change per relation and grantee.

    ``change_kind`` is 'grant' or 'revoke'. Only relations in ``grant_config`` are managed, including
    those configured with no grants. Names are trimmed. Privileges, grantees and configured relation
    names that are not ``quoted`` are uppercased. Existing grants to ``current_user`` are ignored, so
    it can never lock itself out.
    """

    def normalise_configured_name(name: str) -> Column:
        return (
            when(col("quoted"), trim(name))
            .otherwise(_normalise_identifier(col(name)))
            .alias(name)
        )

    privilege_cols = [
        _normalise_identifier(col(name)).alias(name) for name in _PRIVILEGE_KEYS
    ]
    desired = grant_config.select(
        *map(normalise_configured_name, _RELATION_KEYS), *privilege_cols
    )
    existing = current_grants.select(
        *(trim(name).alias(name) for name in _RELATION_KEYS), *privilege_cols
    )
    other_user_grants = existing.filter(
        col("grantee") != _normalise_identifier(lit(current_user))
    )
    managed = semi_join(other_user_grants, desired, _RELATION_KEYS)
    return (
        desired.withColumn("change_kind", lit("grant"))
        .unionByName(managed.withColumn("change_kind", lit("revoke")))
        .filter("privilege_type != '' AND grantee != ''")
        .groupBy(*_RELATION_KEYS, *_PRIVILEGE_KEYS)
        .agg(
            F.min("change_kind").alias("change_kind"),
            F.max("change_kind").alias("_other"),
        )
        .filter("change_kind = _other")
        .drop("_other")
    )


def _normalise_identifier(identifier: Column) -> Column:
    return upper(trim(identifier))
