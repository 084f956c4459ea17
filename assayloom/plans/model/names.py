"""Lookups from user IDs to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.plans.model.cleaning import typed_users


class UserDirectory:
    """Build dimension tables that map user IDs to names.

    Users are classified as doctors, nurses or patients by username prefix, or by role if
    ``by_role`` is set. Users outside the requested group do not resolve to a name.
    """

    def __init__(self, users: DataFrame, by_role: bool = False) -> None:
        self._users = typed_users(users)
        self._group = F.col("role_group" if by_role else "prefix_group")

    def members(self, group: str | None) -> DataFrame:
        """Return the users in ``group``, or all users if no group is given."""
        return self._users.filter(self._group == group) if group else self._users

    def names(
        self,
        join_key: str,
        name_col: str,
        group: str | None = None,
        username_col: str | None = None,
    ) -> DataFrame:
        """Select user ID as ``join_key``, display name as ``name_col`` and, optionally, username as ``username_col``."""
        aliases = {"user_id": join_key, "display_name": name_col} | (
            {"username": username_col} if username_col else {}
        )
        return self.members(group).select(*aliases).toDF(*aliases.values())

    def name_groups(
        self, metrics: DataFrame, name_col: str, group: str | None = None
    ) -> DataFrame:
        """Add display names as ``name_col`` after the first column of ``metrics``, which must hold unique user IDs."""
        join_key, *measures = metrics.columns
        return metrics.join(
            self.names(join_key, name_col, group), join_key, "left"
        ).select(join_key, name_col, *measures)
