"""Report sections by taxon group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestwatch import config


def section_no(group: Column, groups: Sequence[str] = config.SECTION_GROUPS) -> Column:
    """1-based position of the group in the section list (exact match); Others come last."""
    pos = F.array_position(F.array(*[F.lit(g) for g in groups]), group)
    return F.coalesce(F.nullif(pos, F.lit(0)), F.lit(len(groups) + 1)).cast("int")


def section_name(group: Column, groups: Sequence[str] = config.SECTION_GROUPS) -> Column:
    """The group itself when listed, else the Others label (null included)."""
    return F.when(group.isin(list(groups)), group).otherwise(F.lit(config.OTHERS_LABEL))
