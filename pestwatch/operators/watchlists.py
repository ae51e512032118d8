"""Watch lists and species lists.

The Canadian list is the rule set of a stored project response; the US list
and the target and look-alike lists are entered by staff in species_roles,
with ids as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestwatch import config

DIGITS = r"^[0-9]+$"
SPACE_TRIM = r"^\s+|\s+$"


def ca_watchlist(project_responses: DataFrame, project_id: int = config.CA_WATCHLIST_PROJECT) -> DataFrame:
    """Rule taxon ids of the project's first result: (rule_pos, taxon_id).

    ``rule_pos`` counts every rule from 0; rules with a null taxon, a null id
    or id 0 are skipped and repeated ids are kept.
    """
    first = project_responses.filter(F.col("project_id") == F.lit(project_id)).select(
        F.get(F.col("results"), 0)["project_observation_rules"].alias("rules")
    )
    rules = first.select(F.posexplode("rules").alias("rule_pos", "rule"))
    taxon_id = F.col("rule.taxon.id")
    return rules.filter(taxon_id.isNotNull() & (taxon_id != 0)).select(
        F.col("rule_pos").cast("int").alias("rule_pos"), taxon_id.alias("taxon_id")
    )


def ca_watchlist_ids(project_responses: DataFrame, project_id: int = config.CA_WATCHLIST_PROJECT) -> DataFrame:
    """Distinct taxon ids of the Canadian watch list."""
    return ca_watchlist(project_responses, project_id).select("taxon_id").distinct()


def listed_ids(species_roles: DataFrame, list_name: str) -> DataFrame:
    """Distinct ids of one species list: text trimmed, digits only, as bigint."""
    text = F.regexp_replace(F.col("taxon_id"), SPACE_TRIM, "")
    return (
        species_roles.filter((F.col("list_name") == F.lit(list_name)) & text.rlike(DIGITS))
        .select(text.try_cast("bigint").alias("taxon_id"))
        .filter(F.col("taxon_id").isNotNull())
        .distinct()
    )


def listed_names(species_roles: DataFrame, list_names: list[str] | None = None) -> DataFrame:
    """Distinct non-null names of the given lists (all lists when None)."""
    rows = species_roles
    if list_names is not None:
        rows = rows.filter(F.col("list_name").isin(list_names))
    return rows.filter(F.col("name").isNotNull()).select("name").distinct()


def leg_watchlists(project_responses: DataFrame, species_roles: DataFrame) -> DataFrame:
    """Both legs' lists as (leg, taxon_id)."""
    ca = ca_watchlist_ids(project_responses).select(F.lit("CA").alias("leg"), "taxon_id")
    us = listed_ids(species_roles, config.LIST_US_WATCHLIST).select(F.lit("US").alias("leg"), "taxon_id")
    return ca.unionByName(us)


PIECE = 3


def names_with_part(names: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct ``name`` of ``names`` that contain a ``name`` of ``parts``, in the same letter case; empty parts are skipped.

    Each part is looked up by its first characters among the pieces of the distinct names, then compared whole, so two
    long lists never meet pair by pair.
    """
    names, part = names.where("name IS NOT NULL").distinct(), F.col("part")
    starts = parts.where("name != ''").select(F.col("name").alias("part"), F.substring("name", 1, PIECE).alias("start")).distinct()
    at = F.sequence(F.lit(1), F.length("name"))
    pieces = F.flatten(F.transform(F.array(*[F.lit(n) for n in range(1, PIECE + 1)]), lambda n: F.transform(at, lambda i: F.substring(F.col("name"), i, n))))
    cut = names.where("name != ''").select("name", F.explode(F.array_distinct(pieces)).alias("start"))
    return cut.join(starts, "start").where(F.col("name").contains(part)).select("name").distinct()
