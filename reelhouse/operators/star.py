"""The catalog as tables of titles, people, countries and genres with keys and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import list_items
from reelhouse.operators.golden import settled
from reelhouse.operators.ranking import number_in_order

# Role of a link: its column and the kind of item it names.
ROLES = {"director": ("director", "person"), "cast": ("cast", "person"), "country": ("country", "country"), "genre": ("listed_in", "genre")}
KINDS = ("person", "country", "genre")
REGISTRY_SCHEMA = "kind string, item string, item_key long"
TITLE_COLUMNS = ("type", "title", "release_year", "rating", "duration", "description", "effective_date")


def item_links(clean: DataFrame) -> DataFrame:
    """``(show_id, role, kind, item, position)``: each title's items with their earliest place in such a list, from 1."""
    roles = F.array(
        *[F.struct(F.lit(role).alias("role"), F.lit(kind).alias("kind"), list_items(column).alias("items")) for role, (column, kind) in ROLES.items()]
    )
    lists = clean.where(F.col("show_id").isNotNull()).select("show_id", F.inline(roles))
    places = lists.select("show_id", "role", "kind", F.posexplode("items").alias("place", "item"))
    return places.groupBy("show_id", "role", "kind", "item").agg((F.min("place") + 1).alias("position"))


def with_new_items(registry: DataFrame, links: DataFrame) -> DataFrame:
    """The registry ``(kind, item, item_key)`` with keys for all items of ``links``: old ones keep theirs, new ones follow on the greatest."""
    items = links.select("kind", "item").distinct()
    new = items.join(registry, ["kind", "item"], "left_anti")
    greatest = registry.agg(F.max("item_key")).first()[0] or 0
    numbered = number_in_order(new, [], [F.col("kind").asc(), F.col("item").asc()], "place")
    return registry.unionByName(numbered.select("kind", "item", (F.lit(greatest).cast("long") + F.col("place")).alias("item_key")))


def title_rows(clean: DataFrame) -> DataFrame:
    """One row per title: each attribute from the latest row that has it, ties to the smallest value."""
    titles = clean.where(F.col("show_id").isNotNull())
    return titles.groupBy("show_id").agg(*[settled(F.col(c), F.col("effective_date")).alias(c) for c in TITLE_COLUMNS])
