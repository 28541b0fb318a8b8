"""Feature catalog persistence. ``NAME.catalog.json`` contains a catalog and its feature recipe."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from caseloom.models.recipes import Recipe
from caseloom.operators.catalog import Catalog
from caseloom.sources import files


def save_catalog(
    spark: SparkSession, folder: str, name: str, catalog: Catalog, recipe: Recipe
) -> None:
    """Save a catalog and its recipe, overwriting any catalog with the same name."""
    files.write_json(
        spark,
        f"{folder}/{name}.catalog.json",
        asdict(catalog) | {"recipe": recipe._asdict()},
    )


def load_catalog(spark: SparkSession, folder: str, name: str) -> tuple[Catalog, Recipe]:
    """Load the named catalog and its recipe."""
    path = f"{folder}/{name}.catalog.json"
    if not files.exists(spark, path):
        raise LookupError(f"{folder} has no catalog {name!r}.")
    payload = files.read_json(spark, path)
    recipe = Recipe.from_json(payload.pop("recipe"))
    return Catalog(**payload), recipe
