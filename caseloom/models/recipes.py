"""Recipes record how a model's features were built from the raw tables, so they can be reproduced for scoring."""

from typing import Any, NamedTuple

from caseloom.operators.profiles import STANDARD_PROFILE


class Recipe(NamedTuple):
    """The aggregation profile, excluded side tables, and optional fill value for null categories."""

    profile: str = STANDARD_PROFILE
    without: tuple[str, ...] = ()
    null_category: str | None = None

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Recipe":
        """Deserialize the recipe stored in a model card or saved catalog."""
        return cls(**data | {"without": tuple(data["without"])})


STANDARD_RECIPE = Recipe()
