"""Classification of crime categories as violent or property crimes, and by severity."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# From least to most severe.
SEVERITY_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def _is_listed(category: Column | str, names: tuple[str, ...]) -> Column:
    return F.coalesce(F.upper(category).isin(*names), F.lit(False))


@dataclass(frozen=True)
class OffenseRules:
    """Category lists, matched against the upper-cased but untrimmed category.

    The defaults are the warehouse's business rules. A category may be both a violent and a property
    crime. Categories not in any severity list default to LOW.
    """

    violent: tuple[str, ...] = (
        "HOMICIDE",
        "BATTERY",
        "ASSAULT",
        "CRIM SEXUAL ASSAULT",
        "ROBBERY",
        "OFFENSE INVOLVING CHILDREN",
        "KIDNAPPING",
    )
    against_property: tuple[str, ...] = (
        "BURGLARY",
        "THEFT",
        "MOTOR VEHICLE THEFT",
        "ROBBERY",
        "ARSON",
        "CRIMINAL DAMAGE",
        "DECEPTIVE PRACTICE",
    )
    critical: tuple[str, ...] = ("HOMICIDE", "CRIM SEXUAL ASSAULT", "KIDNAPPING")
    high: tuple[str, ...] = ("ROBBERY", "BATTERY", "ASSAULT", "ARSON")
    medium: tuple[str, ...] = (
        "BURGLARY",
        "MOTOR VEHICLE THEFT",
        "CRIMINAL DAMAGE",
        "OFFENSE INVOLVING CHILDREN",
    )

    @classmethod
    def from_json(cls, text: str) -> "OffenseRules":
        """Create rules from a JSON object whose lists override the defaults of the same name."""
        return cls(
            **{name: tuple(categories) for name, categories in json.loads(text).items()}
        )

    @property
    def categories(self) -> list[str]:
        """The distinct categories across all lists, sorted."""
        return sorted(
            {
                *self.violent,
                *self.against_property,
                *self.critical,
                *self.high,
                *self.medium,
            }
        )

    def extended(self, **additions: tuple[str, ...]) -> "OffenseRules":
        """Return a copy of the rules with extra categories appended to the named lists."""
        return replace(
            self,
            **{
                name: (*getattr(self, name), *categories)
                for name, categories in additions.items()
            }
        )

    def is_violent(self, category: Column | str) -> Column:
        return _is_listed(category, self.violent)

    def is_against_property(self, category: Column | str) -> Column:
        return _is_listed(category, self.against_property)

    def severity_rank(self, category: Column | str) -> Column:
        """Return the index in ``SEVERITY_LEVELS`` of the category's highest matching severity."""
        name = F.upper(category)
        return (
            F.when(name.isin(*self.critical), 3)
            .when(name.isin(*self.high), 2)
            .when(name.isin(*self.medium), 1)
            .otherwise(0)
        )

    def severity(self, category: Column | str) -> Column:
        return F.lit(list(SEVERITY_LEVELS))[self.severity_rank(category)]


DEFAULT_RULES = OffenseRules()
