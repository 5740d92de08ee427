"""Job settings, their defaults, and loading from a TOML file."""

import tomllib
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class FetchSettings:
    """Criteria for fetching and filtering works."""

    concept: str = "artificial intelligence"
    days_back: int = 3
    min_score: float = 0.7


@dataclass(frozen=True)
class ImportSettings:
    """Identifier prefixes used by the source, and upper bounds for valid counts."""

    doi_prefix: str = "https://doi.org/"
    orcid_prefix: str = "orcid.org/"
    max_citations: int = 100_000
    max_referenced_works: int = 10_000


@dataclass(frozen=True)
class QualitySettings:
    """Data quality thresholds and the number of failing rows to sample per check."""

    today: date = field(default_factory=date.today)
    citation_threshold: int = 100_000
    retraction_days: int = 30
    sample_size: int = 10


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each attribute maps to one section of the settings file."""

    fetch: FetchSettings = field(default_factory=FetchSettings)
    imports: ImportSettings = field(default_factory=ImportSettings)
    quality: QualitySettings = field(default_factory=QualitySettings)

    @classmethod
    def load(cls, path: str | Path) -> "Settings":
        """Load a TOML file. Missing keys use defaults; unknown names raise ``ValueError``."""
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_types = {section.name: section.type for section in fields(cls)}
        if unknown := sorted(sections.keys() - section_types.keys()):
            raise ValueError(f"unknown sections in {path}: {', '.join(unknown)}")
        try:
            return cls(
                **{
                    name: section_types[name](**values)
                    for name, values in sections.items()
                }
            )
        except TypeError as error:
            raise ValueError(f"bad setting in {path}: {error}") from error
