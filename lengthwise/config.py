"""Study parameters: bounds, era bands, cluster levels and sampling defaults.

Every operator takes a :class:`StudyConfig`; the defaults reproduce the study's
published settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Era bands as (label, first year, last year or None for open-ended); labels use en dashes.
DEFAULT_ERAS = (
    ("Pre-Convergence (2000–2012)", 2000, 2012),
    ("Platform Emergence (2013–2016)", 2013, 2016),
    ("Dual Algorithmization (2017+)", 2017, None),
)

# Genre cluster levels in their declared order; the last one is the default for blank labels.
DEFAULT_CLUSTER_LEVELS = (
    "Mainstream/Commercial",
    "Underground/Alternative",
    "Classical/Structured",
    "Other",
)

# Legacy cluster spellings and the level each one stands for.
DEFAULT_CLUSTER_ALIASES = (
    ("Commercial/Mainstream", "Mainstream/Commercial"),
    ("Structured/Classical", "Classical/Structured"),
)


@dataclass(frozen=True)
class StudyConfig:
    """Parameters shared by the cleaning, collection and reporting operators."""

    year_min: int = 2000
    year_max: int = 2025
    seconds_min: float = 30.0
    seconds_max: float = 1800.0
    eras: tuple = DEFAULT_ERAS
    cluster_levels: tuple = DEFAULT_CLUSTER_LEVELS
    cluster_aliases: tuple = DEFAULT_CLUSTER_ALIASES
    default_cluster: str = "Other"
    unknown_artist: str = "Unknown"
    missing_text: tuple = ("", "NA")
    release_window: tuple = ("2000-01-01", "2025-12-31")
    page_size: int = 100
    pages_per_tag: int = 4
    seed: int = 122
    all_choice: str = "All"
    extra: dict = field(default_factory=dict)

    @property
    def era_labels(self) -> tuple:
        return tuple(label for label, _, _ in self.eras)

    @property
    def first_era(self) -> str:
        return self.eras[0][0]

    @property
    def last_era(self) -> str:
        return self.eras[-1][0]


DEFAULT_CONFIG = StudyConfig()
