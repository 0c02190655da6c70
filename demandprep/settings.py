"""Business rules and default settings for the data preparation pipeline."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import date, timedelta
from importlib import resources

REGULAR = "regular"
INTERMITTENT = "intermittent"
DEMAND_TYPES = (REGULAR, INTERMITTENT)

# A series is intermittent if at least this fraction of its days have zero sales.
INTERMITTENT_ZERO_RATIO = 0.3
# Below this mean, the coefficient of variation is not meaningful and is omitted.
MIN_MEAN_FOR_CV = 0.01

PRE_TEST = "pre_test"
FULL = "full"

# Rolling and lag features of the model input, mapped to their lookback in days.
ROLLING_WINDOWS = {"rolling_7": 7, "rolling_28": 28}
LAGS = {"lag_7": 7, "lag_14": 14, "lag_28": 28}
LOOKBACK_DAYS = max(*ROLLING_WINDOWS.values(), *LAGS.values())

# States with food-benefit (SNAP) days, mapped to their calendar flag column.
SNAP_FLAGS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}


@dataclass(frozen=True)
class CleanSettings:
    """Settings for filling missing sales and capping outliers.

    By default the lower outlier fence also applies to zero-sales days, and fences are fitted on
    the full history. ``keep_zeros`` exempts zero-sales days; ``fit_before`` restricts the fit to
    earlier dates.
    """

    fill_limit: int = 3
    fence_width: float = 1.5
    keep_zeros: bool = False
    fit_before: date | None = None

    def __post_init__(self) -> None:
        if self.fill_limit < 0 or self.fence_width < 0:
            raise ValueError("fill_limit and fence_width must not be negative")


@dataclass(frozen=True)
class SampleSettings:
    """Sample size per demand type and the acceptable range for the number of intermittent series."""

    intermittent: int = 25
    regular: int = 75
    seed: int = 42
    intermittent_band: tuple[int, int] = (20, 30)

    def __post_init__(self) -> None:
        if min(self.intermittent, self.regular) < 0:
            raise ValueError("sample targets must not be negative")
        if self.intermittent_band[0] > self.intermittent_band[1]:
            raise ValueError(
                "the band of intermittent series must not end before it starts"
            )

    @property
    def size(self) -> int:
        return self.intermittent + self.regular

    @classmethod
    def from_json(cls, text: str) -> SampleSettings:
        """Parse an object with ``n_series``, ``random_state``, ``min_intermittent`` and ``max_intermittent``.

        The intermittent target is the midpoint of that range, rounded down; the remaining series are regular.
        """
        config = json.loads(text)
        try:
            min_count = config["min_intermittent"]
            max_count = config["max_intermittent"]
            intermittent = (min_count + max_count) // 2
            regular = config["n_series"] - intermittent
            return cls(
                intermittent, regular, config["random_state"], (min_count, max_count)
            )
        except KeyError as missing_key:
            raise ValueError(f"the sample settings lack {missing_key}") from None


@dataclass(frozen=True)
class SplitSettings:
    """Walk-forward validation settings: test period, horizon, step and acceptable fold count range."""

    test_start: date
    test_end: date
    horizon: int
    step: int
    fold_band: tuple[int, int] = (7, 8)

    def __post_init__(self) -> None:
        for name, days in (("horizon", self.horizon), ("step", self.step)):
            if not isinstance(days, int) or days < 1:
                raise ValueError(
                    f"{name} must be a whole number of days, at least 1, not {days!r}"
                )

    @property
    def fold_count(self) -> int:
        return max(0, (self.test_end - self.test_start).days // self.step + 1)

    @classmethod
    def from_json(cls, text: str) -> SplitSettings:
        """Parse an object with ISO ``test_start`` and ``test_end``, ``horizon`` and ``step``."""
        config = json.loads(text)
        try:
            return cls(
                test_start=date.fromisoformat(config["test_start"]),
                test_end=date.fromisoformat(config["test_end"]),
                horizon=config["horizon"],
                step=config["step"],
                fold_band=tuple(config.get("fold_band", cls.fold_band)),
            )
        except KeyError as missing_key:
            raise ValueError(f"the split settings lack {missing_key}") from None

    @classmethod
    def default(cls) -> SplitSettings:
        """Load the default settings from the package's ``config/split.json``."""
        return cls.from_json(
            resources.files(__package__).joinpath("config/split.json").read_text()
        )


@dataclass(frozen=True)
class FeedSettings:
    """Time windows and thresholds for feed monitoring. They must not change across job restarts.

    ``late_after`` affects only performance: streams retain that much of the feed in state, and fall back to
    looking up stored reports when a report arrives later than that.
    """

    session_gap: timedelta = timedelta(minutes=30)
    silence_limit: timedelta = timedelta(days=3)
    correction_within: timedelta = timedelta(days=3)
    rate_window: timedelta = timedelta(hours=24)
    rate_slide: timedelta = timedelta(hours=6)
    late_after: timedelta = timedelta(days=2)

    def __post_init__(self) -> None:
        if any(
            value <= timedelta(0) or value % timedelta(seconds=1)
            for value in vars(self).values()
        ):
            raise ValueError(
                "every duration must be a whole number of seconds, at least 1"
            )
        if self.rate_slide > self.rate_window:
            raise ValueError("windows must not slide by more than their length")


@dataclass(frozen=True)
class RunSettings:
    """All settings for a preparation run. The pre-test profile ends at the start of the test period."""

    clean: CleanSettings = CleanSettings()
    sample: SampleSettings = SampleSettings()
    split: SplitSettings = field(default_factory=SplitSettings.default)


TEST_START = SplitSettings.default().test_start
